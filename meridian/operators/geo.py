"""Nearest gazetteer place for points, by flat distance in degrees, looked up in grid cells.

Places are listed per cell ``(floor(lat / w), floor(lng / w))`` together with those of the eight cells around it, so the
list of a point's own cell holds every place within ``w`` of it. A point whose best candidate is closer than ``w`` is
therefore resolved exactly, ties included. Other points look in cells of twice the width, and once more. What then
remains lies far from every place: such a point is compared with the bounding boxes of a coarse grid over the places, and
only with the places of boxes that can hold its nearest one. No point is dropped and no candidate list is capped. Rows
stay where they are: each meets one list per level, so nothing is multiplied, sorted or shuffled unless the gazetteer is
too large to ship.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.joins import bounded_broadcast
from meridian.operators.vectors import with_params
from meridian.session import stored

# A gazetteer of up to this many places is shipped to every task, nine times per level; a larger one is joined by shuffling on
# cells.
MAX_BROADCAST_PLACES = 100_000

# Share of the cell width below which a best distance counts as resolved; absorbs rounding of the cell keys.
RESOLVE_MARGIN = 1.0 - 1e-9

# Distinct coordinates far from every place that are shipped to every task; more are joined by shuffling.
MAX_BROADCAST_POINTS = 200_000

# Cell widths tried, each twice the one before, until points count as far from every place.
CELL_LEVELS = 3

# Rows and columns of the coarse grid whose boxes far points are compared with.
BOX_GRID = 16


def flat_distance(lat1, lng1, lat2, lng2):
    dlat = lat1 - lat2
    dlng = lng1 - lng2
    return F.sqrt(dlat * dlat + dlng * dlng)


def _cell(value, width: float):
    """floor(value / width) kept as a double, so that no coordinate can overflow an integer key."""
    scaled = value / F.lit(width)
    return scaled - F.pmod(scaled, F.lit(1.0))


def _cell_lists(places: DataFrame, width: float, level: int) -> DataFrame:
    """For every cell with places in it or next to it, the list of those places."""
    steps = F.array(F.lit(-1.0), F.lit(0.0), F.lit(1.0))
    return (places.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
            .groupBy((_cell(F.col("p_lat"), width) + F.col("dx")).alias(f"_x{level}"),
                     (_cell(F.col("p_lng"), width) + F.col("dy")).alias(f"_y{level}"))
            .agg(F.collect_list(F.struct("p_lat", "p_lng", "state", "city")).alias(f"_near{level}")))


def _with_list(rows: DataFrame, places: DataFrame, width: float, level: int, n_places: int) -> DataFrame:
    """``rows`` with the places of the cells around them, or null."""
    lists = _cell_lists(places, width, level)
    lists = F.broadcast(lists) if n_places <= MAX_BROADCAST_PLACES else lists
    rows = rows.withColumns({f"_x{level}": _cell(F.col("_lat"), width), f"_y{level}": _cell(F.col("_lng"), width)})
    return rows.join(lists, [f"_x{level}", f"_y{level}"], "left").drop(f"_x{level}", f"_y{level}")


def _distance_to(place):
    return flat_distance(F.col("_lat"), F.col("_lng"), place["p_lat"], place["p_lng"])


def _far_points(rows: DataFrame, places: DataFrame, width: float, n_places: int) -> DataFrame:
    """The distinct (lat, lng) that no cell width resolves: the widest cells have no place close enough."""
    widest = width * 2.0 ** (CELL_LEVELS - 1)
    close = F.exists(f"_near{CELL_LEVELS - 1}", lambda p: _distance_to(p) < widest * RESOLVE_MARGIN)
    return _with_list(rows, places, widest, CELL_LEVELS - 1, n_places).where(~F.coalesce(close, F.lit(False))).select(
        F.col("_lat").alias("lat"), F.col("_lng").alias("lng")).distinct()


def _with_close_place(rows: DataFrame, places: DataFrame, width: float, n_places: int) -> DataFrame:
    """``rows`` with ``_place`` (distance, state, city): the nearest place, or null for points far from every place."""
    columns = rows.columns
    rows = rows.withColumn("_place", F.lit(None).cast("struct<distance:double,state:string,city:string>"))
    for level in range(CELL_LEVELS):
        best = F.array_min(F.transform(f"_near{level}", lambda p: F.struct(
            _distance_to(p).alias("distance"), p["state"].alias("state"), p["city"].alias("city"))))
        rows = _with_list(rows, places, width, level, n_places).select(*columns, "_place", F.when(F.col("_place").isNull(), best).alias("_best"))
        close = F.when(F.col("_best.distance") < width * RESOLVE_MARGIN, F.col("_best"))
        rows = rows.select(*columns, F.coalesce("_place", close).alias("_place"))
        width *= 2.0
    return rows


def _extent(*extra) -> list:
    return [F.min("p_lat").alias("a0"), F.max("p_lat").alias("a1"), F.min("p_lng").alias("b0"),
            F.max("p_lng").alias("b1"), *extra]


def _nearest_in_boxes(points: DataFrame, places: DataFrame, extent) -> DataFrame:
    """Per point, the best of all places, reading only those of boxes that are not farther than another box's far corner.

    The boxes (at most ``BOX_GRID`` squared) are part of the plan. Rounding cannot drop a place: a box's bounds are computed
    like the distances and round the same way.
    """
    def strip(value, low, high):
        width = (high - low) / BOX_GRID or 1.0
        return F.least(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(BOX_GRID - 1))

    box = strip(F.col("p_lat"), extent["a0"], extent["a1"]) * BOX_GRID + strip(F.col("p_lng"), extent["b0"], extent["b1"])
    boxed = places.withColumn("box", box.cast("double"))
    boxes = [[float(v) for v in row] for row in boxed.groupBy("box").agg(*_extent()).collect()]

    def nearest_corner(b):
        return flat_distance(F.greatest(b[1] - F.col("lat"), F.col("lat") - b[2], F.lit(0.0)),
                             F.greatest(b[3] - F.col("lng"), F.col("lng") - b[4], F.lit(0.0)), F.lit(0.0), F.lit(0.0))

    def farthest_corner(b):
        return flat_distance(F.greatest(F.abs(b[1] - F.col("lat")), F.abs(b[2] - F.col("lat"))),
                             F.greatest(F.abs(b[3] - F.col("lng")), F.abs(b[4] - F.col("lng"))), F.lit(0.0), F.lit(0.0))

    near = with_params(points, {"boxes": boxes}, "boxes array<array<double>>").withColumn(
        "reach", F.array_min(F.transform("boxes", farthest_corner)))
    near = near.select("lat", "lng", F.explode(F.filter("boxes", lambda b: nearest_corner(b) <= F.col("reach"))).alias("b"))
    boxed = F.broadcast(boxed) if extent["n"] <= MAX_BROADCAST_PLACES else boxed
    distance = flat_distance(F.col("lat"), F.col("lng"), F.col("p_lat"), F.col("p_lng"))
    best = near.select("lat", "lng", F.col("b")[0].alias("box")).join(boxed, "box").groupBy("lat", "lng").agg(
        F.min(F.struct(distance.alias("distance"), "state", "city")).alias("b"))
    return best.select("lat", "lng", "b.state", "b.city", "b.distance")


def with_nearest_place(rows: DataFrame, lat: str, lng: str, places: DataFrame) -> DataFrame:
    """``rows`` that have both coordinates, with the ``state``, ``city`` and ``distance`` of the nearest place.

    ``places`` has columns ``state, city, lat, lng``. Ties in distance go to the smaller state, then city, by code
    point. Every row gets a place as long as there is one; without places there are no rows.
    """
    # A place listed many times counts once: else cells get narrower than the gaps between places, and most points far from all.
    places = stored(places.select("state", "city", F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng")).distinct(), "places")
    columns = rows.columns
    rows = rows.where(F.col(lat).isNotNull() & F.col(lng).isNotNull()).withColumns({"_lat": F.col(lat), "_lng": F.col(lng)})
    p = places.agg(*_extent(F.count(F.lit(1)).alias("n"), F.min(F.struct("state", "city")).alias("first"))).first()
    if not p["n"]:
        return rows.limit(0).select(*columns, F.lit(None).cast("string").alias("state"), F.lit(None).cast("string").alias("city"),
                                    F.lit(None).cast("double").alias("distance"))
    span_lat, span_lng = p["a1"] - p["a0"], p["b1"] - p["b0"]
    width = max(math.sqrt(max(span_lat, 1e-6) * max(span_lng, 1e-6) / p["n"]) * 1.5, 1e-6)
    # An infinite coordinate is infinitely far from every place: all places tie, the smallest names win.
    infinite = (F.abs(F.col("_lat")) == float("inf")) | (F.abs(F.col("_lng")) == float("inf"))
    anywhere = F.struct(F.lit(float("inf")).alias("distance"), F.lit(p["first"]["state"]).alias("state"), F.lit(p["first"]["city"]).alias("city"))
    far = _far_points(rows.select("_lat", "_lng").where(~infinite), places, width, p["n"])
    far = bounded_broadcast(_nearest_in_boxes(far, places, p).select(
        F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), F.struct("distance", "state", "city").alias("_far")), MAX_BROADCAST_POINTS)
    found = _with_close_place(rows, places, width, p["n"]).join(far, ["_lat", "_lng"], "left")
    place = F.when(infinite, anywhere).otherwise(F.coalesce("_place", "_far"))
    return found.select(*columns, place.alias("_place")).select(*columns, "_place.state", "_place.city", "_place.distance")


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct (lat, lng) of ``points``, the nearest place's state and city and the distance; see
    :func:`with_nearest_place`."""
    return with_nearest_place(points.select("lat", "lng").distinct(), "lat", "lng", places)
