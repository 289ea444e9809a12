"""Density clusters of points: areas where many points lie close together, found on a grid.

Grid cells are so small that any two points of a cell are within ``eps`` of each other. All points of a cell with
``min_points`` of them are therefore dense and belong together without being compared. Only the few points of sparse cells
are compared with the points around them. Whether two crowded neighbouring cells touch is mostly decided by their outermost
points, else on boxes around parts of their points, ever smaller ones where the boxes leave it open. Cells that touch are the
links of a component search.

What lies near each other meets in a tile of cells: everything is in one tile, and whatever looks for neighbours is copied to the
few tiles within its reach.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.components import connected_components
from meridian.session import stored

# Each level of boxes has 2**BOX_BITS rows and columns in a box of the level above, or in a cell.
BOX_BITS = 3
BOX_LEVELS = 3
# A tile has 2**TILE_BITS rows and columns of cells.
TILE_BITS = 2
TILE = ["tile_x", "tile_y"]


def _distance(dlat: Column, dlng: Column) -> Column:
    return F.sqrt(dlat * dlat + dlng * dlng)


def _cell(level: int = 0) -> Column:
    """The cell of a coordinate (level 0) or one of the ever smaller boxes in it, as one number."""
    shift = BOX_BITS * (BOX_LEVELS - level)
    return F.struct(F.shiftright("x", shift).alias("x"), F.shiftright("y", shift).alias("y"))


def _finest_box(degrees: Column, eps: float) -> Column:
    """Row or column of the finest boxes that a latitude or longitude falls in."""
    return F.floor(degrees / (eps / math.sqrt(2) * (1 - 1e-9) / (1 << BOX_BITS * BOX_LEVELS)))


def _coordinates(points: DataFrame, eps: float) -> DataFrame:
    """One row per distinct coordinate, with its number of points, smallest id, cell and finest box (x, y)."""
    return (points.groupBy("lat", "lng").agg(F.count("*").alias("n"), F.min("id").alias("first"))
            .withColumns({"x": _finest_box(F.col("lat"), eps), "y": _finest_box(F.col("lng"), eps)}).withColumn("cell", _cell()))


def _in_tile(rows: DataFrame, cell: str) -> DataFrame:
    """``rows`` with the tile that their cell lies in."""
    return rows.withColumns({t: F.shiftright(F.col(cell)[c], TILE_BITS) for t, c in zip(TILE, "xy")})


def _in_tiles_around(rows: DataFrame, eps: float, lat: tuple[str, str], lng: tuple[str, str]) -> DataFrame:
    """``rows`` once per tile with a point that can be within ``eps`` of their own, which lie between two latitudes and two
    longitudes."""
    reach = eps * (1 + 1e-9)
    tile = lambda degrees: F.shiftright(_finest_box(degrees, eps), BOX_BITS * BOX_LEVELS + TILE_BITS)
    for name, (low, high) in zip(TILE, (lat, lng)):
        rows = rows.withColumn(name, F.explode(F.sequence(tile(F.col(low) - reach), tile(F.col(high) + reach))))
    return rows


def _boxes(coordinates: DataFrame, level: int, side: str) -> DataFrame:
    """The boxes of a level that hold points: (up, box, and their reach), ``up`` being the box or cell above."""
    return coordinates.groupBy(_cell(level - 1).alias(f"up_{side}"), _cell(level).alias(f"box_{side}")).agg(
        *(f(c).alias(f"{name}_{c}_{side}") for name, f in (("low", F.min), ("high", F.max)) for c in ("lat", "lng")))


def _neighbours(crowded: DataFrame, eps: float) -> DataFrame:
    """(a, b, sure): pairs of cells that may touch; ``sure`` if outermost points of the two are within ``eps``."""
    outermost = {"south": F.min(F.struct("lat", "lng")), "north": F.max(F.struct("lat", "lng")),
                 "west": F.min(F.struct("lng", "lat")), "east": F.max(F.struct("lng", "lat"))}
    cells = crowded.groupBy("cell").agg(*(point.alias(name) for name, point in outermost.items()))
    side = lambda s: cells.select(F.col("cell").alias(s), *(F.col(name).alias(f"{name}_{s}") for name in outermost))
    asking = _in_tiles_around(side("a"), eps, ("south_a.lat", "north_a.lat"), ("west_a.lng", "east_a.lng"))
    gap = lambda low, high, c: F.greatest(F.lit(0.0), F.col(f"{low}_b.{c}") - F.col(f"{high}_a.{c}"), F.col(f"{low}_a.{c}") - F.col(f"{high}_b.{c}"))
    near = [_distance(F.col(f"{p}_a.lat") - F.col(f"{q}_b.lat"), F.col(f"{p}_a.lng") - F.col(f"{q}_b.lng")) <= eps for p in outermost for q in outermost]
    return (asking.join(_in_tile(side("b"), "b").hint("merge"), TILE)
            .where((F.col("a") < F.col("b")) & (_distance(gap("south", "north", "lat"), gap("west", "east", "lng")) <= eps))
            .select("a", "b", reduce(or_, near).alias("sure")))


def touching_cells(crowded: DataFrame, eps: float) -> DataFrame:
    """(a, b): neighbouring cells with a point of one within ``eps`` of a point of the other.

    Pairs whose outermost points don't tell are compared by boxes. Two boxes touch for sure if their farthest corners are within
    ``eps``, and can't if their nearest edges aren't. Pairs in between go on to the next level, and after the last one to a
    comparison of their few points.
    """
    neighbours = stored(_neighbours(crowded, eps), "neighbour-cells")
    found = [neighbours.where("sure").select("a", "b")]
    open_ = neighbours.where("not sure").select("a", "b", F.col("a").alias("up_a"), F.col("b").alias("up_b"))
    gap = lambda c: F.greatest(F.lit(0.0), F.col(f"low_{c}_b") - F.col(f"high_{c}_a"), F.col(f"low_{c}_a") - F.col(f"high_{c}_b"))
    reach = lambda c: F.greatest(F.col(f"high_{c}_b") - F.col(f"low_{c}_a"), F.col(f"high_{c}_a") - F.col(f"low_{c}_b"))
    for level in range(1, BOX_LEVELS + 1):
        pairs = (open_.join(_boxes(crowded, level, "a").hint("merge"), "up_a").join(_boxes(crowded, level, "b").hint("merge"), "up_b")
                 .where(_distance(gap("lat"), gap("lng")) <= eps)
                 .select("a", "b", "box_a", "box_b", (_distance(reach("lat"), reach("lng")) <= eps).alias("sure")))
        pairs = stored(pairs, "cell-pairs")
        found.append(pairs.where("sure").select("a", "b").distinct())
        open_ = pairs.join(found[-1], ["a", "b"], "left_anti").select(
            "a", "b", F.col("box_a").alias("up_a"), F.col("box_b").alias("up_b"))
        if open_.isEmpty():
            break
    else:
        side = lambda s: crowded.select(_cell(BOX_LEVELS).alias(f"up_{s}"), F.col("lat").alias(f"lat_{s}"), F.col("lng").alias(f"lng_{s}"))
        near = _distance(F.col("lat_a") - F.col("lat_b"), F.col("lng_a") - F.col("lng_b")) <= eps
        found.append(open_.join(side("a").hint("merge"), "up_a").join(side("b").hint("merge"), "up_b").where(near).select("a", "b").distinct())
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def dense_areas(points: DataFrame, eps: float, min_points: int) -> DataFrame:
    """(spot, n_dense, n_points, lat, lng) of every connected area of dense points.

    ``points`` has ``id`` and finite ``lat`` and ``lng``, one row per point. A point is dense if at least ``min_points``
    points, itself included, are within ``eps`` of it; dense points within ``eps`` of each other are one area. ``spot`` is
    the smallest id among an area's dense points, ``n_points`` counts all points within ``eps`` of one of them, and ``lat``
    and ``lng`` are the means of the dense ones.
    """
    located = stored(_coordinates(points, eps), "coordinates")
    sizes = stored(located.groupBy("cell").agg(F.sum("n").alias("cell_n")), "cells")
    full = sizes.where(F.col("cell_n") >= min_points).select("cell")
    crowded = stored(located.join(full, "cell", "left_semi"), "crowded-cells")
    sparse = stored(located.join(sizes.where(F.col("cell_n") < min_points), "cell"), "sparse-cells")

    coordinate = ["own_lat", "own_lng", "own_cell"]
    asked = _in_tiles_around(sparse.select(*(F.col(c).alias(f"own_{c}") for c in ("lat", "lng", "cell"))), eps,
                             ("own_lat", "own_lat"), ("own_lng", "own_lng")).hint("merge")
    near = (F.col("own_cell") != F.col("cell")) & (_distance(F.col("own_lat") - F.col("lat"), F.col("own_lng") - F.col("lng")) <= eps)
    # What a sparse coordinate has in reach, per cell: the number of points, and in sparse cells which coordinates.
    # Few sparse coordinates ask in a tile, but a tile can be very crowded; the join holds the side on its right.
    from_crowded = _in_tile(crowded, "cell").join(asked, TILE).where(near).groupBy(*coordinate, "cell", *TILE).agg(F.sum("n").alias("near_n"))
    from_sparse = _in_tile(sparse, "cell").join(asked, TILE).where(near).select(*coordinate, "cell", "lat", "lng", F.col("n").alias("near_n"))
    reached = stored(from_crowded.select(*coordinate, "cell", F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"),
                                         "near_n").union(from_sparse), "points-in-reach")
    around = reached.groupBy(F.col("own_lat").alias("lat"), F.col("own_lng").alias("lng")).agg(F.sum("near_n").alias("around"))
    judged = stored(sparse.join(around, ["lat", "lng"], "left").withColumn(
        "dense", F.col("cell_n") + F.coalesce("around", F.lit(0)) >= min_points), "judged-points")

    dense = judged.where("dense").select("lat", "lng", "n", "first", "cell").union(crowded.select("lat", "lng", "n", "first", "cell"))
    own = judged.select(F.col("lat").alias("own_lat"), F.col("lng").alias("own_lng"), F.col("dense").alias("own_dense"))
    # All points of crowded cells are dense, so only those in sparse cells are looked up.
    in_reach = reached.where("lat is null").select(*coordinate, "cell").union(
        reached.join(judged.where("dense").select("lat", "lng"), ["lat", "lng"], "left_semi").select(*coordinate, "cell"))
    to_dense = stored(in_reach.join(own, ["own_lat", "own_lng"]).select(*coordinate, "own_dense", "cell").distinct(), "dense-in-reach")
    # A cell's dense points belong together, and so do its other points within reach of them.
    links = stored(touching_cells(crowded, eps).union(to_dense.where("own_dense").select("own_cell", "cell")), "touching-cells")
    number = lambda name: F.xxhash64(F.col(f"{name}.x"), F.col(f"{name}.y"))
    components = connected_components(links.toDF("a", "b").select(number("a").alias("a"), number("b").alias("b")))

    def with_area(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("node", number("cell"))
        return keyed.join(components, "node", "left").withColumn("area", F.coalesce("component", "node"))

    areas = with_area(dense).groupBy("area").agg(
        F.min("first").alias("spot"), F.sum("n").alias("n_dense"), (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("lat"),
        (F.sum(F.col("lng") * F.col("n")) / F.sum("n")).alias("lng"))
    beside = judged.where("not dense").select(F.col("lat").alias("own_lat"), F.col("lng").alias("own_lng"), "n", F.col("cell").alias("own_cell"))
    own_cell = beside.join(judged.where("dense").select(F.col("cell").alias("own_cell")).distinct(), "own_cell").select(
        "own_lat", "own_lng", F.col("own_cell").alias("cell"))
    touched = to_dense.where("not own_dense").select("own_lat", "own_lng", "cell").union(own_cell)
    extra = (with_area(touched).select("own_lat", "own_lng", "area").distinct().join(beside, ["own_lat", "own_lng"])
             .groupBy("area").agg(F.sum("n").alias("extra")))
    return areas.join(extra, "area", "left").select(
        "spot", "n_dense", (F.col("n_dense") + F.coalesce("extra", F.lit(0))).alias("n_points"), "lat", "lng")
