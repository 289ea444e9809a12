import math
import random

import pytest

from meridian.operators import hot_spots
from meridian.operators.hot_spots import dense_areas
from meridian.plans.accidents import accident_black_spots
from meridian.sources.accidents import JSON_SCHEMA


def slow(points, eps, least):
    """All pairs compared."""
    near = {a: [b for b in points if math.sqrt((points[a][0] - points[b][0]) ** 2 + (points[a][1] - points[b][1]) ** 2) <= eps] for a in points}
    dense = {a for a in points if len(near[a]) >= least}
    found, left = {}, set(dense)
    while left:
        area, open_ = set(), [min(left)]
        while open_:
            one = open_.pop()
            if one not in area:
                area.add(one)
                open_ += [b for b in near[one] if b in dense]
        left -= area
        found[min(area)] = (len(area), len({b for a in area for b in near[a]}), *(pytest.approx(sum(points[a][i] for a in area) / len(area)) for i in (0, 1)))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_equals_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    spots = [(rng.uniform(0, 4), rng.uniform(-4, 0), rng.choice([0.1, 0.3, 0.8])) for _ in range(8)]
    rows = [(lat + rng.gauss(0, r), lng + rng.gauss(0, r)) for lat, lng, r in rng.choices(spots, k=900)]
    rows += [(round(rng.uniform(-1, 5), 1), round(rng.uniform(-5, 1), 1)) for _ in range(300)]  # many exactly 0.1 apart
    rows += [(2.0, -2.0)] * 200 + [(2.0 + 0.15 * math.cos(i), -2.0 + 0.15 * math.sin(i)) for i in range(200)]  # a crowded point in a ring
    points = {f"P{i}": row for i, row in enumerate(rows)}
    df = spark.createDataFrame([(i, *row) for i, row in points.items()], "id string, lat double, lng double")
    for eps, least in ((0.1, 5), (0.15, 12)):
        got = {r.spot: tuple(r)[1:] for r in dense_areas(df, eps, least).collect()}
        assert got == slow(points, eps, least)


def test_no_dense_points(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0), ("b", 1.0, 1.0)], "id string, lat double, lng double")
    assert dense_areas(df, 0.1, 2).count() == dense_areas(df.limit(0), 0.1, 2).count() == 0


def test_tables_of_neighbour_cells_are_not_broadcast(spark, monkeypatch):
    plans, store = {}, hot_spots.stored

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(hot_spots, "stored", watched)
    rows = [(f"P{i}", i % 40 * 0.03, i % 7 * 0.03) for i in range(400)] + [(f"Q{i}", 5.0 + i, 5.0) for i in range(40)]
    dense_areas(spark.createDataFrame(rows, "id string, lat double, lng double"), 0.1, 5).count()
    assert "Broadcast" not in plans["points-in-reach"]


def test_neighbours_meet_in_one_of_few_tiles(spark):
    """A coordinate is copied to at most four tiles, and each coordinate in reach is in exactly one of them."""
    eps, rng = 0.1, random.Random(5)
    rows = [(round(rng.uniform(-1, 1), 1), round(rng.uniform(-1, 1), 1)) for _ in range(60)] + [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(200)]
    points = hot_spots._coordinates(spark.createDataFrame([(str(i), *row) for i, row in enumerate(rows)], "id string, lat double, lng double"), eps)
    tiles = {(r.lat, r.lng): (r.tile_x, r.tile_y) for r in hot_spots._in_tile(points, "cell").collect()}
    asked = {}
    for r in hot_spots._in_tiles_around(points, eps, ("lat", "lat"), ("lng", "lng")).collect():
        asked.setdefault((r.lat, r.lng), []).append((r.tile_x, r.tile_y))
    assert max(map(len, asked.values())) <= 4
    for a in tiles:
        for b in tiles:
            if math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) <= eps:
                assert asked[a].count(tiles[b]) == 1


def test_no_join_gathers_rows_without_a_coordinate(spark, monkeypatch):
    """What lies in a crowded cell is noted without a coordinate; an outer join would send all those rows to one task."""
    plans, store = {}, hot_spots.stored

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(hot_spots, "stored", watched)
    rows = [(f"P{i}", i % 40 * 0.03, i % 7 * 0.03) for i in range(400)]
    dense_areas(spark.createDataFrame(rows, "id string, lat double, lng double"), 0.1, 5).count()
    assert "LeftOuter" not in plans["touching-cells"] + plans["dense-in-reach"]


def test_black_spots_of_odd_rows(spark, scratch):
    """Made-up accidents: repeated ids count once; missing, infinite and far-off coordinates are in no spot."""
    near = [(f"A{i}", 40.0 + i * 0.001, -75.0) for i in range(5)]
    odd = [near[0], near[0], ("B1", None, -75.0), ("B2", 40.0, None), ("B3", math.nan, -75.0), ("B4", math.inf, -75.0), ("B5", 1e300, -1e300),
           ("C1", 40.0235, -75.0), ("C2", 41.0, -75.0), ("C2", 41.0, -75.0)]
    columns = "ID string, Start_Lat double, Start_Lng double"
    df = spark.createDataFrame(near + odd, columns)
    for field in JSON_SCHEMA:
        name = {"Visibility(mi)": "Visibility_mi", "Precipitation(in)": "Precipitation_in"}.get(field.name, field.name)
        if name not in df.columns:
            df = df.selectExpr("*", f"cast(null as {field.dataType.simpleString()}) as {name}")
    df.write.parquet(f"{scratch}/accidents.parquet")
    (spot,) = accident_black_spots(spark, scratch).collect()
    assert tuple(spot)[:3] == ("A0", 5, 6) and (spot.lat, spot.lng) == pytest.approx((40.002, -75.0))
    df.limit(0).write.parquet(f"{scratch}/empty/accidents.parquet")
    assert accident_black_spots(spark, f"{scratch}/empty").count() == 0
