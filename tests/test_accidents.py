import json
import math
import random

import pytest

from meridian.operators import accidents as A
from meridian.operators import geo
from meridian.operators import places as PL
from meridian.plans import accidents as P
from meridian.plans import accidents_sql as S
from meridian.sources.accidents import read_accidents_json
from tests.oracle import assert_same, read_parts

CASES = [
    (P.decode_accidents, S.DECODE_ACCIDENTS),
    (P.complete_accidents, S.COMPLETE_ACCIDENTS),
    (P.hazardous_accidents, S.HAZARDOUS_ACCIDENTS),
    (P.hazard_accidents_per_hour, S.HAZARD_ACCIDENTS_PER_HOUR),
    (P.accidents_within_radius, S.ACCIDENTS_WITHIN_RADIUS_OF_FIRST_PLACE),
    (P.nearest_place_for_accidents, S.NEAREST_PLACE_FOR_ACCIDENTS),
    (P.accidents_per_state_city, S.ACCIDENTS_PER_STATE_CITY),
    (P.accidents_near_point_by_city_state, S.ACCIDENTS_NEAR_FIRST_PLACE_BY_CITY_STATE),
    (P.state_city_report_lines, S.STATE_CITY_REPORT_LINES),
    (P.hazard_accidents_per_state_hour, S.HAZARD_ACCIDENTS_PER_STATE_HOUR),
    (P.hazard_accidents_per_city, S.HAZARD_ACCIDENTS_PER_CITY),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_check_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(query(spark, data_dir), data_dir, sql)


# A made-up accident record that sits on every bound of the hazard filter and on the radius circle.
BOUNDARY = {"Severity": 2, "Start_Time": "2020-01-05 23:10:00.000000000", "Start_Lat": 3.0, "Start_Lng": 4.0,
            "Description": "Left LANE BLOCKED", "Visibility(mi)": 10.0, "Precipitation(in)": 0.2,
            "Weather_Condition": " Heavy Rain ", "Sunrise_Sunset": "Night"}

CHANGES = [
    {"Severity": 1}, {"Visibility(mi)": 10.1}, {"Precipitation(in)": 0.19},
    {"Weather_Condition": "Thunderstorms and Rain"}, {"Sunrise_Sunset": "Day"}, {"Sunrise_Sunset": " Night"},
    {"Description": "lanes blocked"}, {"Severity": "NaN"}, {"Visibility(mi)": None},
    {"Weather_Condition": "NaN"}, {"Description": None}, {"Sunrise_Sunset": "NaN"},
]


def _write_json_lines(path, records):
    lines = []
    for i, rec in enumerate(records):
        text = json.dumps({"ID": f"A-{i}", **rec})
        lines.append(text.replace('"NaN"', "NaN") if "NaN" in text else text)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_boundary_row_counts_at_hour_23(spark, scratch):
    path = f"{scratch}/acc.json"
    _write_json_lines(path, [BOUNDARY])
    out = P.run_hour_report(spark, path, f"{scratch}/out")
    assert [tuple(r) for r in out.collect()] == [(23, 1)]
    assert read_parts(f"{scratch}/out/report") == ["23 1"]


@pytest.mark.parametrize("change", CHANGES, ids=[json.dumps(c) for c in CHANGES])
def test_each_change_removes_the_row(spark, scratch, change):
    path = f"{scratch}/acc.json"
    _write_json_lines(path, [{**BOUNDARY, **change}])
    decoded = A.decode_accidents(read_accidents_json(spark, path))
    assert A.hazardous_accidents(decoded).count() == 0


def test_start_time_forms(spark):
    rows = [("2020-01-05 23:10:00",), ("2020-01-05 23:10:00.5",), ("2020-01-05",), ("2020-01-05T23:10:00",),
            ("2020-01-05 23:10:00 ",), ("2021-02-30 10:00:00",), ("2021-02-28 24:00:00",), ("NaN",), (None,)]
    df = spark.createDataFrame(rows, "Start_Time string")
    from meridian.functions.parsing import strict_timestamp_ntz
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(strict_timestamp_ntz(F.col("Start_Time"))).collect()]
    assert [g is not None for g in got] == [True, True] + [False] * 7
    bad = A.unreadable_start_times(df.withColumn("ID", F.lit("x")))
    assert bad.count() == 5


def test_radius_includes_the_circle(spark, scratch):
    path = f"{scratch}/acc.json"
    _write_json_lines(path, [BOUNDARY, {**BOUNDARY, "Start_Lat": 3.0001}, {**BOUNDARY, "Start_Lat": "NaN"}])
    decoded = A.decode_accidents(read_accidents_json(spark, path))
    got = A.within_radius(decoded, 0.0, 0.0, 5.0).collect()
    assert [(r.ID, r.distance) for r in got] == [("A-0", 5.0)]


def test_nearest_place_ties_far_points_and_report(spark, scratch):
    # Made-up gazetteer: two places share a coordinate; a far point needs the widening search.
    places = spark.createDataFrame([
        ("S2", "b", 0.0, 0.0), ("S1", "z", 0.0, 0.0), ("S1", "a, x", 1.0, 1.0), ("S3", "far", 50.0, 50.0),
    ], "state string, city string, lat double, lng double")
    acc = spark.createDataFrame([
        ("1", 0.1, 0.1), ("2", 0.1, 0.1), ("3", 0.9, 0.9), ("4", 400.0, -300.0), ("5", None, 1.0),
    ], "ID string, Start_Lat double, Start_Lng double")
    located = {r.ID: (r.state, r.city) for r in PL.locate(acc, places).collect()}
    assert located == {"1": ("S1", "z"), "2": ("S1", "z"), "3": ("S1", "a, x"), "4": ("S3", "far")}
    counts = PL.counts_with_state_totals(PL.locate(acc, places))
    lines = sorted((r.state, r.line_no, r.line) for r in PL.state_city_report_lines(counts).collect())
    assert lines == [("S1", 1, "S1"), ("S1", 2, "a, x 1"), ("S1", 3, "z 2"), ("S1", 4, "S1 3"),
                     ("S3", 1, "S3"), ("S3", 2, "far 1"), ("S3", 3, "S3 1")]


def test_state_report_job(spark, scratch, data_root):
    data_dir = f"{data_root}/sf0.001"
    places = spark.read.parquet(f"{data_dir}/places.parquet")
    lat, lng = P.default_centre(places)
    counts = P.run_state_report(spark, f"{data_dir}/accidents.parquet", f"{data_dir}/places.parquet",
                                lat, lng, 1.0, f"{scratch}/out")
    lines = read_parts(f"{scratch}/out/report")
    n_states = counts.where("is_total").count()
    assert len(lines) == counts.count() + n_states


def test_extreme_coordinates_get_a_place(spark):
    # Made-up points: one absurdly far, one infinite.
    places = spark.createDataFrame([("S1", "a", 0.0, 0.0), ("S2", "b", 1.0, 1.0)],
                                   "state string, city string, lat double, lng double")
    acc = spark.createDataFrame([("1", 1e6, 1e6), ("2", float("inf"), 0.0), ("3", 0.9, 0.9), ("4", 1e300, 5.0)],
                                "ID string, Start_Lat double, Start_Lng double")
    got = {r.ID: (r.state, r.city) for r in PL.locate(acc, places).collect()}
    # Squares of 1e300 overflow, so every distance of point 4 is infinite and the smallest names win.
    assert got == {"1": ("S2", "b"), "2": ("S1", "a"), "3": ("S2", "b"), "4": ("S1", "a")}


def test_far_points_are_compared_with_few_places(spark):
    rng = random.Random(5)
    places = [(f"S{i % 9}", f"c{i}", rng.uniform(30, 40), rng.uniform(-100, -90)) for i in range(1000)]
    points = [(rng.uniform(60, 80), rng.uniform(-40, -20)) for _ in range(100)] + [(1e9, -1e9), (35.0, -95.0)]
    gazetteer = spark.createDataFrame(places, "state string, city string, lat double, lng double")
    frame = spark.createDataFrame(points, "lat double, lng double")
    found = {(r.lat, r.lng): (r.distance, r.state, r.city) for r in geo.nearest_places(frame, gazetteer).collect()}
    assert found == {(a, b): min((math.sqrt((a - p[2]) ** 2 + (b - p[3]) ** 2), p[0], p[1]) for p in places)
                     for a, b in points}


def test_accidents_stay_where_they_are_when_located(spark):
    accidents = spark.range(2000).selectExpr("id as ID", "id % 50 * 0.1 as Start_Lat", "id % 37 * 0.1 as Start_Lng")
    gazetteer = spark.createDataFrame([("A", f"c{i}", i % 5 * 1.0, i // 5 * 1.0) for i in range(25)], "state string, city string, lat double, lng double")
    located = geo.with_nearest_place(accidents, "Start_Lat", "Start_Lng", gazetteer)
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert located.count() == 2000
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan


def test_places_listed_many_times_leave_no_more_points_far_from_all(spark, monkeypatch):
    looked_up, search = [], geo._nearest_in_boxes

    def counted(points, places, extent):
        looked_up.append(points.count())
        return search(points, places, extent)

    monkeypatch.setattr(geo, "_nearest_in_boxes", counted)
    once = [("S", f"c{i}{j}", float(i), float(j)) for i in range(5) for j in range(5)]
    points = spark.createDataFrame([(i + 0.5, j + 0.5) for i in range(4) for j in range(4)], "lat double, lng double")
    found = [sorted(geo.nearest_places(points, spark.createDataFrame(once * n, "state string, city string, lat double, lng double")).collect())
             for n in (1, 400)]
    assert found[0] == found[1] and len(found[0]) == 16
    assert looked_up == [0, 0]
