"""Road-accident jobs over ``accidents`` and the ``places`` gazetteer.

At what local hours do severe night-time accidents in bad weather happen, and how many accidents lie near a
point (or anywhere) per state and city of the nearest place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import accidents as A
from meridian.operators import places as P
from meridian.operators.hot_spots import dense_areas
from meridian.sources.accidents import read_accidents
from meridian.sources.tables import read_table, table_path
from meridian.sources.text_sinks import write_lines, write_report

# Radius in degrees used when none is given: about the size of a metro area.
DEFAULT_RADIUS = 1.0


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accidents(spark, table_path(data_dir, "accidents"))


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places", ["place_id", "state", "city", "lat", "lng"])


def default_centre(places: DataFrame) -> tuple[float, float]:
    """The first place of the gazetteer (smallest place_id): the centre used when none is given."""
    row = places.orderBy("place_id").select("lat", "lng").first()
    return float(row["lat"]), float(row["lng"])


def decode_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed accident records, every missing-value form as null, start times parsed."""
    return A.decode_accidents(_raw(spark, data_dir))


def complete_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents with every field the hazard filter reads."""
    return A.complete_accidents(decode_accidents(spark, data_dir))


def hazardous_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents passing the full hazard condition, whatever their start time."""
    return (A.hazardous_accidents(decode_accidents(spark, data_dir))
            .select("ID", "Start_Time", "Severity", "Weather_Condition", "Description"))


def hazard_accidents_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazardous accidents per local start hour."""
    return A.count_per_hour(A.hazardous_accidents(decode_accidents(spark, data_dir)))


def accidents_within_radius(spark: SparkSession, data_dir: str, lat: float | None = None,
                            lng: float | None = None, d: float = DEFAULT_RADIUS) -> DataFrame:
    """Accidents within ``d`` degrees (flat distance) of (lat, lng); the first place by default."""
    if lat is None or lng is None:
        lat, lng = default_centre(_places(spark, data_dir))
    raw = _raw(spark, data_dir).where(A.radius_box(lat, lng, d))
    return A.within_radius(A.decode_accidents(raw), lat, lng, d).select("ID", "Start_Lat", "Start_Lng", "distance")


def nearest_place_for_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, city and distance of the nearest place for every located accident row."""
    located = P.locate(decode_accidents(spark, data_dir), _places(spark, data_dir))
    return located.select("ID", "state", "city", "distance")


def accidents_per_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident counts per state and city of the nearest place, with state subtotals."""
    located = P.locate(decode_accidents(spark, data_dir), _places(spark, data_dir))
    return P.counts_with_state_totals(located)


def accidents_near_point_by_city_state(spark: SparkSession, data_dir: str, lat: float | None = None,
                                       lng: float | None = None, d: float = DEFAULT_RADIUS) -> DataFrame:
    """Counts per state and city, with state subtotals, of the accidents within ``d`` degrees of a point."""
    places = _places(spark, data_dir)
    if lat is None or lng is None:
        lat, lng = default_centre(places)
    raw = _raw(spark, data_dir).where(A.radius_box(lat, lng, d))
    near = A.within_radius(A.decode_accidents(raw), lat, lng, d).drop("distance")
    return P.counts_with_state_totals(P.locate(near, places))


def state_city_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-state report of accidents_per_state_city as numbered lines."""
    return P.state_city_report_lines(accidents_per_state_city(spark, data_dir))


def hazard_accidents_per_state_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazardous accidents with a start time, per state of the nearest place and local hour."""
    hazardous = A.hazardous_accidents(decode_accidents(spark, data_dir)).where(F.col("Start_Time").isNotNull())
    located = P.locate(hazardous, _places(spark, data_dir))
    return located.groupBy("state", F.hour("Start_Time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def hazard_accidents_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazardous accidents (any start time) with both coordinates, per state and city of the nearest place."""
    hazardous = A.hazardous_accidents(decode_accidents(spark, data_dir))
    located = P.locate(hazardous, _places(spark, data_dir))
    return located.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n"))


def accident_black_spots(spark: SparkSession, data_dir: str, eps: float = 0.02, min_points: int = 5) -> DataFrame:
    """Connected areas where every accident has at least ``min_points`` (itself included) within ``eps`` degrees."""
    located = _raw(spark, data_dir).select("ID", F.col("Start_Lat").alias("lat"), F.col("Start_Lng").alias("lng")).where(
        "abs(lat) < double('infinity') and abs(lng) < double('infinity')")
    points = located.groupBy(F.col("ID").alias("id")).agg(F.min(F.struct("lat", "lng")).alias("at")).select("id", "at.*")
    return dense_areas(points, eps, min_points).withColumnRenamed("n_points", "n_accidents")


def run_hour_report(spark: SparkSession, accidents_path: str, out_dir: str) -> DataFrame:
    """The hour job: ``hour n`` lines ascending by hour, and the rows with an unreadable start time."""
    raw = read_accidents(spark, accidents_path)
    counts = A.count_per_hour(A.hazardous_accidents(A.decode_accidents(raw)))
    write_report(counts, f"{out_dir}/report", "hour", "n", " ")
    A.unreadable_start_times(raw).write.parquet(f"{out_dir}/quarantine")
    return counts


def run_state_report(spark: SparkSession, accidents_path: str, places_path: str, lat: float, lng: float,
                     d: float, out_dir: str) -> DataFrame:
    """The near-point job: counts per state and city within ``d`` of (lat, lng), and the per-state text report."""
    raw = read_accidents(spark, accidents_path).where(A.radius_box(lat, lng, d))
    places = spark.read.parquet(places_path).select("state", "city", "lat", "lng")
    near = A.within_radius(A.decode_accidents(raw), lat, lng, d).drop("distance")
    counts = P.counts_with_state_totals(P.locate(near, places))
    lines = P.state_city_report_lines(counts)
    write_lines(lines, f"{out_dir}/report", "line", order=["state", "line_no"])
    return counts
