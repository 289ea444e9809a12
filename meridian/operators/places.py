"""Accident counts per state and city of the nearest place, and the per-state text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.geo import with_nearest_place
from meridian.session import stored


def locate(accidents: DataFrame, places: DataFrame) -> DataFrame:
    """Every located accident row (repeats kept) with the state, city and distance of its nearest place."""
    return with_nearest_place(accidents, "Start_Lat", "Start_Lng", places)


def counts_with_state_totals(located: DataFrame) -> DataFrame:
    """Rows per (state, city) with ``is_total`` false, plus one row per state (city null, is_total true).

    A state total counts accidents, not cities. There is no grand total. Counting per city first keeps the
    shuffle to partial counts; the state totals are summed from those. The counts are written once, so that no reader
    locates the accidents again.
    """
    per_city = stored(located.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n")), "city-counts")
    per_state = per_city.groupBy("state").agg(F.sum("n").alias("n"))
    return (per_city.select("state", "city", "n", F.lit(False).alias("is_total"))
            .unionByName(per_state.select("state", F.lit(None).cast("string").alias("city"), "n",
                                          F.lit(True).alias("is_total"))))


def state_city_report_lines(counts: DataFrame) -> DataFrame:
    """Per state: line 1 the state name, then ``city n`` per city in code-point order, then ``state total``."""
    cities = counts.where(~F.col("is_total"))
    totals = counts.where(F.col("is_total"))
    in_state = Window.partitionBy("state").orderBy("city")
    city_lines = cities.select("state", (F.row_number().over(in_state) + 1).alias("line_no"),
                               F.concat_ws(" ", "city", F.col("n").cast("string")).alias("line"))
    n_cities = cities.groupBy("state").agg(F.count(F.lit(1)).alias("k"))
    header = totals.select("state", F.lit(1).alias("line_no"), F.col("state").alias("line"))
    footer = (totals.join(n_cities, "state", "left")
              .select("state", (F.coalesce(F.col("k"), F.lit(0)) + 2).cast("int").alias("line_no"),
                      F.concat_ws(" ", "state", F.col("n").cast("string")).alias("line")))
    return (header.unionByName(city_lines.withColumn("line_no", F.col("line_no").cast("int")))
            .unionByName(footer))
