"""Temperature series: cleaning, per-city means, per-country monthly maxima and the comparisons built on them.

Means are computed by an aggregation (partial sums before the shuffle) and joined back, rather than by a window
over each city, so that a city holding a large share of the readings is never sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.parsing import finite_float, number_problem
from meridian.operators.joins import bounded_broadcast

CITY_COLUMNS = ["dt", "AverageTemperature", "City", "Country"]
GLOBAL_COLUMNS = ["dt", "LandAverageTemperature"]

# Groups (cities, country months) small enough to ship to every task when joined back to their readings.
MAX_BROADCAST_GROUPS = 500_000


def classify_readings(df: DataFrame, value_col: str, key_cols: list[str]) -> DataFrame:
    """Adds ``value`` (the measure as a finite 32-bit float) and ``reason`` (why a row fails cleaning, or null)."""
    reason = F.lit(None).cast("string")
    for key in reversed(key_cols):
        reason = F.when(F.col(key).isNull(), F.lit(f"missing {key}")).otherwise(reason)
    problem = number_problem(F.col(value_col))
    reason = F.coalesce(reason, F.when(problem.isNotNull(), F.concat(F.lit(f"{value_col} "), problem)))
    return df.withColumn("_value", finite_float(F.col(value_col))).withColumn("reason", reason)


def clean_city_readings(readings: DataFrame) -> DataFrame:
    """Readings with dt, City, Country and a finite temperature; the temperature as a 32-bit float.

    Repeated rows stay. Text around the number may carry white space; ``NaN``, ``--`` or ``n/a`` are missing.
    """
    return (classify_readings(readings, "AverageTemperature", ["dt", "City", "Country"])
            .where(F.col("reason").isNull())
            .select("dt", F.col("_value").alias("AverageTemperature"), "City", "Country"))


def quarantined_city_readings(readings: DataFrame) -> DataFrame:
    """The rows that :func:`clean_city_readings` drops, as text, with the reason."""
    return (classify_readings(readings, "AverageTemperature", ["dt", "City", "Country"])
            .where(F.col("reason").isNotNull())
            .select(*[F.col(c) for c in CITY_COLUMNS], "reason"))


def clean_global_readings(global_readings: DataFrame) -> DataFrame:
    """Global land baseline rows with dt and a finite land average, as a 32-bit float; repeated months stay."""
    return (classify_readings(global_readings, "LandAverageTemperature", ["dt"])
            .where(F.col("reason").isNull())
            .select("dt", F.col("_value").alias("LandAverageTemperature")))


def repeated_months(global_readings: DataFrame) -> DataFrame:
    """Every dt of the global table that occurs more than once, with how often."""
    return (global_readings.where(F.col("dt").isNotNull())
            .groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def filter_country(clean: DataFrame, country: str) -> DataFrame:
    """Exact, case-sensitive match on Country."""
    return clean.where(F.col("Country") == F.lit(country))


def city_means(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Mean temperature (double) and reading count per group of ``keys``."""
    return clean.groupBy(*keys).agg(
        F.avg(F.col("AverageTemperature").cast("double")).alias("mean"),
        F.count(F.lit(1)).alias("n"))


def flag_above_mean(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Every clean reading with its group mean and whether it lies strictly above it (ties are not above)."""
    means = bounded_broadcast(city_means(clean, keys).select(*keys, F.col("mean").alias("city_mean")),
                              MAX_BROADCAST_GROUPS)
    return (clean.join(means, keys, "inner")
            .withColumn("above", F.col("AverageTemperature").cast("double") > F.col("city_mean")))


def count_above_mean(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``, how many readings lie strictly above the group's own mean; groups with none are absent."""
    return (flag_above_mean(clean, keys).where("above")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))


def country_monthly_max(clean: DataFrame) -> DataFrame:
    """Hottest reading (32-bit float) per Country and dt."""
    return clean.groupBy("Country", "dt").agg(F.max("AverageTemperature").alias("max_temperature"))


def compare_with_baseline(monthly_max: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each country month matched on dt text to every baseline row of that month, flagged when strictly above.

    The baseline has one row per month (a few repeated), so it is broadcast behind a size check.
    """
    base = bounded_broadcast(baseline.select("dt", F.col("LandAverageTemperature").alias("global_temperature")),
                             MAX_BROADCAST_GROUPS)
    return (monthly_max.join(base, "dt", "inner")
            .select("Country", "dt", "max_temperature", "global_temperature",
                    (F.col("max_temperature") > F.col("global_temperature")).alias("above")))


def count_above_baseline(monthly_max: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per country, the comparisons in which its monthly maximum beats the baseline; countries with none are absent."""
    return (compare_with_baseline(monthly_max, baseline).where("above")
            .groupBy("Country").agg(F.count(F.lit(1)).alias("n")))


def busiest_country(clean: DataFrame) -> str | None:
    """The country with the most clean readings (ties to the smallest name); used when no country is given."""
    row = (clean.groupBy("Country").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("Country")).select("Country").first())
    return row[0] if row else None


def dated_readings(clean: DataFrame) -> DataFrame:
    """Clean readings whose dt is a real date ``YYYY-MM-DD``: (Country, City, year, month, value as double)."""
    date = F.when(F.col("dt").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("dt").try_cast("date"))
    return clean.where(date.isNotNull()).select("Country", "City", F.year(date).alias("year"), F.month(date).alias("month"),
                                                F.col("AverageTemperature").cast("double").alias("value"))


def warming_trends(dated: DataFrame) -> DataFrame:
    """(Country, trend, n_readings, n_cities, first_year, last_year): degrees per decade.

    Readings are compared within one city and calendar month only, so neither the season nor which cities report when
    counts as warming. Each group gives its covariance of temperature and year, which Spark merges around the means, so that
    no precision is lost to the size of the years; a country's trend is the ratio of the sums over its groups.
    """
    n = F.count(F.lit(1))
    groups = dated.groupBy("Country", "City", "month").agg(
        n.alias("n"), (F.covar_pop("value", "year") * n).alias("rise"), (F.var_pop("year") * n).alias("spread"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return groups.groupBy("Country").agg(
        F.when(F.sum("spread") > 0, 10 * F.sum("rise") / F.sum("spread")).alias("trend"), F.sum("n").alias("n_readings"),
        F.countDistinct("City").alias("n_cities"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))


def forecast_last_year(dated: DataFrame, recent_years: int = 10) -> DataFrame:
    """(Country, City, month, actual, forecast) for the latest twelve months of all readings, from the earlier ones alone.

    The forecast is the city's mean for the calendar month, moved by how far its last ``recent_years`` years lie above or
    below its long-term means; the fewer such readings, the less it moves.
    """
    number = F.col("year") * 12 + F.col("month")
    last = dated.agg(F.max(number)).first()[0] or 0
    held_out = number > last - 12
    recent = number > last - 12 * (1 + recent_years)
    months = dated.where(~held_out).groupBy("Country", "City", "month").agg(
        F.avg("value").alias("mean"), F.count_if(recent).alias("n"), F.avg(F.when(recent, F.col("value"))).alias("recent"))
    shifts = months.groupBy("Country", "City").agg(
        (F.coalesce(F.sum((F.col("recent") - F.col("mean")) * F.col("n")), F.lit(0.0)) / (F.sum("n") + 24)).alias("shift"))
    label = F.format_string("%04d-%02d", "year", "month")
    actual = dated.where(held_out).groupBy("Country", "City", "month", label.alias("label")).agg(F.avg("value").alias("actual"))
    return actual.join(months.join(shifts, ["Country", "City"]), ["Country", "City", "month"]).select(
        "Country", "City", F.col("label").alias("month"), "actual", (F.col("mean") + F.col("shift")).alias("forecast"))
