"""Temperature jobs over ``city_readings`` and ``global_readings``.

How often was a city above its own mean, and how often was a country's hottest reading of a month above the
global land average of that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import climate as C
from meridian.sources.tables import read_text_table, table_path
from meridian.sources.text_sinks import write_report


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, table_path(data_dir, "city_readings"), C.CITY_COLUMNS)


def _global(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, table_path(data_dir, "global_readings"), C.GLOBAL_COLUMNS)


def clean_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, complete city readings (repeats kept)."""
    return C.clean_city_readings(_readings(spark, data_dir))


def clean_global_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed global land baseline per month (repeated months kept)."""
    return C.clean_global_readings(_global(spark, data_dir))


def city_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and reading count for every (Country, City)."""
    return C.city_means(clean_city_readings(spark, data_dir), ["Country", "City"])


def country_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature trend per country in degrees per decade, free of the seasons and of which cities report when."""
    return C.warming_trends(C.dated_readings(clean_city_readings(spark, data_dir)))


def city_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's last twelve months as forecast from all earlier readings, next to the actual temperatures."""
    return C.forecast_last_year(C.dated_readings(clean_city_readings(spark, data_dir)))


def country_monthly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest city reading per country and month."""
    return C.country_monthly_max(clean_city_readings(spark, data_dir))


def readings_above_city_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading with its (Country, City) mean and whether it lies strictly above it."""
    flagged = C.flag_above_mean(clean_city_readings(spark, data_dir), ["Country", "City"])
    return flagged.select("dt", "City", "Country", "AverageTemperature", "city_mean", "above")


def city_above_mean_counts(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """For one country, per City, the readings strictly above that city's own mean.

    Without ``country`` the country with the most clean readings is used.
    """
    clean = clean_city_readings(spark, data_dir)
    if country is None:
        country = C.busiest_country(clean)
    return C.count_above_mean(C.filter_country(clean, country), ["City"])


def city_above_mean_counts_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-city above-mean counts of every country in one pass."""
    counts = C.count_above_mean(clean_city_readings(spark, data_dir), ["Country", "City"])
    return counts.select("Country", "City", "n")


def country_max_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's monthly maximum next to every global value of that month, flagged when above."""
    return C.compare_with_baseline(country_monthly_max(spark, data_dir), clean_global_readings(spark, data_dir))


def country_above_global_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the months whose hottest reading beats the global land average."""
    return C.count_above_baseline(country_monthly_max(spark, data_dir), clean_global_readings(spark, data_dir))


def run_city_report(spark: SparkSession, readings_path: str, country: str, out_dir: str) -> DataFrame:
    """The city job: reads readings by header name, writes ``City<TAB>n`` lines and the quarantined rows."""
    readings = read_text_table(spark, readings_path, C.CITY_COLUMNS)
    counts = C.count_above_mean(C.filter_country(C.clean_city_readings(readings), country), ["City"])
    write_report(counts, f"{out_dir}/report", "City", "n", "\t")
    C.quarantined_city_readings(readings).write.parquet(f"{out_dir}/quarantine")
    return counts


def run_country_report(spark: SparkSession, readings_path: str, global_path: str, out_dir: str) -> DataFrame:
    """The country job: writes ``Country<TAB>n`` lines, the quarantined rows and the repeated baseline months."""
    readings = read_text_table(spark, readings_path, C.CITY_COLUMNS)
    baseline = read_text_table(spark, global_path, C.GLOBAL_COLUMNS)
    counts = C.count_above_baseline(C.country_monthly_max(C.clean_city_readings(readings)),
                                    C.clean_global_readings(baseline))
    write_report(counts, f"{out_dir}/report", "Country", "n", "\t")
    C.quarantined_city_readings(readings).write.parquet(f"{out_dir}/quarantine")
    C.repeated_months(baseline).write.parquet(f"{out_dir}/repeated_months")
    return counts
