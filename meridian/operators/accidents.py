"""Road accidents: decoding, the hazard filter, radius search and per-hour counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.parsing import nan_text_to_null, nan_to_null, strict_timestamp_ntz, strip_white_space

NUMERIC = ["Severity", "Start_Lat", "Start_Lng", "Visibility_mi", "Precipitation_in"]
TEXT = ["Description", "Weather_Condition", "Sunrise_Sunset"]
DECODED_COLUMNS = ["ID", "Severity", "Start_Time", "Start_Lat", "Start_Lng", "Description", "Visibility_mi",
                   "Precipitation_in", "Weather_Condition", "Sunrise_Sunset"]

# The fields the hazard filter reads; a row missing any of them cannot be judged.
HAZARD_FIELDS = ["Severity", "Sunrise_Sunset", "Visibility_mi", "Precipitation_in", "Weather_Condition",
                 "Description"]

# Weather conditions that count as bad weather, compared lower-cased and stripped, for equality.
HAZARD_WEATHER = ["heavy snow", "thunderstorm", "heavy rain", "heavy rain showers", "blowing dust"]

# Phrases of a lower-cased description that mark a blocked road or an overturned vehicle.
HAZARD_PHRASES = ["lane blocked", "shoulder blocked", "overturned vehicle"]


def decode_accidents(raw: DataFrame) -> DataFrame:
    """Typed records: NaN and the text NaN become null; Start_Time is parsed strictly as a local timestamp."""
    cols = {c: nan_to_null(F.col(c)) for c in NUMERIC}
    cols.update({c: nan_text_to_null(F.col(c)) for c in TEXT})
    cols["Start_Time"] = strict_timestamp_ntz(F.col("Start_Time"))
    return raw.select(F.col("ID"), *[cols[c].alias(c) for c in DECODED_COLUMNS[1:]])


def unreadable_start_times(raw: DataFrame) -> DataFrame:
    """Rows whose Start_Time is present (not null, not NaN) but is not a real ``yyyy-MM-dd HH:mm:ss[.f]``."""
    text = nan_text_to_null(F.col("Start_Time"))
    return raw.where(text.isNotNull() & strict_timestamp_ntz(text).isNull()).withColumn(
        "reason", F.lit("unreadable Start_Time"))


def complete_accidents(decoded: DataFrame) -> DataFrame:
    """Rows with every field the hazard filter reads."""
    cond = F.lit(True)
    for c in HAZARD_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return decoded.where(cond)


def hazard_condition(min_severity: float = 2, period: str = "Night", max_visibility: float = 10,
                     min_precipitation: float = 0.2, weather: list[str] = HAZARD_WEATHER,
                     phrases: list[str] = HAZARD_PHRASES):
    """Severe, at the given period of day, poor visibility, wet, bad weather and a blocking incident; bounds inclusive.

    The period must match exactly (case and spaces count); the weather is compared stripped and lower-cased.
    """
    description = F.lower(F.col("Description"))
    blocked = F.lit(False)
    for phrase in phrases:
        blocked = blocked | description.contains(phrase)
    return ((F.col("Severity") >= min_severity)
            & (F.col("Sunrise_Sunset") == F.lit(period))
            & (F.col("Visibility_mi") <= max_visibility)
            & (F.col("Precipitation_in") >= min_precipitation)
            & F.lower(strip_white_space(F.col("Weather_Condition"))).isin(*weather)
            & blocked)


def hazardous_accidents(decoded: DataFrame, **thresholds) -> DataFrame:
    """Complete rows that meet the full hazard condition, whatever their start time."""
    return complete_accidents(decoded).where(hazard_condition(**thresholds))


def count_per_hour(df: DataFrame) -> DataFrame:
    """Rows per local start hour; rows without a start time are not counted and empty hours are absent."""
    return (df.where(F.col("Start_Time").isNotNull())
            .groupBy(F.hour("Start_Time").alias("hour")).agg(F.count(F.lit(1)).alias("n")))


def within_radius(decoded: DataFrame, lat: float, lng: float, d: float) -> DataFrame:
    """Rows whose flat distance in degrees to (lat, lng) is at most ``d``, with that distance.

    A slightly padded bounding box comes first: it can reach the Parquet scan as a range filter, and the padding
    keeps every point that the exact test accepts.
    """
    pad = abs(d) * 1e-9 + 1e-12
    box = (F.col("Start_Lat").between(lat - d - pad, lat + d + pad)
           & F.col("Start_Lng").between(lng - d - pad, lng + d + pad))
    dlat = F.col("Start_Lat") - F.lit(lat)
    dlng = F.col("Start_Lng") - F.lit(lng)
    distance = F.sqrt(dlat * dlat + dlng * dlng)
    return (decoded.where(F.col("Start_Lat").isNotNull() & F.col("Start_Lng").isNotNull() & box)
            .withColumn("distance", distance)
            .where(F.col("distance") <= d))


def radius_box(lat: float, lng: float, d: float):
    """The padded bounding box of the circle, on the raw coordinate columns (NaN never falls inside)."""
    pad = abs(d) * 1e-9 + 1e-12
    return (F.col("Start_Lat").between(lat - d - pad, lat + d + pad)
            & F.col("Start_Lng").between(lng - d - pad, lng + d + pad))
