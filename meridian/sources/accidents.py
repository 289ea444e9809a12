"""Reading road-accident records.

Records come as JSON lines in which any field may hold a bare ``NaN``. They are read with a declared schema (no
inference): numbers as double, everything else as text, and the two keys with units in their names renamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_COLUMNS = ["ID", "Severity", "Start_Time", "Start_Lat", "Start_Lng", "Description", "Visibility_mi",
               "Precipitation_in", "Weather_Condition", "Sunrise_Sunset"]

JSON_SCHEMA = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("Severity", T.DoubleType()),
    T.StructField("Start_Time", T.StringType()),
    T.StructField("Start_Lat", T.DoubleType()),
    T.StructField("Start_Lng", T.DoubleType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Visibility(mi)", T.DoubleType()),
    T.StructField("Precipitation(in)", T.DoubleType()),
    T.StructField("Weather_Condition", T.StringType()),
    T.StructField("Sunrise_Sunset", T.StringType()),
])


def read_accidents_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the declared schema; a bare NaN reads as NaN in numbers and as the text NaN elsewhere."""
    df = spark.read.schema(JSON_SCHEMA).option("allowNonNumericNumbers", True).option("mode", "PERMISSIVE").json(path)
    return (df.withColumnRenamed("Visibility(mi)", "Visibility_mi")
            .withColumnRenamed("Precipitation(in)", "Precipitation_in")
            .select(*RAW_COLUMNS))


def read_accidents(spark: SparkSession, path: str) -> DataFrame:
    """Accident records from JSON lines (``.json``/``.jsonl``) or from a Parquet table with the same columns."""
    if path.lower().endswith((".json", ".jsonl", ".json.gz")):
        return read_accidents_json(spark, path)
    return spark.read.parquet(path).select(*RAW_COLUMNS)
