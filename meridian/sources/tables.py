"""Reading the input tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``. Readers select columns by
name right away so that only those columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.session import list_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Rebalances a scan that yields fewer partitions than the cluster has cores.

    A large table stored as one file or one row group is read by a single task; per-row parsing after such a scan
    would run on one core. Scans of many files already have enough partitions and are left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               rebalance: bool = False) -> DataFrame:
    """Reads table ``name`` from ``data_dir``; keeps only ``columns`` when given.

    ``rebalance`` spreads a scan with too few partitions over all cores (see :func:`spread`).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    df = df.select(*columns) if columns else df
    return spread(df) if rebalance else df


CSV_SUFFIXES = (".csv", ".csv.gz", ".txt")


def is_csv(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a CSV file, or a folder whose data files are CSV."""
    if path.lower().endswith(CSV_SUFFIXES):
        return True
    names = [n for n in list_dir(spark, path) if not n.startswith(("_", "."))]
    return bool(names) and all(n.lower().endswith(CSV_SUFFIXES) for n in names)


def read_text_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a table by header name with every column as text: header CSV, or Parquet with string columns."""
    if is_csv(spark, path):
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.parquet(path)
    return df.select(*[df[c].cast("string").alias(c) for c in columns])
