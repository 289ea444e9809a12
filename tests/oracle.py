"""Runs check SQL in DuckDB over the Parquet tables of a data folder and compares with Spark results."""

from __future__ import annotations

import math
import os
import re

import duckdb

TABLE_NAME = re.compile(r"\b(FROM|JOIN)\s+([a-z_]+)\b", re.IGNORECASE)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value + 0.0, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return value


def normalise(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6):
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(duck_rows(data_dir, sql), digits)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]


def read_parts(folder: str) -> list[str]:
    """Lines of the part files of a text output folder, in part order."""
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as handle:
                lines.extend(handle.read().splitlines())
    return lines
