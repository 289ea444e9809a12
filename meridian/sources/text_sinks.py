"""Text reports: one line per key, written in key order. Writers refuse an existing folder rather than replace it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, key: str | list[str], value: str, sep: str) -> None:
    """Writes ``key<sep>value`` lines sorted ascending by key.

    The sort is a range-partitioned shuffle, so the part files of ``path`` read in order give the whole report.
    """
    keys = [key] if isinstance(key, str) else list(key)
    line = F.concat_ws(sep, *[F.col(k).cast("string") for k in keys], F.col(value).cast("string"))
    df.orderBy(*keys).select(line.alias("value")).write.text(path)


def write_lines(df: DataFrame, path: str, line: Column | str = "line", order: list[str] | None = None) -> None:
    """Writes one text line per row, optionally ordered."""
    if order:
        df = df.orderBy(*order)
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.text(path)
