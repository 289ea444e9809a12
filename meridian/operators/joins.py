"""Join helpers that keep the broadcast decision tied to a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import stored

# Largest number of rows a side may have to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Marks ``df`` for a broadcast join when it has at most ``max_rows`` rows, else leaves it to a shuffle join.

    The side is written once and counted from the written table, so the decision rests on its real size, nothing is
    computed twice and no cache is left behind. Above the bound Spark plans the join from the table's size in bytes.
    """
    df = stored(df, "join-sides")
    return F.broadcast(df) if df.count() <= max_rows else df
