"""Write-once output folders for resumable jobs.

Every attempt to write a step, a model version or a stream batch goes to a new folder ``<key>-<attempt>`` next to
earlier attempts; Spark's ``_SUCCESS`` marker says an attempt is complete. Readers take the newest complete
attempt of each key. A job that is run again after a failure therefore never removes or rewrites anything: its new
attempt simply supersedes the older one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from meridian.session import list_dir, path_exists


def attempt_folder(parent: str, key: int) -> str:
    """A new folder for one attempt at ``key``; names sort by key, then by the time the attempt started."""
    return f"{parent}/{key:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_attempts(spark: SparkSession, parent: str) -> dict[int, str]:
    """For every key under ``parent``, the folder of its newest complete attempt."""
    best: dict[int, str] = {}
    for name in list_dir(spark, parent):
        head = name.split("-", 1)[0]
        if not head.isdigit() or "-" not in name:
            continue
        if not path_exists(spark, f"{parent}/{name}/_SUCCESS"):
            continue
        key = int(head)
        if key not in best or name > best[key].rsplit("/", 1)[-1]:
            best[key] = f"{parent}/{name}"
    return best
