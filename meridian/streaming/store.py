"""Versioned model store: one folder per model, training batch and attempt.

Version ``b`` of a model is derived only from the newest complete version below ``b``, so a replayed batch never
trains on top of itself; its new attempt supersedes the earlier one (see :mod:`meridian.attempts`).
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from meridian.attempts import attempt_folder, latest_attempts

STATE_SCHEMA = "model string, version bigint, state string"


def latest_version(spark: SparkSession, root: str, model: str, below: int | None = None) -> str | None:
    """Folder of the newest complete version (below ``below`` when given), or None."""
    versions = {v: path for v, path in latest_attempts(spark, f"{root}/{model}").items()
                if below is None or v < below}
    return versions[max(versions)] if versions else None


def load(spark: SparkSession, root: str, model: str, below: int | None = None) -> dict | None:
    """The state of the newest complete version (below ``below`` when given), or None."""
    path = latest_version(spark, root, model, below)
    if path is None:
        return None
    row = spark.read.schema(STATE_SCHEMA).parquet(path).first()
    return json.loads(row["state"])


def save(spark: SparkSession, root: str, model: str, version: int, state: dict) -> None:
    """Writes ``state`` (a model-sized dictionary) as a new attempt of version ``version``."""
    df = spark.createDataFrame([(model, version, json.dumps(state))], STATE_SCHEMA)
    df.coalesce(1).write.mode("errorifexists").parquet(attempt_folder(f"{root}/{model}", version))
