"""Reading the email feed as a stream and decoding it batch by batch.

Each feed line is one JSON envelope of emails. Lines of a Parquet feed are de-duplicated by ``line_id`` in the stream's
state, so a replayed line adds nothing; plain text lines are told apart by their place. And every micro-batch is written to a new attempt folder keyed by its batch id: readers
take the newest complete attempt of each batch, so a batch run again after a failure replaces its earlier output
instead of adding to it, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.operators import mail as M
from meridian.attempts import attempt_folder, latest_attempts

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("envelope", T.StringType()),
])

EMAIL_COLUMNS = ["line_id", "feed", "row_no", "subject", "message", "class", "label"]
EMAIL_SCHEMA = ("line_id bigint, feed string, row_no bigint, subject string, message string, class string, "
                "label double")
SUMMARY_SCHEMA = ("line_id bigint, feed string, valid_json boolean, n_entries bigint, n_emails bigint, "
                  "n_dropped bigint, n_spam bigint")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete attempt of every batch written under ``path``; no rows when no batch was written."""
    folders = sorted(latest_attempts(spark, path).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file stream source reads folders or globs; a single file becomes a glob that matches only itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as an unbounded table of lines with a fixed schema, replayed lines removed."""
    path = stream_source_path(spark, path)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).dropDuplicates(["line_id"])


def read_text_feed_stream(spark: SparkSession, source: str, feed: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """(feed, envelope): plain text lines, one envelope each, as an unbounded table.

    ``source`` is a folder of text files, each complete when it appears, or ``socket://host:port``. Such lines carry no
    id: what tells them apart is their place, so equal lines both count (see :func:`with_line_ids`).
    """
    if source.startswith("socket://"):
        host, _, port = source.removeprefix("socket://").rpartition(":")
        lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    else:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.text(stream_source_path(spark, source))
    return lines.select(F.lit(feed).alias("feed"), F.col("value").alias("envelope"))


def with_line_ids(batch: DataFrame) -> DataFrame:
    """``batch`` with a ``line_id`` where it has none: the line's place in the files of its micro-batch, in reading order.

    A stream reads each file in one micro-batch only, and a micro-batch run again after a failure replaces its earlier
    results, so batch and place together name a line for good."""
    return batch if "line_id" in batch.columns else batch.withColumn("line_id", F.monotonically_increasing_id())


def run_feed(spark: SparkSession, source: str, checkpoint: str,
             handle_batch: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None,
             available_now: bool = True, processing_time: str = "5 seconds", text_feed: str | None = None):
    """Runs ``handle_batch(lines, batch_id)`` over the feed; non-empty batches only.

    ``source`` holds Parquet files of feed lines, or plain text lines of the feed that ``text_feed`` names.

    With ``available_now`` the query processes what is there and stops; otherwise it triggers every
    ``processing_time``. A restart with the same ``checkpoint`` continues after the last committed batch.
    """
    def guarded(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            handle_batch(with_line_ids(batch), batch_id)

    lines = (read_text_feed_stream(spark, source, text_feed, max_files_per_trigger) if text_feed
             else read_feed_stream(spark, source, max_files_per_trigger))
    writer = (lines.writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(guarded))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def decoded_batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that writes decoded emails, rejected lines and per-line counts under ``out_dir``."""
    def handle(lines: DataFrame, batch_id: int) -> None:
        entries = M.decode_envelopes(lines.select("line_id", "feed", "envelope")).persist()
        try:
            (M.complete_emails(entries).select(*EMAIL_COLUMNS)
             .write.parquet(attempt_folder(f"{out_dir}/emails", batch_id)))
            (entries.where(~entries["valid_json"]).select("line_id", "feed", "envelope").distinct()
             .write.parquet(attempt_folder(f"{out_dir}/quarantine", batch_id)))
            M.batch_summary(entries).write.parquet(attempt_folder(f"{out_dir}/summary", batch_id))
        finally:
            entries.unpersist()
    return handle


def decode_feed(lines: DataFrame) -> DataFrame:
    """Batch form of the decoding: emails of every distinct line (a line repeated with its id counts once)."""
    entries = M.decode_envelopes(lines.dropDuplicates(["line_id"]).select("line_id", "feed", "envelope"))
    return M.complete_emails(entries).select(*EMAIL_COLUMNS)


def feed_summary(lines: DataFrame) -> DataFrame:
    """Batch form of the per-line counts."""
    entries = M.decode_envelopes(lines.dropDuplicates(["line_id"]).select("line_id", "feed", "envelope"))
    return M.batch_summary(entries)
