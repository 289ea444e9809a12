"""Web pages as WARC archives, and the captures that archives hold.

Writing: each page becomes three records, the request, the response and metadata, tied together by concurrent-to
identifiers. Of pages with the same payload only one keeps it; the others refer to that one. Spark's text writer ends each
record with the empty lines that WARC asks for, so archives are committed like any other output.

Reading: archives are cut where a version line may begin, and pieces are put together again until a record has its stated
length, so a payload may itself hold archive text. Records are then joined into one nested row per capture.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.tables import stored

#: What the version line of every record begins with.
VERSION = "WARC/1."
RECORD_SCHEMA = ("record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, "
                 "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of some bytes in base32: five bytes at a time, as a number in base 32 written with other digits."""
    digest = F.sha1(data)
    parts = (F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def _record_id(kind: str, page: str = "") -> Column:
    """An identifier that follows from a page's id, address and payload."""
    parts = (F.coalesce(F.col(page + name).cast("string"), F.lit("")) for name in ("page_id", "url"))
    digits = F.md5(F.concat_ws(" ", F.lit(kind), "digest", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _lines(**headers: Column) -> Column:
    """``Name: value`` lines without those whose value is null."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in headers.items()))


def _record(block: Column, content_type: str, **headers: Column) -> Column:
    length = _lines(Content_Type=F.lit(content_type), Content_Length=F.octet_length(block).cast("string"))
    return F.concat(F.lit(f"{VERSION}1\r\n"), _lines(**headers), F.lit("\r\n"), length, F.lit("\r\n\r\n"), block)


def with_kept_copy(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, digest, n_bytes, ...) with ``kept``: the page_id and url of the page that keeps the payload,
    the one with the largest page_id; null where no other page has it or it is under ``least_bytes`` long.

    Payloads with very many copies, at most 10,000 of them, are looked up by a broadcast; the rest by a join on the digest.
    """
    shared = stored(pages.where(F.col("n_bytes") >= least_bytes).groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("kept"), F.count("*").alias("copies")).where("copies > 1"), "shared-payloads")
    crowd = max(1000, (shared.agg(F.sum("copies")).first()[0] or 0) // 10_000)
    crowded = shared.where(F.col("copies") > crowd).select("digest", F.col("kept").alias("crowd_kept"))
    rest = shared.where(F.col("copies") <= crowd).select(F.col("digest").alias("looked_up"), "kept")
    found = pages.join(F.broadcast(crowded), "digest", "left")
    spread = F.when(F.col("crowd_kept").isNull(), F.col("digest")).otherwise(F.concat_ws(" ", "digest", "page_id"))
    found = found.withColumn("looked_up", spread).join(rest, "looked_up", "left")
    return found.withColumn("kept", F.coalesce("crowd_kept", "kept")).drop("crowd_kept", "looked_up")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, pages_per_file: int = 100_000) -> None:
    """Writes ``pages`` (page_id, url, html) to the new folder ``path`` as gzip files of WARC records.

    A null html is an empty payload. Of pages with the same payload of ``least_bytes`` or more, the one with the largest
    page_id is a response and the others revisit it. An address with white space or control characters is percent-encoded,
    and a null one is left out. Rows that are repeated in full get the same identifiers, so they are one capture.
    """
    html = F.coalesce("html", F.lit(""))
    rows = with_kept_copy(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                                       base32_sha1(html).alias("digest"), F.octet_length(html).alias("n_bytes")), least_bytes)
    revisit = F.col("kept").isNotNull() & ~F.struct("page_id", "url").eqNullSafe(F.col("kept"))
    uri = F.when(F.col("url").rlike(r"[\x00-\x20\x7F]"), F.url_encode("url")).otherwise(F.col("url"))
    common = {"WARC_Date": F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")), "WARC_Target_URI": uri}
    to_response = {"WARC_Concurrent_To": _record_id("response")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n_bytes").cast("string"),
                    F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    response = _record(
        http, "application/http; msgtype=response", WARC_Type=F.when(revisit, "revisit").otherwise("response"), WARC_Record_ID=_record_id("response"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"), WARC_Refers_To=F.when(revisit, _record_id("response", "kept.")),
        WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), **common)
    request = _record(F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")), "application/http; msgtype=request",
                      WARC_Type=F.lit("request"), WARC_Record_ID=_record_id("request"), **to_response, **common)
    about = _lines(page_id=F.col("page_id").cast("string"), refers_to_page_id=F.when(revisit, F.col("kept.page_id").cast("string")))
    metadata = _record(about, "application/warc-fields", WARC_Type=F.lit("metadata"), WARC_Record_ID=_record_id("metadata"), **to_response, **common)
    (rows.select(F.explode(F.array(request, response, metadata)))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", 3 * pages_per_file).text(path))


def _headers(text: bytes) -> list[tuple[str, str]]:
    """(lower-case name, value) of each ``Name: value`` line."""
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n"))
    return [(name.strip().lower(), value.strip()) for name, colon, value in pairs if colon]


def _length(headers: dict[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return int(length) if length.isascii() and length.isdigit() else None


def whole_length(data: bytes) -> int | None:
    """The length of a record, from its minor version to the end of its block; None while its headers are incomplete."""
    head, end, _ = data.partition(b"\r\n\r\n")
    length = _length(dict(_headers(head)))
    return len(head) + len(end) + length if end and length is not None else None


def parse_record(data: bytes) -> tuple:
    """The columns of RECORD_SCHEMA for a whole record from its minor version on."""
    head, _, block = data.partition(b"\r\n\r\n")
    pairs = _headers(head)
    own = dict(pairs)
    kind, content = own.get("warc-type"), own.get("content-type", "")
    digest, size, payload, fields = own.get("warc-payload-digest", "").rpartition(":")[2] or None, None, None, None
    if content.startswith("application/warc-fields"):
        fields = dict(_headers(block))
    elif content.startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _length(dict(_headers(http)))
    else:
        payload = block
    if kind == "revisit":
        payload = None
    elif payload is not None:
        digest, size = b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    together = [value for name, value in pairs if name == "warc-concurrent-to"]
    return (own.get("warc-record-id"), kind, own.get("warc-target-uri"), own.get("warc-date"), together, own.get("warc-refers-to"), digest, size,
            fields, payload)


class Assembler:
    """Puts the pieces of one file together to whole records. A piece that begins no record is skipped between records."""

    def __init__(self):
        self.parts, self.size, self.whole = [], 0, None

    def add(self, piece: bytes) -> bytes | None:
        """Takes what follows the next ``VERSION`` of the file; returns the record that it completes, if any."""
        if not self.parts and piece[1:3] != b"\r\n":
            return None
        piece = VERSION.encode() + piece if self.parts else piece
        self.parts.append(piece)
        self.size += len(piece)
        if self.whole is None:
            self.whole = whole_length(b"".join(self.parts))
        if self.whole is None or self.size < self.whole:
            return None
        record = b"".join(self.parts)[:self.whole]
        self.__init__()
        return record


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip files below ``path``: RECORD_SCHEMA.

    The payload is what follows the HTTP headers, or the whole block of other records; its digest and size are taken from the
    bytes themselves, but for revisits, which only state them. ``fields`` holds the lines of a metadata record. Each file is
    read by one task, record by record. What is not a whole record, such as the end of a file that was cut off, is left out.
    """
    columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def assemble(frames):
        file, records = None, Assembler()
        for frame in frames:
            found, size = [], 0
            for source, piece in zip(frame["file"], frame["piece"]):
                if source != file:
                    file, records = source, Assembler()
                if record := records.add(piece):
                    found.append(parse_record(record))
                    size += len(record)
                if size > 1 << 24:
                    yield pd.DataFrame(found, columns=columns)
                    found, size = [], 0
            yield pd.DataFrame(found, columns=columns)

    pieces = spark.read.option("lineSep", VERSION).option("pathGlobFilter", "*.gz").text(path)
    return pieces.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInPandas(
        assemble, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource: its own columns, and the requests and metadata records that belong to it as
    arrays of structs (``requests``, ``metadata``), empty where there are none.

    Records belong together where either names the other as concurrent. A record that was read twice counts once. ``records``
    is read several times, so store it first, without the payload if that isn't needed.
    """
    records = records.dropDuplicates(["record_id"])
    answer = F.col("type").isin("response", "revisit", "resource")
    answers, others = records.where(answer), records.where(F.col("type").isin("request", "metadata"))
    links = others.select("record_id", F.explode("concurrent_to").alias("capture_id")).union(
        answers.select(F.explode("concurrent_to"), "record_id")).distinct()
    other = F.struct(*(name for name in records.columns if name != "concurrent_to"))
    nested = links.join(others, "record_id").groupBy("capture_id").agg(
        *(F.collect_list(F.when(F.col("type") == kind, other)).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))))
    found = answers.join(nested.withColumnRenamed("capture_id", "record_id"), "record_id", "left")
    return found.withColumns({name: F.coalesce(name, F.array()) for name in ("requests", "metadata")})
