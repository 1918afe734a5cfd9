"""Deduplicated WARC archives: equal payloads are stored once and revisited.

Payload digests are grouped to find the record that keeps each payload. All others become
revisit records that refer to it. Archives are written and read through Spark, so they can
lie in any store that Spark reaches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickflow.plans.workspace import store

#: Records and payload bytes per archive file, at most. An archive is read whole by one task.
RECORDS_PER_FILE = 1_000
BYTES_PER_FILE = 256 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

RECORD_SCHEMA = ("record_id string, record_type string, key string, url string, "
                 "payload_digest string, refers_to_record string, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers write it: 40 bits make 8 digits."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, n, 10), 16, 32), 8, "0") for n in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *_BASE32_DIGITS)


def _record_id(key: Column, digest: Column) -> Column:
    """A stable URN for a key and its payload, shaped like a UUID."""
    h = F.md5(F.concat_ws("|", key.cast("string"), digest).cast("binary"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _headers(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is NULL is left out, line breaks are escaped."""
    lines = [F.concat(F.lit(f"{name}: "),
                      F.regexp_replace(F.regexp_replace(
                          F.lit(value) if isinstance(value, str) else value.cast("string"),
                          "\r", "%0D"), "\n", "%0A"),
                      F.lit("\r\n")) for name, value in fields]
    return F.concat(*(F.coalesce(line, F.lit("")) for line in lines))


def deduplicate(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide for ``(key, url, payload)`` records which keep their payload.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the largest
    key keeps it (``refers_to`` is NULL); the others refer to its key. Only digests and keys
    are grouped, with partial aggregation, so a payload that a third of all records share is
    one row when it is joined back, and that join can be split. Payloads that occur once are
    left out of it: where few repeat, Spark sees a small table and moves no payload.
    """
    hashed = records.withColumn("payload_digest", payload_digest(F.col("payload")))
    originals = store(hashed.where(F.octet_length("payload") >= min_bytes)
                      .groupBy("payload_digest").agg(F.max("key").alias("original"),
                                                     F.count("*").alias("records"))
                      .where("records > 1").drop("records"), "warc-originals")
    return (hashed.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("original") != F.col("key"), F.col("original")))
            .drop("original"))


def write_archives(pages: DataFrame, path: str, key_col: str = "page_id", url_col: str = "url",
                   text_col: str = "html", min_bytes: int = 0,
                   date: dt.datetime | None = None) -> None:
    """Write each row as a response or revisit record of WARC 1.1 archives under ``path``.

    A NULL text is an empty payload; a NULL URL or key leaves its header out. Repeated rows
    give repeated records. Every record gets fresh headers, with ``date`` (default: now) as
    the capture time. Spark writes the files; a record ends in a line feed, which is what its
    text writer puts after each row. The largest payload decides how many records a file takes.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    seen = Observation()
    records = deduplicate(
        pages.select(F.col(key_col).alias("key"), F.col(url_col).alias("url"),
                     F.coalesce(text_col, F.lit("")).alias("payload"))
        .observe(seen, F.max(F.octet_length("payload")).alias("largest")), min_bytes)
    largest = 0 if pages.isEmpty() else seen.get["largest"]
    per_file = BYTES_PER_FILE // max(largest, 1)
    revisit, digest = F.col("refers_to").isNotNull(), F.col("payload_digest")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _headers(
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", F.octet_length("payload"))), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    head = F.concat(F.lit("WARC/1.1\r\n"), _headers(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record_id(F.col("key"), digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to"), digest))),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("Record-Key", F.col("key")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length("block"))), F.lit("\r\n"))
    (records.withColumn("block", block)
     .select(F.concat(head, F.col("block"), F.lit("\r\n\r")).alias("value"))
     .write.option("maxRecordsPerFile", max(1, min(RECORDS_PER_FILE, per_file))).text(path))


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive, in the order of ``RECORD_SCHEMA``.

    The stated length of each block is followed, so payloads may hold anything.
    """
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        payload = content[content.index(b"\r\n\r\n", start) + 4:at]
        at += 4
        yield (fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("Record-Key"),
               fields.get("WARC-Target-URI"),
               fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               fields.get("WARC-Refers-To"), payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, as written: revisits have no payload."""

    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in files:
            for content in batch["content"]:
                yield pd.DataFrame(parse_archive(content), columns=columns, dtype=object)

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInPandas(parse, RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``payload_bytes`` and ``refers_to``, the key of the original response.

    Revisit records are joined to the response they refer to, which knows the payload's size;
    a response refers to itself here, which spreads responses evenly over the join. A revisit
    whose response is missing keeps NULL there. Everything but the payloads is stored first, so
    that the archives are read once.
    """
    sized = store(records.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                  .drop("payload"), "warc-headers")
    originals = (sized.where("record_type = 'response'").groupBy(F.col("record_id").alias("original"))
                 .agg(F.max("payload_bytes").alias("original_bytes"), F.max("key").alias("refers_to")))
    return (sized.join(originals, F.coalesce("refers_to_record", "record_id") == F.col("original"), "left")
            .withColumn("payload_bytes", F.col("original_bytes"))
            .withColumn("refers_to", F.when(F.col("record_type") == "revisit", F.col("refers_to")))
            .drop("original", "original_bytes"))
