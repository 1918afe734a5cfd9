"""From delivered JSON lines to topic messages and raw rows.

The whole path runs on the executors without a shuffle: route each line to the topic
of its file, classify it, turn accepted lines into messages, and decode messages into
the raw schema of their entity. Only the per-file counts aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions.columns import bool_from_text
from clickflow.functions.json_lines import (
    ACCEPTED, json_status, member_kinds, member_texts, stripped,
)
from clickflow.sources.jsonl import file_name


def topic_of(path) -> F.Column:
    """The topic of a delivered file: its exact file name looked up in the file map."""
    pairs = []
    for name, topic in S.TOPIC_FILES.items():
        pairs += [F.lit(name), F.lit(topic)]
    return F.try_element_at(F.create_map(*pairs), file_name(F.col(path)))


def route_topics(lines: DataFrame) -> DataFrame:
    """Every line with the topic of its file, NULL when the file name is not mapped."""
    return lines.withColumn("topic", topic_of("file_path"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status``: 'accepted', 'malformed' or 'not_object'."""
    return lines.withColumn("status", json_status(F.col("line")))


def mapped_lines(lines: DataFrame) -> DataFrame:
    """Lines of mapped files only, each with its topic and status.

    Lines that have both already are returned as they are, so a stored result can serve
    every function below without parsing the lines again.
    """
    if {"topic", "status"} <= set(lines.columns):
        return lines
    return validate_lines(route_topics(lines).where(F.col("topic").isNotNull()))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: every rejected line of a mapped file, its text and reason."""
    m = mapped_lines(lines)
    return m.where(F.col("status") != ACCEPTED).select(
        "file_path", "line", F.col("status").alias("reason"))


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Per mapped file: its topic, lines sent (accepted) and errors (rejected)."""
    m = mapped_lines(lines)
    ok = F.col("status") == ACCEPTED
    return m.groupBy("file_path", "topic").agg(
        F.count_if(ok).cast("long").alias("sent"),
        F.count_if(~ok).cast("long").alias("errors"),
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Per entity and member name: accepted lines that hold it, as null and as text.

    Every column of the entity's raw table has a row, with zeros if no line holds it
    (``known``); a name that is no column is one that ingest passes over.
    """
    accepted = mapped_lines(lines).where(F.col("status") == ACCEPTED)
    found = (accepted.select(F.col("topic").alias("entity"), F.explode(member_kinds(F.col("line"))).alias("field", "kind"))
             .groupBy("entity", "field")
             .agg(F.count("*").alias("lines"), F.count_if(F.col("kind") == "null").alias("nulls"),
                  F.count_if(F.col("kind") == "text").alias("texts")))
    columns = lines.sparkSession.createDataFrame(
        [(e, f, True) for e in S.ENTITIES for f in S.PAYLOAD_FIELDS[e]], "entity string, field string, known boolean")
    return (found.join(columns, ["entity", "field"], "full")
            .select("entity", "field", F.coalesce("known", F.lit(False)).alias("known"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "nulls", "texts"))))


def ingest_totals(counts: DataFrame) -> dict:
    """Sent and error totals over per-file counts (a one-row aggregate)."""
    row = counts.agg(F.sum("sent").alias("sent"), F.sum("errors").alias("errors")).first()
    return {"sent": row.sent or 0, "errors": row.errors or 0}


def accepted_messages(lines: DataFrame) -> DataFrame:
    """Accepted lines of mapped files as keyless topic messages (UTF-8 JSON values)."""
    m = mapped_lines(lines).where(F.col("status") == ACCEPTED)
    return m.select("topic", F.encode(stripped(F.col("line")), "UTF-8").alias("value"))


def decode_json(df: DataFrame, text, entity: str, keep=()) -> DataFrame:
    """Columns of an entity's raw schema decoded from JSON object text.

    Members match columns by exact name, unknown members are ignored and a repeated
    name takes its last value. Text columns are never NULL (absent or null gives '');
    ``device_is_mobile`` reads true/false in their usual text and number forms.
    ``keep`` names input columns carried through unchanged.
    """
    fields = list(S.PAYLOAD_FIELDS[entity])
    step = df.select(*keep, member_texts(text, fields).alias("_members"))
    cols = []
    for f in fields:
        v = F.col(f"_members.{f}")
        cols.append((bool_from_text(v) if f in S.BOOLEAN_FIELDS else v).alias(f))
    return step.select(*cols, *keep)


def decode_accepted(lines: DataFrame) -> DataFrame:
    """Accepted lines of mapped files with their topic and decoded members.

    One JSON decode per accepted line covers all four entities: ``_members`` holds
    the union of their fields. Use ``entity_rows`` to take one entity's raw columns.
    """
    m = mapped_lines(lines).where(F.col("status") == ACCEPTED)
    names = sorted({f for e in S.ENTITIES for f in S.PAYLOAD_FIELDS[e]})
    return m.select("topic", member_texts(F.col("line"), names).alias("_members"))


def entity_rows(decoded: DataFrame, entity: str) -> DataFrame:
    """One entity's raw columns from ``decode_accepted`` output."""
    rows = decoded.where(F.col("topic") == entity)
    cols = []
    for f in S.PAYLOAD_FIELDS[entity]:
        v = F.col(f"_members.{f}")
        cols.append((bool_from_text(v) if f in S.BOOLEAN_FIELDS else v).alias(f))
    return rows.select(*cols)


def decode_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Accepted lines of the entity's files, decoded into its raw columns."""
    m = mapped_lines(lines).where((F.col("topic") == entity) & (F.col("status") == ACCEPTED))
    return decode_json(m, F.col("line"), entity)


def decode_messages(messages: DataFrame, entity: str, keep=()) -> DataFrame:
    """Topic messages decoded into the entity's raw columns (no load time)."""
    return decode_json(messages, F.col("value").cast("string"), entity, keep)


def encode_messages(df: DataFrame, entity: str, keep=()) -> DataFrame:
    """Typed raw rows as ``(topic, value)`` JSON messages keeping every payload field.

    ``keep`` names columns or expressions carried beside the message.

    Every member is present, NULL included; ``device_is_mobile`` is a JSON boolean.
    Decoding a message with the entity schema gives the row back without load time.
    """
    payload = F.struct(*[F.col(f) for f in S.PAYLOAD_FIELDS[entity]])
    value = F.to_json(payload, {"ignoreNullFields": "false"})
    return df.select(F.lit(entity).alias("topic"), F.encode(value, "UTF-8").alias("value"), *keep)


# -- Reference SQL (DuckDB) ------------------------------------------------------------

ROUTE_TOPICS_SQL = """
SELECT file_path, line_number,
       CASE regexp_extract(file_path, '[^/]*$')
            WHEN 'browser_events.jsonl' THEN 'browser_events'
            WHEN 'location_events.jsonl' THEN 'location_events'
            WHEN 'device_events.jsonl' THEN 'device_events'
            WHEN 'geo_events.jsonl' THEN 'geo_events' END AS topic
FROM event_lines
"""
