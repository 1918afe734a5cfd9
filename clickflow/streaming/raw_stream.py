"""Structured Streaming jobs: topics into raw tables, and running ingest counts.

Each entity has one stateless query that decodes its topic and appends to its raw
table's stream folder, partitioned by load month. There is no watermark and no
deduplication: partitions follow load time, so late events are simply appended. The
checkpoint records the source position, so a restart resumes where it stopped and a
restarted query adds no row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow import schemas as S
from clickflow.operators import ingest as I
from clickflow.plans.layers import Warehouse, append_raw, raw_rows, scan_raw_layer, stamp_time
from clickflow.sources.tables import Raw


def _trigger(writer, trigger):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def stream_to_raw(spark: SparkSession, entity: str, transport, warehouse: Warehouse,
                  trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                  checkpoint: str | None = None) -> StreamingQuery:
    """Continuously append the entity's topic to its raw table.

    Each micro-batch decodes its messages, stamps ``_loaded_at`` with the batch time
    (whole seconds) and appends to ``raw/<entity>/stream`` by load month. One
    checkpoint per entity. ``trigger`` is 'availableNow', 'once' or an interval.
    """
    messages = transport.read_stream(spark, entity, max_files_per_trigger)
    rows = stamp_time(I.decode_messages(messages, entity), S.LOADED_AT)
    writer = (raw_rows(rows, entity).writeStream.format("parquet")
              .outputMode("append")
              .partitionBy(S.LOAD_MONTH)
              .option("checkpointLocation", checkpoint or warehouse.checkpoint(f"raw-{entity}"))
              .option("path", warehouse.raw(entity, "stream")))
    return _trigger(writer, trigger).start()


def stream_all_to_raw(spark: SparkSession, transport, warehouse: Warehouse,
                      trigger: str = "availableNow") -> list[StreamingQuery]:
    """Start one ``stream_to_raw`` query per entity, each with its own checkpoint."""
    return [stream_to_raw(spark, e, transport, warehouse, trigger) for e in S.ENTITIES]


def stream_ingest_counts(lines_stream: DataFrame, out_dir: str, checkpoint: str,
                         trigger: str = "availableNow") -> StreamingQuery:
    """Running sent and error counts per mapped file over a stream of delivered lines.

    The state is one row per file (keep it in the RocksDB state store when files are
    many). Each micro-batch writes only the files whose counts it changed, with their
    new totals, to ``<out_dir>/batch=<id>``; ``latest_counts`` reads the newest row per
    file, which equals the batch counts over the lines seen so far. A restart on the
    same checkpoint counts no line twice, and a replayed batch rewrites its own folder.
    """
    counts = I.ingest_counts(lines_stream)

    def write_changes(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    return _trigger(writer, trigger).start()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per file: the newest row written by ``stream_ingest_counts``."""
    changes = spark.read.parquet(out_dir)
    newest = F.max_by(F.struct("topic", "sent", "errors"), "batch").alias("_c")
    return changes.groupBy("file_path").agg(newest).select(
        "file_path", "_c.topic", "_c.sent", "_c.errors")


def replay_topic(spark: SparkSession, transport, topics, warehouse: Warehouse,
                 start: dt.datetime | None = None) -> Raw:
    """Re-read the stored messages of the topics into a raw root, all or those from ``start`` on.

    A message belongs to the time at which it was published. Rows take the message's publish time as ``_loaded_at``, so replaying the same
    topics twice gives the same tables. The current raw tables are not touched: pass
    a ``warehouse`` with a new root.
    """
    for entity in topics:
        messages = transport.read(spark, [entity], start)
        rows = I.decode_messages(messages, entity, keep=("timestamp",)).withColumnRenamed(
            "timestamp", S.LOADED_AT)
        append_raw(rows, entity, warehouse)
    return scan_raw_layer(spark, warehouse)
