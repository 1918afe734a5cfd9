"""Live enriched events: every browser event with its page, campaign, device and place so far.

Two streaming queries keep the current rows of every key: one of each event's browser and page
rows, one of each click's device and place rows. A micro-batch writes only the keys that it
brought rows for, so its work does not grow with the history. Readers join the newest rows of
events and clicks. An event is therefore there as soon as its browser row is, and a late device
row corrects all events of its click by a single written row, however many they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow import schemas as S
from clickflow.operators.joins import filled
from clickflow.operators.prepare import WIDE_COLUMNS, latest_row
from clickflow.plans.workspace import make_folder
from clickflow.sources.tables import Raw
from clickflow.streaming.state import state_on_disk

#: What is kept by which key.
SIDES = {"event_id": (S.BROWSER, S.LOCATION), "click_id": (S.DEVICE, S.GEO)}


def _current_rows(streams: Raw, key: str) -> DataFrame:
    """``key`` and, per entity, its current row: the one that batch cleaning keeps."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        streams.get(e).where(F.col(key) != "").withColumn("_entity", F.lit(e)) for e in SIDES[key]))
    return rows.groupBy(key).agg(*(latest_row(e, F.col("_entity") == e).alias(e) for e in SIDES[key]))


def stream_wide_events(streams: Raw, out_dir: str, checkpoint: str) -> list[StreamingQuery]:
    """Start the two queries over streams of the four raw tables, until all input is read.

    Rows may come in any order, in any batches and repeatedly, and count however late they are.
    A restart on the same ``checkpoint`` goes on where it stopped, and a repeated batch rewrites
    its own folder. Read the result with ``wide_events_now`` at any time.
    """
    spark = streams.browser.sparkSession

    def write_to(folder: str):
        def write(changed: DataFrame, batch_id: int) -> None:
            changed.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        return write

    queries = []
    with state_on_disk(spark):
        for key in SIDES:
            make_folder(spark, f"{out_dir}/{key}")
            queries.append(_current_rows(streams, key).writeStream.outputMode("update")
                           .option("checkpointLocation", f"{checkpoint}/{key}")
                           .foreachBatch(write_to(f"{out_dir}/{key}")).trigger(availableNow=True).start())
    return queries


def _newest(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    rows = [T.StructField(e, T.StructType([f for f in S.raw_schema(e).fields if f.name != key]))
            for e in SIDES[key]]
    schema = T.StructType([T.StructField(key, T.StringType()), *rows, T.StructField("batch", T.LongType())])
    written = spark.read.schema(schema).parquet(f"{out_dir}/{key}")
    return (written.groupBy(key).agg(F.max_by(F.struct(*SIDES[key]), "batch").alias("row"))
            .select(key, "row.*"))


def wide_events_now(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per browser event as of now, equal to ``wide_events`` over all rows read so far."""
    events = (_newest(spark, out_dir, "event_id").where(F.col(S.BROWSER).isNotNull())
              .select("event_id", f"{S.BROWSER}.*", S.LOCATION).drop(S.LOADED_AT))
    clicks = _newest(spark, out_dir, "click_id").withColumnRenamed("click_id", "_click")
    joined = (events.join(clicks, F.col("click_id") == F.col("_click"), "left")
              .select(*events.columns[:-1], *(f"{e}.{c}" for e in (S.LOCATION, S.DEVICE, S.GEO)
                                              for c in S.PAYLOAD_FIELDS[e] if c not in SIDES)))
    return joined.select(*(F.col(c) if c == "device_is_mobile" else filled(c).alias(c) for c in WIDE_COLUMNS))
