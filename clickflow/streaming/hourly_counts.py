"""Live event counts per hour and type from the browser event stream.

Re-sent events may arrive in any later batch, even a year late, so the stream remembers every
event that it has counted, on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.columns import event_time_utc, utc_hour
from clickflow.plans.workspace import make_folder
from clickflow.streaming.state import state_on_disk

COUNTS_SCHEMA = "event_hour timestamp, event_type string, events bigint"


def stream_hourly_events(browser_stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Count each event of the stream once, in its own UTC hour; events without an exact time never.

    Each micro-batch writes how many new events it brought per hour and type to
    ``<out_dir>/batch=<id>``. A batch that is repeated after a failure replaces its own folder,
    and a restart on the same checkpoint goes on after the last finished one.
    """
    make_folder(browser_stream.sparkSession, out_dir)
    new = (browser_stream.select(utc_hour(event_time_utc(F.col("event_timestamp"))).alias("event_hour"),
                                 "event_type", "event_id")
           .where("event_hour IS NOT NULL").dropDuplicates())

    def write_counts(df: DataFrame, batch_id: int) -> None:
        (df.groupBy("event_hour", "event_type").agg(F.count("*").alias("events"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}"))

    with state_on_disk(browser_stream.sparkSession):
        return (new.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .foreachBatch(write_counts).trigger(availableNow=True).start())


def hourly_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events per hour and type so far; can be read while the stream goes on."""
    return (spark.read.schema(COUNTS_SCHEMA).parquet(out_dir)
            .groupBy("event_hour", "event_type").agg(F.sum("events").alias("events")))


# -- Reference SQL (DuckDB) ------------------------------------------------------------

HOURLY_EVENTS_SQL = r"""
SELECT date_trunc('hour', CAST(rtrim(event_timestamp, 'Z') AS TIMESTAMP)) AS event_hour, event_type,
       count(DISTINCT event_id) AS events
FROM browser_events
WHERE regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z?')
GROUP BY 1, 2
"""
