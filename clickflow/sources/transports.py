"""Topic transports: where published messages live and how they are read back.

Both transports carry keyless messages as ``(topic, value binary, timestamp)``, so the
decoding, raw-table and mart code downstream is the same for either.

* ``DirectoryTransport`` keeps each topic as Parquet files under ``<root>/topic=<name>``, in
  one folder per UTC day of the messages' times. Publishing appends files; batch readers
  open only the topics and days they ask for, and a streaming reader picks up new files after
  its checkpointed position.
* ``KafkaTransport`` uses Spark's Kafka source and sink. The publish options wait for
  all replicas, retry three times and keep one request in flight per connection. It
  needs the spark-sql-kafka connector on the classpath and a reachable broker; it has
  not been exercised in this repository's tests, which use the directory transport.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.columns import utc_date
from clickflow.plans.workspace import make_folder

_STORED = T.StructType([
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("day", T.DateType(), True),
])


def _utc(moment: dt.datetime) -> dt.datetime:
    """A moment with its time zone; one without is taken as UTC."""
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def _stamped(messages: DataFrame) -> DataFrame:
    if "timestamp" in messages.columns:
        return messages.select("topic", "value", "timestamp")
    return messages.select(
        "topic", "value", F.date_trunc("second", F.current_timestamp()).alias("timestamp")
    )


@dataclass(frozen=True)
class DirectoryTransport:
    """Topics as append-only Parquet folders under one root."""

    root: str

    def topic_path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/topic={topic}"

    def publish(self, messages: DataFrame) -> None:
        """Append ``(topic, value[, timestamp])`` rows; each topic and day has its own folder.

        Messages that bring their own times are gathered by day first and sorted by time, so a
        long history makes few files; Spark splits days that hold very much.
        """
        rows = _stamped(messages).withColumn("day", utc_date(F.col("timestamp")))
        if "timestamp" in messages.columns:
            rows = rows.hint("rebalance", "topic", "day").sortWithinPartitions("topic", "day", "timestamp")
        rows.write.mode("append").partitionBy("topic", "day").parquet(self.root)

    def read(self, spark: SparkSession, topics, start: dt.datetime | None = None) -> DataFrame:
        """Every stored message of the given topics, or those from ``start`` on.

        A topic without messages adds no rows. Only the folders of these topics and days are
        read, and of the first day only the parts that reach ``start``.
        """
        stored = spark.read.schema(T.StructType([*_STORED.fields, T.StructField("topic", T.StringType())]))
        found = stored.parquet(self.root).where(F.col("topic").isin(list(topics)))
        if start is not None:
            start = _utc(start)
            first = start.astimezone(dt.timezone.utc).date()
            found = found.where((F.col("day") >= F.lit(first)) & (F.col("timestamp") >= F.lit(start)))
        return found.select("topic", "value", "timestamp")

    def read_stream(self, spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """New messages of a topic, which may still be empty."""
        make_folder(spark, self.topic_path(topic))
        reader = spark.readStream.schema(_STORED)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.topic_path(topic)).select(
            F.lit(topic).alias("topic"), "value", "timestamp")


@dataclass(frozen=True)
class KafkaTransport:
    """Topics on a Kafka cluster, through Spark's Kafka connector."""

    bootstrap_servers: str
    producer_options: dict = field(default_factory=lambda: {
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    })

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select("topic", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", self.bootstrap_servers)
        for k, v in self.producer_options.items():
            writer = writer.option(k, v)
        writer.save()

    def read(self, spark: SparkSession, topics, start: dt.datetime | None = None) -> DataFrame:
        """Every stored message of the given topics, or those from ``start`` on.

        The broker looks up the first offset of that time in its own index.
        """
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("subscribe", ",".join(topics))
                  .option("endingOffsets", "latest"))
        if start is None:
            return reader.option("startingOffsets", "earliest").load().select("topic", "value", "timestamp")
        start = _utc(start)
        return (reader.option("startingTimestamp", str(int(start.timestamp() * 1000)))
                .option("startingOffsetsByTimestampStrategy", "latest")
                .load().where(F.col("timestamp") >= F.lit(start))
                .select("topic", "value", "timestamp"))

    def read_stream(self, spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .load()
                .select("topic", "value", "timestamp"))


def transport_from_conf(spark: SparkSession, default_root: str):
    """Kafka when ``clickflow.kafka.bootstrap.servers`` is set, else a topic directory."""
    servers = spark.conf.get("clickflow.kafka.bootstrap.servers", None)
    if servers:
        return KafkaTransport(servers)
    return DirectoryTransport(default_root)
