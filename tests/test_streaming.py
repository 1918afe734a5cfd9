"""Streaming ingest: equal to batch, resumable, and replayable."""

import glob

import pytest
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.operators import ingest as I
from clickflow.operators.prepare import wide_events
from clickflow.plans import layers as L
from clickflow.sources.tables import Raw, read_lines, read_raw_tables
from clickflow.sources.transports import DirectoryTransport
from clickflow.streaming import raw_stream as ST
from clickflow.streaming import wide_stream as W
from tests.helpers import df_bag


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_stream_equals_batch_and_restart_adds_nothing(spark, tables, scratch):
    wh = L.Warehouse(scratch)
    lines = read_lines(spark, tables)
    transport = DirectoryTransport(wh.topics())
    device = I.accepted_messages(lines).where(F.col("topic") == S.DEVICE)
    cols = list(S.PAYLOAD_FIELDS[S.DEVICE])
    batch = df_bag(I.decode_lines(lines, S.DEVICE).select(*cols))

    transport.publish(device)
    ST.stream_to_raw(spark, S.DEVICE, transport, wh, max_files_per_trigger=1).awaitTermination()
    stream = spark.read.parquet(wh.raw(S.DEVICE, "stream"))
    assert df_bag(stream.select(*cols)) == batch

    # A restart on the same checkpoint finds nothing new.
    ST.stream_to_raw(spark, S.DEVICE, transport, wh).awaitTermination()
    assert spark.read.parquet(wh.raw(S.DEVICE, "stream")).count() == len(batch)

    # A newly published file adds exactly its own rows.
    transport.publish(device)
    ST.stream_to_raw(spark, S.DEVICE, transport, wh).awaitTermination()
    stream = spark.read.parquet(wh.raw(S.DEVICE, "stream"))
    assert df_bag(stream.select(*cols)) == sorted(batch + batch, key=repr)

    stamp = stream.agg(F.max("_loaded_at")).first()[0]
    months = {r.load_month for r in stream.select("load_month").distinct().collect()}
    assert stamp.microsecond == 0
    assert max(months) == stamp.year * 100 + stamp.month


def test_stream_ingest_counts_equal_batch(spark, tables, scratch):
    lines = read_lines(spark, tables)
    src = f"{scratch}/lines"
    lines.repartition(3).write.parquet(src)
    stream = spark.readStream.schema(S.LINES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(src)
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    ST.stream_ingest_counts(stream, out, ck).awaitTermination()
    assert len(glob.glob(f"{out}/batch=*")) == 3
    batch = df_bag(I.ingest_counts(lines))
    assert df_bag(ST.latest_counts(spark, out)) == batch
    # A restart on the same checkpoint finds no new lines and changes nothing.
    ST.stream_ingest_counts(
        spark.readStream.schema(S.LINES_SCHEMA).parquet(src), out, ck).awaitTermination()
    assert df_bag(ST.latest_counts(spark, out)) == batch
    # New lines of a file already seen raise its counts; no line is counted twice.
    lines.where(F.col("file_path").endswith("/geo_events.jsonl")).write.mode("append").parquet(src)
    ST.stream_ingest_counts(
        spark.readStream.schema(S.LINES_SCHEMA).parquet(src), out, ck).awaitTermination()
    doubled = df_bag(I.ingest_counts(lines.unionByName(
        lines.where(F.col("file_path").endswith("/geo_events.jsonl")))))
    assert df_bag(ST.latest_counts(spark, out)) == doubled


def test_replay_twice_gives_same_tables(spark, tables, scratch):
    wh = L.Warehouse(scratch)
    transport = DirectoryTransport(wh.topics())
    transport.publish(I.accepted_messages(read_lines(spark, tables)))
    a = ST.replay_topic(spark, transport, S.ENTITIES, L.Warehouse(f"{scratch}/r1"))
    b = ST.replay_topic(spark, transport, S.ENTITIES, L.Warehouse(f"{scratch}/r2"))
    for e in S.ENTITIES:
        assert df_bag(a.get(e)) == df_bag(b.get(e))
    lines = read_lines(spark, tables)
    assert a.get(S.BROWSER).count() == I.decode_lines(lines, S.BROWSER).count()


def test_all_four_streams(spark, tables, scratch):
    wh = L.Warehouse(scratch)
    transport = DirectoryTransport(wh.topics())
    lines = read_lines(spark, tables)
    transport.publish(I.accepted_messages(lines))
    for q in ST.stream_all_to_raw(spark, transport, wh):
        q.awaitTermination()
    for e in S.ENTITIES:
        cols = list(S.PAYLOAD_FIELDS[e])
        got = spark.read.parquet(wh.raw(e, "stream")).select(*cols)
        assert df_bag(got) == df_bag(I.decode_lines(lines, e).select(*cols))


def test_wide_events_in_any_order_and_across_a_restart(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")

    def deliver(part):
        """Add a third of each table, in no order; pages, devices and places come a part later."""
        for e in S.ENTITIES:
            mine = part if e == S.BROWSER else part - 1
            (raw.get(e).where(F.pmod(F.xxhash64("*"), F.lit(3)) == mine).orderBy(F.xxhash64(S.LOADED_AT, S.KEYS[e]))
             .repartition(2).write.mode("append").parquet(f"{scratch}/{e}"))

    def run():
        streams = Raw(*(spark.readStream.schema(S.raw_schema(e)).option("maxFilesPerTrigger", "1")
                        .parquet(f"{scratch}/{e}") for e in S.ENTITIES))
        for query in W.stream_wide_events(streams, f"{scratch}/wide", f"{scratch}/ck"):
            query.awaitTermination()
        return W.wide_events_now(spark, f"{scratch}/wide")

    deliver(0)
    first = run()
    assert first.count() > 0 and first.where("page_url_path || device_type || geo_country != ''").isEmpty()
    for part in (1, 2, 3):
        deliver(part)
    assert df_bag(run()) == df_bag(wide_events(raw))
    written = len(glob.glob(f"{scratch}/wide/*/batch=*"))
    assert df_bag(run()) == df_bag(wide_events(raw))
    assert len(glob.glob(f"{scratch}/wide/*/batch=*")) == written
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
