"""Delivered files with missing entities, broken text and odd paths. All lines are made up."""

import os

import pytest

from clickflow import schemas as S
from clickflow.functions.columns import event_time_utc, plain_decimal, tag_normal_form
from clickflow.operators import ingest as I
from clickflow.plans import jobs
from clickflow.plans import layers as L
from clickflow.plans import refresh as R
from clickflow.sources.jsonl import read_jsonl
from clickflow.streaming import raw_stream as ST
from clickflow.sources.transports import DirectoryTransport
from pyspark.sql import functions as F
from tests.helpers import df_bag, lines_frame, raw_from_json


def test_statuses_of_odd_numbers_and_text(spark):
    cases = {'{"a":+Infinity}': "malformed", '{"a":-INF}': "malformed", '{"a":INF}': "malformed",
             '{"a":-Infinity,"b":NaN}': "accepted", '{"a":"\\" INF +I"}': "accepted",
             '{"a":' + "7" * 1500 + "}": "accepted"}
    df = lines_frame(spark, {"geo_events.jsonl": list(cases)})
    assert {r.line: r.status for r in I.validate_lines(df).collect()} == cases
    assert I.decode_lines(df, S.GEO).count() == 3


def test_half_an_emoji_is_replaced(spark):
    df = lines_frame(spark, {"geo_events.jsonl": ['{"click_id":"a\\ud83d"}', '{"click_id":"\\ud83d\\ude00"}']})
    assert {r.click_id for r in I.decode_lines(df, S.GEO).collect()} == {"a�", "\U0001f600"}


@pytest.fixture()
def no_device(spark, scratch):
    """Tables of two deliveries without a device file, stored as a folder of parts."""
    lines = {f"in/{d}/{e}.jsonl": ['{"event_id":"1","click_id":"c"}', "bad"]
             for d in "ab" for e in S.ENTITIES if e != S.DEVICE}
    lines_frame(spark, lines).repartition(3).write.parquet(f"{scratch}/event_lines.parquet")
    return scratch


def test_a_missing_entity_fails_nothing_else(spark, no_device):
    messages = jobs.send_files_to_topics(spark, no_device).groupBy("topic").count().collect()
    assert {r.topic: r["count"] for r in messages} == {e: 2 for e in S.ENTITIES if e != S.DEVICE}
    assert {r.topic for r in jobs.replay_topic(spark, no_device).collect()} == {
        e for e in S.ENTITIES if e != S.DEVICE}
    assert jobs.stream_device_to_raw(spark, no_device).count() == 0
    assert jobs.stream_geo_to_raw(spark, no_device).count() == 2
    report = jobs.publish_each_delivery(spark, no_device).collect()
    assert len(report) == 8
    assert {tuple(r)[2:] for r in report if r.topic == S.DEVICE} == {("missing", None, None)}
    assert {tuple(r)[2:] for r in report if r.topic != S.DEVICE} == {("sent", 1, 1)}
    assert df_bag(jobs.stream_ingest_counts(spark, no_device)) == df_bag(jobs.ingest_counts(spark, no_device))


def test_paths_come_back_as_delivered(spark, scratch):
    for folder in ("b 1", "é+%20"):
        os.makedirs(f"{scratch}/in box/{folder}")
        with open(f"{scratch}/in box/{folder}/geo_events.jsonl", "w") as f:
            f.write("{}\n")
    got = {r.file_path for r in read_jsonl(spark, f"{scratch}/in box").collect()}
    assert got == {"b 1/geo_events.jsonl", "é+%20/geo_events.jsonl"}


def test_text_with_a_line_break_is_not_exact(spark):
    row = spark.createDataFrame([("2024-03-01 10:00:00\n", "12.5\n", " Abc \n")], "t string, n string, u string").select(
        event_time_utc(F.col("t")), plain_decimal(F.col("n")), tag_normal_form(F.col("u"))).first()
    assert tuple(row) == (None, None, "abc \n")


def test_keyless_rows_affect_no_date(spark):
    event = {"event_id": "1", "click_id": "", "event_timestamp": "2024-01-01 00:00:00"}
    old = raw_from_json(spark, {S.BROWSER: [event]})
    new = raw_from_json(spark, {S.DEVICE: [{"click_id": ""}], S.LOCATION: [{"event_id": ""}]})
    assert R.affected_dates(old, new).count() == 0


def test_raw_names_show_batch_and_stream_rows(spark, scratch):
    rows = raw_from_json(spark, {S.GEO: [{"click_id": "a"}, {"click_id": "b"}]})
    for name in ("one", "two"):
        warehouse = L.Warehouse(f"{scratch}/{name}")
        L.append_raw(rows.geo, S.GEO, warehouse)
        transport = DirectoryTransport(warehouse.topics())
        transport.publish(I.encode_messages(rows.geo.limit(1), S.GEO))
        ST.stream_to_raw(spark, S.GEO, transport, warehouse).awaitTermination()
        L.create_layers(spark, warehouse)
        stored = L.scan_raw(spark, S.GEO, warehouse)
        assert df_bag(spark.table("raw.geo_events")) == df_bag(stored) and stored.count() == 3


def test_a_failed_funnel_is_an_error(spark, data_dir, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("no funnel today")
    monkeypatch.setitem(R.MART_BUILDERS, "funnel_analysis", broken)
    with pytest.raises(R.MartBuildError):
        jobs.ingest_then_refresh_funnel(spark, f"{data_dir}/sf0.001")


def test_click_joins_read_each_table_once(spark, data_dir):
    for job in (jobs.join_device_fill, jobs.join_geo_fill):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan parquet") == 2
