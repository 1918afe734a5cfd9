"""Loading delivered files exactly once, and replay from a time. All lines are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.operators.ingest import encode_messages
from clickflow.plans import layers as L
from clickflow.plans import ledger
from clickflow.plans.ledger import load_deliveries
from clickflow.sources.tables import read_raw
from clickflow.sources.transports import DirectoryTransport
from clickflow.streaming.raw_stream import replay_topic
from tests.helpers import df_bag, lines_frame

FIRST = {
    "in/1/browser_events.jsonl": ['{"event_id":"e1"}', "bad", '{"event_id":"e1"}', ""],
    "in/1/device_events.jsonl": ['{"click_id":"c1"}', '{"click_id":"c2"}'],
    "in/1/notes.jsonl": ['{"event_id":"x"}'],
    "in/2/device_events.jsonl": ['{"click_id":"c1"}', '{"click_id":"c2"}'],
    "in/3/device_events.jsonl": ['{"click_id":"c2"}', '{"click_id":"c1"}'],
}
# A retry of an earlier file under another name, and a file of another entity with equal lines.
LATER = {"in/4/device_events.jsonl": FIRST["in/1/device_events.jsonl"],
         "in/4/geo_events.jsonl": FIRST["in/1/device_events.jsonl"]}
EMPTY = "in/1/geo_events.jsonl"


def arrivals(spark, paths):
    """Each file arrives an hour before the one listed after it, so the last copy came first."""
    start = dt.datetime(2024, 3, 31, 20, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, start - dt.timedelta(hours=i)) for i, p in enumerate(paths)],
                                 "file_path string, delivered_at timestamp")


def load(spark, wh, files, *more):
    found = load_deliveries(spark, arrivals(spark, [*files, *more]), lines_frame(spark, files), wh)
    return {r.file_path: (r.status, r.rows_loaded) for r in found.collect()}


EXPECTED = {
    "in/1/browser_events.jsonl": ("loaded", 2), "in/1/device_events.jsonl": ("copy", 0),
    "in/1/notes.jsonl": ("unmapped", 0), "in/2/device_events.jsonl": ("loaded", 2),
    "in/3/device_events.jsonl": ("loaded", 2), EMPTY: ("loaded", 0)}


def counts(spark, wh):
    raw = L.scan_raw_layer(spark, wh)
    return {e: raw.get(e).count() for e in S.ENTITIES}


def test_files_load_once(spark, scratch):
    wh = L.Warehouse(scratch)
    assert load(spark, wh, FIRST, EMPTY) == EXPECTED
    assert counts(spark, wh) == {S.BROWSER: 2, S.LOCATION: 0, S.DEVICE: 4, S.GEO: 0}
    assert load(spark, wh, FIRST, EMPTY) == EXPECTED
    assert load(spark, wh, FIRST | LATER, EMPTY) == EXPECTED | {
        "in/4/device_events.jsonl": ("copy", 0), "in/4/geo_events.jsonl": ("loaded", 2)}
    assert counts(spark, wh) == {S.BROWSER: 2, S.LOCATION: 0, S.DEVICE: 4, S.GEO: 2}
    delivered = L.scan_raw(spark, S.BROWSER, wh).select(F.unix_seconds("_loaded_at")).distinct().collect()
    assert [r[0] for r in delivered] == [1711915200]
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted(r.line for r in bad.collect()) == ["", "bad"]
    L.create_layers(spark, wh)
    assert {e: spark.table(f"raw.{e}").count() for e in S.ENTITIES} == counts(spark, wh)


@pytest.mark.parametrize("stop", ["commit", "raw_rows"])
def test_a_stopped_run_adds_nothing_and_can_be_repeated(spark, scratch, monkeypatch, stop):
    wh = L.Warehouse(scratch)

    def killed(*args):
        if stop == "commit" or S.DEVICE in args:
            raise RuntimeError("killed")
        return L.raw_rows(*args)

    with monkeypatch.context() as patch:
        patch.setattr(ledger, stop, killed)
        with pytest.raises(RuntimeError):
            load(spark, wh, FIRST, EMPTY)
    assert spark.read.parquet(f"{wh.raw(S.BROWSER, 'loads')}").count() == 2  # written, but not committed
    assert set(counts(spark, wh).values()) == {0}
    assert load(spark, wh, FIRST, EMPTY) == EXPECTED
    assert counts(spark, wh) == {S.BROWSER: 2, S.LOCATION: 0, S.DEVICE: 4, S.GEO: 0}


def test_replay_from_any_time_equals_a_filter(spark, data_dir, scratch):
    raw = {e: read_raw(spark, f"{data_dir}/sf0.001", e) for e in (S.DEVICE, S.GEO)}
    topics = DirectoryTransport(f"{scratch}/topics")
    for entity, rows in raw.items():
        topics.publish(encode_messages(rows, entity, [F.col(S.LOADED_AT).alias("timestamp")]))
    times = [dt.datetime(2020, 1, 1), dt.datetime(2024, 2, 10, 13, 7, 9, tzinfo=dt.timezone.utc),
             dt.datetime(2024, 3, 1), dt.datetime(2030, 1, 1)]
    for i, start in enumerate(times):
        again = replay_topic(spark, topics, list(raw), L.Warehouse(f"{scratch}/{i}"), start)
        for entity, rows in raw.items():
            wanted = rows.where(F.col(S.LOADED_AT) >= F.lit(start.replace(tzinfo=dt.timezone.utc)))
            assert df_bag(again.get(entity)) == df_bag(wanted)
    everything, late = (topics.read(spark, [S.DEVICE], t) for t in (times[0], times[2]))
    files = lambda df: df.select(F.input_file_name()).distinct().count()
    assert 0 < files(late) < files(everything) / 2
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
