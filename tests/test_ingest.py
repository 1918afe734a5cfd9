"""Routing, counting, quarantine, decoding and encoding of delivered lines."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.operators import ingest as I
from clickflow.sources.jsonl import read_jsonl
from tests.helpers import bag, df_bag, lines_frame

# Made-up delivered files for the test, including unmapped and twice-delivered ones.
FILES = {
    "in/b1/browser_events.jsonl": ['{"event_id":"e1","click_id":"c1"}', "", '{"event_id":"e2"} x', "7"],
    "in/b1/device_events.jsonl": ['{"click_id":"c1","device_is_mobile":"yes"}'],
    "in/b1-retry/device_events.jsonl": ['{"click_id":"c1","device_is_mobile":"yes"}'],
    "in/b1/summary.jsonl": ['{"files":4}'],
    "in/b1/Browser_Events.jsonl": ['{"event_id":"e3"}'],
}


@pytest.fixture(scope="module")
def lines(spark):
    return lines_frame(spark, FILES)


def test_route_topics(lines):
    got = {(r.file_path, r.line_number): r.topic for r in I.route_topics(lines).collect()}
    assert got[("in/b1/browser_events.jsonl", 1)] == "browser_events"
    assert got[("in/b1-retry/device_events.jsonl", 1)] == "device_events"
    assert got[("in/b1/summary.jsonl", 1)] is None
    assert got[("in/b1/Browser_Events.jsonl", 1)] is None


def test_ingest_counts(lines):
    got = df_bag(I.ingest_counts(lines))
    assert got == bag([
        ("in/b1/browser_events.jsonl", "browser_events", 1, 3),
        ("in/b1/device_events.jsonl", "device_events", 1, 0),
        ("in/b1-retry/device_events.jsonl", "device_events", 1, 0),
    ])


def test_rejected_lines(lines):
    got = df_bag(I.rejected_lines(lines))
    assert got == bag([
        ("in/b1/browser_events.jsonl", "", "malformed"),
        ("in/b1/browser_events.jsonl", '{"event_id":"e2"} x', "malformed"),
        ("in/b1/browser_events.jsonl", "7", "not_object"),
    ])


def test_sent_plus_errors_equals_lines(lines):
    counts = I.ingest_counts(lines).agg(F.sum(F.col("sent") + F.col("errors"))).first()[0]
    mapped = I.route_topics(lines).where(F.col("topic").isNotNull()).count()
    assert counts == mapped


def test_decode_keeps_repeats_and_twice_delivered_files(lines):
    devices = I.decode_lines(lines, "device_events").collect()
    assert len(devices) == 2
    assert all(r.device_is_mobile is True and r.os == "" for r in devices)
    browser = I.decode_lines(lines, "browser_events").collect()
    assert [(r.event_id, r.click_id, r.event_type) for r in browser] == [("e1", "c1", "")]


def test_encode_round_trip(spark):
    # Made-up raw rows with Unicode, spaces and a NULL boolean.
    rows = [("c1", "iOS 17", "iOS", "Europe/Berlin", "Mobile", None, "", "d1"),
            ("c2", " Linux ", "Линукс", "", "Computer", False, "u 2", "")]
    df = spark.createDataFrame(rows, S.payload_schema("device_events"))
    msgs = I.encode_messages(df, "device_events")
    values = [json.loads(bytes(r.value).decode("utf-8")) for r in msgs.collect()]
    assert {tuple(v.keys()) for v in values} == {S.PAYLOAD_FIELDS["device_events"]}
    assert values[0]["device_is_mobile"] is None and values[1]["device_is_mobile"] is False
    back = I.decode_messages(msgs, "device_events")
    assert df_bag(back) == df_bag(df)


def test_read_jsonl(spark, scratch):
    import os
    os.makedirs(f"{scratch}/inbox/a", exist_ok=True)
    with open(f"{scratch}/inbox/a/geo_events.jsonl", "w", newline="", encoding="utf-8") as fh:
        fh.write('{"click_id":"c1"}\r\n\n  x\ty \n{"a":1}\rtail\na\r\r\nb\r\x85\nc\r\u2028\n')
    got = bag(read_jsonl(spark, scratch).collect(), ["file_path", "line"])
    assert got == bag([
        ("inbox/a/geo_events.jsonl", '{"click_id":"c1"}'),
        ("inbox/a/geo_events.jsonl", ""),
        ("inbox/a/geo_events.jsonl", "  x\ty "),
        ("inbox/a/geo_events.jsonl", '{"a":1}\rtail'),
        ("inbox/a/geo_events.jsonl", "a\r"),
        ("inbox/a/geo_events.jsonl", "b\r\x85"),
        ("inbox/a/geo_events.jsonl", "c\r\u2028"),
    ])


def test_read_jsonl_missing_root_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        read_jsonl(spark, f"{scratch}/absent").collect()


def test_load_jsonl_files_missing_file_fails_its_entity_only(spark, scratch):
    import os
    from clickflow.plans.layers import Warehouse, scan_raw
    from clickflow.plans.refresh import load_jsonl_files

    inbox = f"{scratch}/inbox/2024-04-07"
    os.makedirs(inbox)
    # Made-up delivered files: no device file, one bad browser line.
    files = {
        "browser_events.jsonl": ['{"event_id":"e1","click_id":"c1"}', "{oops", '{"event_id":"e2"}'],
        "location_events.jsonl": ['{"event_id":"e1","page_url_path":"/"}'],
        "geo_events.jsonl": ['{"click_id":"c1","geo_country":"DE"}'],
    }
    for name, lines in files.items():
        with open(f"{inbox}/{name}", "w") as fh:
            fh.write("".join(x + "\n" for x in lines))
    wh = Warehouse(f"{scratch}/wh")
    report = {r.entity: r for r in load_jsonl_files(spark, f"{scratch}/inbox", wh).collect()}
    assert report["device_events"].status == "failed"
    assert (report["browser_events"].status, report["browser_events"].rows) == ("loaded", 2)
    assert report["geo_events"].rows == 1 and report["location_events"].rows == 1
    assert scan_raw(spark, "browser_events", wh).count() == 2
    quarantined = spark.read.schema("file_path string, line string, reason string").parquet(
        f"{wh.root}/quarantine").collect()
    assert [(r.line, r.reason) for r in quarantined] == [("{oops", "malformed")]
