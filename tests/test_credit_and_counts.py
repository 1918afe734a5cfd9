"""Purchase credit, field profiles and live hourly counts on events made up for these tests."""

import random

from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.operators import ingest as I
from clickflow.operators.credit import attribute_purchases
from clickflow.streaming import hourly_counts as H
from tests.helpers import lines_frame

BROWSER = "event_id string, click_id string, event_type string, event_timestamp string"
LOCATION = "event_id string, utm_source string, utm_medium string, utm_campaign string"


def test_purchase_is_credited_to_the_last_touch_of_the_visitor(spark):
    rng = random.Random(3)
    cookie = {"a": "x", "b": "x", "c": "", "d": "c"}
    events, tags = [], {}
    for i in range(400):
        at = f"2024-01-0{rng.randint(1, 4)} {rng.randint(8, 12):02}:{rng.choice(['00', '30'])}:00"
        event = (f"e{i:03}", rng.choice(["a", "b", "c", "d", "e", ""]), rng.choice(["purchase", "click"]),
                 rng.choice([at, at, at, "soon"]))
        events.append(event)
        if rng.random() < 0.15:
            tags[event[0]] = f"s{i}"

    who = lambda e: ("cookie", cookie[e[1]]) if cookie.get(e[1]) else ("click", e[1])
    usable = lambda e: e[1] and e[3] != "soon"
    expected = set()
    for e in events:
        if e[2] == "purchase":
            touches = [(t[3], t[0]) for t in events if t[0] in tags and usable(t) and usable(e)
                       and who(t) == who(e) and t[3] <= e[3]]
            touch = max(touches)[1] if touches else ""
            expected.add((e[0], e[1], touch, tags.get(touch, ""), "", "k" if touch else ""))

    got = attribute_purchases(
        spark.createDataFrame(events, BROWSER),
        spark.createDataFrame([(e[0], tags.get(e[0], ""), "", "k") for e in events], LOCATION),
        spark.createDataFrame(list(cookie.items()), "click_id string, user_domain_id string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_field_profile(spark):
    lines = lines_frame(spark, {
        "in/geo_events.jsonl": [
            '{"click_id": "a", "geo_country": null, "ip": 1}', ' {"click_id": 5, "click_id": ""} ',
            '{"cl\\u0069ck_id": NaN, "Click_id": "x", "ip": ' + "9" * 5000 + "}", "{'click_id': 1}", "[1]", "{}"],
        "in/other.jsonl": ['{"a": 1}'],
    })
    got = {(r.entity, r.field): (r.known, r.lines, r.nulls, r.texts) for r in I.profile_fields(lines).collect()}
    assert got.pop((S.GEO, "click_id")) == (True, 3, 0, 2)
    assert got.pop((S.GEO, "geo_country")) == (True, 1, 1, 0)
    assert got.pop((S.GEO, "ip")) == (False, 2, 0, 0)
    assert got.pop((S.GEO, "Click_id")) == (False, 1, 0, 1)
    assert set(got.values()) == {(True, 0, 0, 0)}
    assert len(got) == sum(len(S.PAYLOAD_FIELDS[e]) for e in S.ENTITIES) - 2


def test_hourly_counts_take_each_event_once_over_batches_and_restarts(spark, scratch):
    source, out, checkpoint = (f"{scratch}/{name}" for name in ("events", "counts", "checkpoint"))
    batches = [
        [("e1", "click", "2024-01-01 10:59:59"), ("e1", "click", "2024-01-01T10:00:00.5Z"), ("e2", "", "2024-01-01 10:00:00")],
        [("e1", "click", "2024-01-01 10:59:59"), ("e3", "click", "2023-01-01 10:00:00"), ("e4", "click", "2024-01-01")],
        [("e5", "click", "2024-01-01 10:30:00"), ("e1", "click", "2024-01-01 11:00:00")],
    ]
    H.make_folder(spark, out)
    assert H.hourly_events(spark, out).count() == 0
    for rows in batches:
        (spark.createDataFrame(rows, "event_id string, event_type string, event_timestamp string")
         .write.mode("append").parquet(source))
        for _ in range(2):  # the second start finds nothing new
            stream = spark.readStream.schema("event_id string, event_type string, event_timestamp string")
            H.stream_hourly_events(stream.parquet(source), out, checkpoint).awaitTermination()
    got = H.hourly_events(spark, out).select(F.col("event_hour").cast("string"), "event_type", "events")
    assert {tuple(r) for r in got.collect()} == {
        ("2024-01-01 10:00:00", "click", 2), ("2024-01-01 10:00:00", "", 1),
        ("2023-01-01 10:00:00", "click", 1), ("2024-01-01 11:00:00", "click", 1)}
