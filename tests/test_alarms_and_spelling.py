"""Traffic alarms and spelling variants, against plain versions on rows made up for these tests."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

from clickflow.operators.alarms import hourly_clicks, traffic_alarms
from clickflow.operators.spelling import usual_spellings, value_counts

HOUR = dt.timedelta(hours=1)
MONDAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def plain_alarms(browser, geo):
    places = {}
    for click, country, at in geo:
        if click not in places or (at, ) > places[click][:1] or (at == places[click][0] and country.upper() < places[click][1]):
            places[click] = (at, country.upper())
    counts = Counter((places.get(click, (0, ""))[1], at) for click, at in
                     {(click, at.replace(minute=0, second=0)) for click, at in browser if click})
    hours = [at for _, at in counts]
    out = {}
    for country in {c for c, _ in counts}:
        hour = min(hours) + 8 * 168 * HOUR
        while hour <= max(hours):
            before = [counts[country, hour - w * 168 * HOUR] for w in range(1, 9)]
            usual = statistics.median(before)
            spread = statistics.median(abs(n - usual) for n in before)
            clicks, limit = counts[country, hour], 5 * max(spread, math.sqrt(usual), 1)
            alarm = "spike" if clicks > usual + limit else "drop" if clicks < usual - limit else ""
            out[country, hour] = (clicks, usual, spread, alarm)
            hour += HOUR
    return out


def test_planted_floods_and_outages_raise_alarms(spark):
    rng = random.Random(4)
    flood, outage = MONDAY + 8 * 168 * HOUR + 2 * HOUR, MONDAY + 9 * 168 * HOUR + 3 * HOUR
    browser, geo = [], [("de1", "FR", MONDAY), ("de1", "de", MONDAY + HOUR), ("de1", "DK", MONDAY + HOUR), ("", "us", MONDAY)]
    geo += [(f"de{i}", "de", MONDAY) for i in range(200)]
    for week in range(10):
        for h in range(6):
            hour = MONDAY + (week * 168 + h) * HOUR
            n = 120 if hour == flood else 0 if hour == outage else rng.randrange(36, 45)
            browser += [(f"de{i}", hour + dt.timedelta(minutes=i % 60)) for i in range(n)] * 2
            browser += [(f"other{week}", hour), ("", hour)]
    expected = plain_alarms(browser, geo)
    assert {k: v[3] for k, v in expected.items() if v[3]} == {("DE", flood): "spike", ("DE", outage): "drop"}
    events = spark.createDataFrame(browser, "click_id string, _loaded_at timestamp")
    places = spark.createDataFrame(geo, "click_id string, geo_country string, _loaded_at timestamp")
    got = traffic_alarms(hourly_clicks(events, places)).selectExpr(
        "country", "unix_seconds(hour) AS hour", "clicks", "expected", "spread", "alarm").collect()
    assert len(got) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == {(c, h.timestamp()): v for (c, h), v in expected.items()}
    assert traffic_alarms(hourly_clicks(events.limit(0), places)).isEmpty()


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_usual(counts):
    out = {}
    for (field, value), rows in counts.items():
        a = value.strip(" ").lower()
        alike = [(-n, v) for (f, v), n in counts.items() if f == field and (
            (b := v.strip(" ").lower()) == a or min(len(a), len(b)) >= 5 and within_one_edit(a, b))]
        out[field, value] = (rows, min(alike)[1])
    return out


def test_usual_spelling_equals_comparing_all_pairs(spark):
    rng = random.Random(6)
    values = ["", " ", "PageView", "pageview", "page_view", "page-view", "pag_view", "click", "clik", "clic", "clicks",
              "Ünïcode", "ünicode", "aaaaa", "aaaaaa", "aaaaaaa", "ab😀cd", "ab😀😀cd", "abxcd", "x" * 3000, "x" * 2999 + "y"]
    values += ["".join(rng.choices("abA ", k=rng.randrange(3, 8))) for _ in range(500)]
    rows = [(v, rng.choice(values)) for v in values for _ in range(rng.randrange(1, 4))]
    counts = Counter((field, row[i]) for row in rows for i, field in enumerate("pq") if row[i])
    got = usual_spellings(value_counts(spark.createDataFrame(rows, "p string, q string"), ["p", "q"])).collect()
    assert len(got) == len(counts)
    assert {(r.field, r.value): (r["rows"], r.usual) for r in got} == plain_usual(counts)
