"""Sessions, retention, ordered funnels and visitor identities on made-up events."""

import datetime as dt
import random

from clickflow.operators import visitors as V

EVENTS = "click_id string, event_id string, event_type string, event_timestamp string"


def test_sessions_equal_a_plain_walk(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, 23)
    rows, times = [], {}
    for i in range(600):
        t = start + dt.timedelta(minutes=rng.randrange(0, 6000, 5))
        click = rng.choice("aab")
        times.setdefault(click, []).append((t, f"e{i % 90}"))
        rows.append((click, f"e{i % 90}", "x", t.strftime("%Y-%m-%dT%H:%M:%S.000Z")))
    rows += [rows[0], ("", "e", "x", rows[0][3]), ("a", "e", "x", "2024-01-01"), ("a", "e", "x", rows[0][3] + "\n")]
    expected = set()
    for click, seen in times.items():
        run = []
        for t, e in [*sorted(seen), (dt.datetime.max, "")]:
            if run and t - run[-1][0] > dt.timedelta(minutes=30):
                expected.add((click, str(run[0][0]), str(run[-1][0]), len({x for _, x in run})))
                run = []
            run.append((t, e))
    got = V.sessions_by_gap(spark.createDataFrame(rows, EVENTS)).selectExpr(
        "click_id", "string(session_start)", "string(session_end)", "events").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_retention(spark):
    rows = [("a", "2024-01-01 x"), ("a", "2024-01-07"), ("a", "2024-01-16"), ("b", "2024-01-03"),
            ("c", "2024-01-08"), ("", "2024-01-01"), ("d", "soon")]
    df = spark.createDataFrame([(c, "e", "x", t) for c, t in rows], EVENTS)
    monday = lambda d: dt.date(2024, 1, d)
    assert {tuple(r) for r in V.weekly_retention(df).collect()} == {
        (monday(1), 0, 2, 2), (monday(1), 2, 1, 2), (monday(8), 0, 1, 1)}


def test_ordered_funnel(spark):
    day = "2024-01-0{} 10:00:00"
    rows = [("a", "pageview", 1), ("a", "add_to_cart", 1), ("a", "purchase", 1),
            ("b", "add_to_cart", 1), ("b", "pageview", 2), ("b", "purchase", 3),
            ("c", "purchase", 1), ("c", "pageview", 2), ("c", "add_to_cart", 3),
            ("d", "PageView", 1), ("e", "purchase", 1)]
    df = spark.createDataFrame([(c, "e", kind, day.format(d)) for c, kind, d in rows], EVENTS)
    assert {tuple(r) for r in V.ordered_funnel_daily(df).collect()} == {
        (dt.date(2024, 1, 1), 1, 1, 1), (dt.date(2024, 1, 2), 2, 1, 0)}


def test_visitors_are_linked_through_shared_ids(spark):
    rows = [("k3", "acct", ""), ("k2", "acct", "cookie"), ("k1", "", "cookie"), ("k1", "", "cookie"),
            ("k5", "", ""), ("k4", "cookie", ""), ("", "acct", "cookie")]
    df = spark.createDataFrame(rows, "click_id string, user_custom_id string, user_domain_id string")
    assert {tuple(r) for r in V.resolve_visitors(df).collect()} == {
        ("k1", "k1", 3), ("k2", "k1", 3), ("k3", "k1", 3), ("k4", "k4", 1), ("k5", "k5", 1)}
