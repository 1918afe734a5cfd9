"""Credit over all touches and frequent page paths, against plain walks over made-up events."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickflow.operators import page_paths as PP
from clickflow.operators import touches as TO

BROWSER = "event_id string, click_id string, event_type string, event_timestamp string"
LOCATION = "event_id string, utm_source string, page_url_path string"
DEVICE = "click_id string, user_domain_id string"
START = dt.datetime(2024, 1, 1, 22)


def parse(text):
    try:
        return dt.datetime.fromisoformat(text.rstrip("Z")) if len(text) > 10 else None
    except ValueError:
        return None


def plain_credit(browser, location, device):
    """Touches and credit per source, with one matrix solved anew for each source left out."""
    sources, cookies = {}, {}
    for event, source, _ in location:
        if source.strip(" "):
            sources[event] = min(source.strip(" ").lower(), sources.get(event, "\U0010ffff"))
    for click, cookie in device:
        if cookie:
            cookies[click] = min(cookie, cookies.get(click, "\U0010ffff"))
    visitors = defaultdict(set)
    for event, click, kind, at in browser:
        if event and click and parse(at):
            who = ("cookie", cookies[click]) if click in cookies else ("click", click)
            visitors[who].add((parse(at), event, kind, click))
    paths = []
    for events in visitors.values():
        path = []
        for _, event, kind, _ in sorted(events):
            path += [sources[event]] if event in sources else []
            if kind == "purchase":
                paths.append((path, "sold"))
                path = []
        paths.append((path, "lost"))
    paths = [(path, end) for path, end in paths if path]
    names = sorted({s for path, _ in paths for s in path})
    steps = Counter(pair for path, end in paths for pair in zip(["start", *path], [*path, end]))
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    nodes = ["start", *names]

    def chance(removed):
        a, b = np.eye(len(nodes)), np.zeros(len(nodes))
        for i, x in enumerate(nodes):
            for j, y in enumerate(nodes):
                a[i, j] -= 0 if y == removed else steps[x, y] / leaving[x]
            b[i] = steps[x, "sold"] / leaving[x]
        return np.linalg.solve(a, b)[0]

    touches, sold = Counter(s for path, _ in paths for s in path), sum(end == "sold" for _, end in paths)
    if not sold:
        return {s: (touches[s], 0.0) for s in names}
    effects = {s: 1 - chance(s) / chance(None) for s in names}
    return {s: (touches[s], sold * effects[s] / sum(effects.values())) for s in names}


def plain_paths(browser, location, one_in=PP.ONE_IN):
    """Every path of two or more pages with its sessions, from all stretches of all sessions."""
    pages, clicks = {}, defaultdict(set)
    for event, _, page in location:
        if page:
            pages[event] = min(page, pages.get(event, "\U0010ffff"))
    for event, click, _, at in browser:
        if event and click and parse(at):
            clicks[click].add((parse(at), event))
    sessions = []
    for events in clicks.values():
        last = None
        for at, event in sorted(events):
            if last is None or at - last > dt.timedelta(minutes=30):
                sessions.append([])
            last = at
            if event in pages and sessions[-1][-1:] != [pages[event]]:
                sessions[-1].append(pages[event])
    sessions = [s for s in sessions if s]
    held = Counter()
    for s in sessions:
        held.update({tuple(s[i:j]) for i in range(len(s)) for j in range(i + 2, min(len(s), i + 40) + 1)})
    return {path: n for path, n in held.items() if n >= 2 and n * one_in >= len(sessions)}


def made_up(seed, clicks="aaaabcdefg"):
    """Events of a few clicks, one of them with many, some repeated or without a usable time."""
    rng = random.Random(seed)
    browser, location = [], []
    for i in range(500):
        at = START + dt.timedelta(minutes=rng.randrange(0, 9000, 7))
        browser.append((f"e{i % 450}", rng.choice(clicks), rng.choice(["purchase", "x", "x", "x", "x"]),
                        at.strftime(rng.choice(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S.000Z"]))))
        location.append((f"e{i % 450}", rng.choice(["", "", " ", "ad", "Ad ", "mail", "push", "tv"]),
                         rng.choice(["", "/", "/a", "/b", "/B", "/c"])))
    browser += [*browser[:20], ("", "a", "purchase", browser[0][3]), ("e1", "", "x", browser[0][3]), ("e2", "a", "x", "2024-01-01")]
    device = [("a", "one"), ("b", "one"), ("b", ""), ("c", "two"), ("c", "three"), ("d", "e"), ("", "one")]
    return browser, location, device


@pytest.mark.parametrize("change", ["none", "nothing sold", "empty"])
def test_credit_equals_a_matrix_solution(spark, change):
    browser, location, device = made_up(11)
    if change == "nothing sold":
        browser = [(e, c, "x", at) for e, c, _, at in browser]
    if change == "empty":
        browser = []
    expected = plain_credit(browser, location, device)
    got = {r.utm_source: (r.touches, r.credit) for r in TO.credit_all_touches(
        spark.createDataFrame(browser, BROWSER), spark.createDataFrame(location, LOCATION),
        spark.createDataFrame(device, DEVICE)).collect()}
    assert {s: n for s, (n, _) in got.items()} == {s: n for s, (n, _) in expected.items()}
    assert all(got[s][1] == pytest.approx(expected[s][1], abs=1e-9) for s in got)


def test_credit_of_sources_on_paths_of_their_own(spark):
    browser = [("e1", "a", "purchase", "2024-01-01 10:00:00"), ("e2", "b", "x", "2024-01-01 10:00:00"),
               ("e3", "b", "purchase", "2024-01-01 11:00:00"), ("e4", "c", "x", "2024-01-01 10:00:00")]
    location = [("e1", "ad", ""), ("e2", "mail", ""), ("e4", "tv", "")]
    got = TO.credit_all_touches(spark.createDataFrame(browser, BROWSER), spark.createDataFrame(location, LOCATION),
                                spark.createDataFrame([], DEVICE)).collect()
    assert {tuple(r) for r in got} == {("ad", 1, 1.0), ("mail", 1, 1.0), ("tv", 1, 0.0)}


@pytest.mark.parametrize("one_in", [2000, 60])
def test_page_paths_equal_all_stretches_of_all_sessions(spark, monkeypatch, one_in):
    monkeypatch.setattr(PP, "ONE_IN", one_in)
    browser, location, _ = made_up(12)
    again = [(f"again {e}", f"again {c}", kind, at) for e, c, kind, at in browser if e and c == "a"]
    browser, location = browser + again, location + [(f"again {e}", s, p) for e, s, p in location]
    expected = plain_paths(browser, location, one_in)
    got = PP.frequent_page_paths(spark.createDataFrame(browser, BROWSER),
                                 spark.createDataFrame(location, LOCATION)).collect()
    assert len(got) == len(expected) and {tuple(r.pages): r.sessions for r in got} == expected
    assert max(map(len, expected)) > (4 if one_in == 2000 else 1)


def test_no_sessions_have_no_paths(spark):
    assert PP.frequent_page_paths(spark.createDataFrame([], BROWSER), spark.createDataFrame([], LOCATION)).isEmpty()


def test_pages_of_a_session_carry_only_its_number(spark):
    # Made-up views: two sessions of one click and one of another; /a directly repeated counts once.
    views = [("e1", "k", "10:00", "/a"), ("e2", "k", "10:01", "/a"), ("e3", "k", "10:02", "/b"),
             ("e4", "k", "12:00", "/c"), ("e5", "m", "10:00", "/a")]
    browser = spark.createDataFrame([(e, c, f"2024-03-01 {t}:00", "pageview") for e, c, t, _ in views],
                                    "event_id string, click_id string, event_timestamp string, event_type string")
    location = spark.createDataFrame([(e, p) for e, _, _, p in views], "event_id string, page_url_path string")
    pages = PP.session_pages(browser, location)
    assert pages.dtypes == [("session", "bigint"), ("place", "bigint"), ("page", "string")]
    found = {}
    for r in pages.orderBy("place").collect():
        found.setdefault(r.session, []).append(r.page)
    assert sorted(found.values()) == [["/a"], ["/a", "/b"], ["/c"]]
