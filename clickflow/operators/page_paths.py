"""Page sequences that many sessions share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.histories import numbered
from clickflow.operators.visitors import session_starts, timed_events
from clickflow.plans.workspace import store

#: A path is frequent if at least one of so many sessions with a page holds it, and two at least.
ONE_IN = 2000
AT_LEAST = 2


def session_pages(browser: DataFrame, location: DataFrame) -> DataFrame:
    """``(session, place, page)``: the pages of every session in their order.

    An event's page is its smallest path; events without one are passed over. A page that
    directly follows itself counts once. Sessions are numbered as soon as they are known, and
    event ids are dropped once events are in order, since every later step moves all rows.
    """
    pages = (location.where("event_id != '' AND page_url_path != ''")
             .groupBy("event_id").agg(F.min("page_url_path").alias("page")))
    events = timed_events(browser.where("event_id != ''")).select("click_id", "event_id", "event_time").distinct()
    views = store(events.join(session_starts(events), ["click_id", "event_time"]).join(pages, "event_id"), "page_views")
    keys = ["click_id", "session_start"]
    sessions = store(views.select(*keys).distinct().withColumn("session", F.monotonically_increasing_id()),
                     "page_sessions")
    views = store(views.join(sessions, keys).select("session", "event_time", "event_id", "page"), "page_views")
    views = store(numbered(views, ["session"], ["event_time", "event_id"], "place").drop("event_id"), "page_views")
    before = views.select("session", (F.col("place") + 1).alias("place"), F.col("page").alias("before"))
    changed = store(views.join(before, ["session", "place"], "left")
                    .where("before IS NULL OR before != page").drop("before"), "page_views")
    return numbered(changed, ["session"], ["event_time", "place"], "place").select("session", "place", "page")


def _frequent(found: DataFrame, by: list[str], least: int) -> DataFrame:
    """What at least ``least`` sessions hold, and how many do."""
    return (found.select("session", *by).distinct().groupBy(*by).agg(F.count("*").alias("sessions"))
            .where(F.col("sessions") >= least))


def _store_paths(paths: DataFrame) -> DataFrame:
    """Store ``paths`` with an ``id`` each, given as they are written: no later step can change it."""
    return store(paths.withColumn("id", F.monotonically_increasing_id()), "page_paths")


def frequent_page_paths(browser: DataFrame, location: DataFrame) -> DataFrame:
    """``(pages, sessions)``: every path of two or more pages that many sessions hold.

    Paths grow by one page a round: two frequent paths that overlap in all but one page make a
    candidate, found by joining neighbouring places of a session. Places whose path is not
    frequent drop out, since nothing longer there can be. Sessions are never gathered, so one
    with a large share of all events is spread over tasks like any other rows.
    """
    places = store(session_pages(browser, location), "session_pages")
    sessions = places.select("session").distinct().count()
    least = max(AT_LEAST, -(-sessions // ONE_IN))
    single = _store_paths(_frequent(places, ["page"], least))
    paths = single.select("id", F.array("page").alias("pages"), "sessions")
    levels = [paths.limit(0)]
    found = store(places.join(single, "page").select("session", "place", "id"), "path_places")
    while True:
        after = found.select("session", (F.col("place") - 1).alias("place"), F.col("id").alias("tail"))
        pairs = store(found.withColumnRenamed("id", "head").join(after, ["session", "place"]), "path_places")
        heads = paths.select(F.col("id").alias("head"), "pages")
        tails = paths.select(F.col("id").alias("tail"), F.element_at("pages", -1).alias("page"))
        longer = _store_paths(_frequent(pairs, ["head", "tail"], least).join(heads, "head").join(tails, "tail")
                              .withColumn("pages", F.concat("pages", F.array("page"))))
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, levels).select("pages", "sessions")
        paths = longer.select("id", "pages", "sessions")
        levels.append(paths)
        found = pairs.join(longer, ["head", "tail"]).select("session", "place", "id")
