"""Marts brought up to date from newly loaded rows, without rebuilding what these cannot change.

A user's activity depends on the rows of that click alone, and a traffic source's metrics on the
visits with its campaign tags. So the new rows tell which clicks and which campaigns to compute
again. Distinct counts can't be corrected from the new rows by themselves, so these clicks and
campaigns are computed from all of their rows, old and new. Rows of others are dropped where they
are read, as far as ``likely_matches`` can tell, and not shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.operators import marts as M
from clickflow.operators.joins import EMPTY, likely_matches
from clickflow.plans.layers import Warehouse, create_databases, publish_mart, switch_view
from clickflow.plans.workspace import now_seconds, run_id, store
from clickflow.sources.tables import Raw

TAGS = ["utm_source", "utm_campaign", "utm_medium"]
GROUPS = {
    "user_activity": ["user_id", "device_type", "os_name", "geo_country", "geo_region_name"],
    "traffic_source_metrics": [*TAGS, "device_type", "geo_country"],
}


def _keys(column: str, *frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, (df.select(column) for df in frames)).distinct()


def _matching(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    keys = store(keys, "changed_keys")  # the filter and the join both read them
    return likely_matches(df, keys, column).join(keys, column, "left_semi")


def touched_clicks(old: Raw, new: Raw) -> DataFrame:
    """Clicks whose activity new rows can change: their own rows or a page of their events."""
    pages = _keys("event_id", new.location)
    visited = _matching(old.browser, pages, "event_id")  # clicks of new events count anyway
    return _keys("click_id", new.browser, new.device, new.geo, visited)


def touched_tags(old: Raw, new: Raw) -> DataFrame:
    """Campaign tags whose metrics new rows can change.

    These are the tags of every visit that is new, whose event is new or whose click has new
    device or place rows. Rows without a click id join all visits without an event, so with new
    ones every campaign counts.
    """
    everything = old.union(new)
    tagged = everything.location.where("utm_source != ''")
    clicks = _keys("click_id", new.device, new.geo)
    if not clicks.where("click_id = ''").isEmpty():
        return tagged.select(TAGS).distinct()
    events = _keys("event_id", new.location, new.browser, _matching(everything.browser, clicks, "click_id"))
    return tagged.join(events, "event_id", "left_semi").select(TAGS).distinct()


def rows_for_clicks(raw: Raw, clicks: DataFrame) -> Raw:
    """All rows that decide the activity of some clicks, and those of some other clicks.

    Each click has all of its browser events, devices and places here, or no browser event. The
    events are stored with the columns that activity is computed from. They select the pages too,
    and finding them means reading all events.
    """
    browser = store(likely_matches(raw.browser.select("event_id", "click_id", "event_timestamp"), clicks, "click_id"),
                    "touched_events")
    return Raw(browser, likely_matches(raw.location, browser, "event_id"),
               likely_matches(raw.device, clicks, "click_id"), likely_matches(raw.geo, clicks, "click_id"))


def rows_for_tags(raw: Raw, tags: DataFrame) -> Raw:
    """All rows that decide the metrics of some campaign tags, and events without their visits.

    The mart reads visits and events more than once. So they are stored with the columns that it
    needs, and all visits and events are read once.
    """
    visits = store(raw.location.select("event_id", "page_url_path", *TAGS).join(tags, TAGS, "left_semi"),
                   "touched_visits")
    # Read as the mart reads them, since a NULL event id matches '' there.
    r = M.prepared(Raw(raw.browser.select("event_id", "click_id"), visits, raw.device, raw.geo), EMPTY)
    return Raw(store(likely_matches(r.browser, r.location, "event_id"), "visited_events"), visits, raw.device, raw.geo)


def compare(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of a mart in two states: ``change`` ('' if none), and the columns after it.

    A group that did not change keeps its ``_updated_at``.
    """
    groups = GROUPS[name]
    values = [c for c in S.MART_COLUMNS[name] if c not in (*groups, S.UPDATED_AT)]
    b = before.select(*groups, F.struct(*values).alias("old"), F.col(S.UPDATED_AT).alias("since"))
    a = after.select(*groups, F.struct(*values).alias("new"), F.col(S.UPDATED_AT).alias("now"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "changed").otherwise(""))
    return b.join(a, groups, "full").select(
        *groups, change.alias("change"), *(F.col(f"new.{c}").alias(c) for c in values),
        F.when(change == "", F.col("since")).otherwise(F.col("now")).alias(S.UPDATED_AT))


def update_marts(spark: SparkSession, old: Raw, new: Raw, marts: dict[str, DataFrame],
                 warehouse: Warehouse, clock: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Bring ``user_activity`` and ``traffic_source_metrics`` up to date with ``new`` raw rows.

    ``marts`` holds both as they were built from ``old``. Both new versions are written before
    either view is switched, and equal a full rebuild from all rows. Returns the groups of each
    mart that were 'added', 'changed' or 'removed', with their columns after the update.
    """
    clock = clock or now_seconds()
    run, everything = run_id(clock), old.union(new)
    clicks = store(touched_clicks(old, new), "touched_clicks")
    tags = store(touched_tags(old, new), "touched_tags")

    touched_users = clicks.withColumnRenamed("click_id", "user_id")
    users = M.user_activity(rows_for_clicks(everything, clicks), EMPTY, clock)
    visited = rows_for_tags(everything, tags)
    rebuilt = {
        "user_activity": (users.join(touched_users, "user_id", "left_semi"), touched_users),
        "traffic_source_metrics": (M.traffic_source_metrics(visited, EMPTY, clock), tags),
    }
    paths, changes = {}, {}
    for name, (after, touched) in rebuilt.items():
        stored, keys = marts[name], touched.columns
        compared = store(compare(name, stored.join(touched, keys, "left_semi"), after), "mart_changes")
        kept = stored.join(touched, keys, "left_anti").unionByName(
            compared.where("change != 'removed'").drop("change"))
        paths[name] = publish_mart(kept, name, warehouse, run)
        changes[name] = compared.where("change != ''").drop(S.UPDATED_AT)
    create_databases(spark, warehouse)
    for name, path in paths.items():
        switch_view(spark, name, path)
    return changes
