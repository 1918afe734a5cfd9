"""How visitors behave over time: sessions, retention, ordered funnels and shared identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import date_or_null, event_time_utc, utc_date
from clickflow.operators.components import connected_components
from clickflow.operators.joins import join_split

GAP = "INTERVAL 30 MINUTES"


def timed_events(browser: DataFrame) -> DataFrame:
    """``(click_id, event_id, event_type, event_time)`` of rows with a click and an exact time."""
    return (browser.where("click_id != ''")
            .select("click_id", "event_id", "event_type",
                    event_time_utc(F.col("event_timestamp")).alias("event_time"))
            .where("event_time IS NOT NULL"))


def _runs(df: DataFrame, keys: list[str], start: str, end: str, into: str) -> DataFrame:
    """``df`` with the start of each row's run: rows of equal keys at most the gap apart."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    begins = F.coalesce(F.col(start) > F.lag(end).over(order) + F.expr(GAP), F.lit(True))
    return (df.withColumn("begins", F.when(begins, F.col(start)))
            .withColumn(into, F.last("begins", ignorenulls=True).over(order)).drop("begins"))


def session_starts(events: DataFrame) -> DataFrame:
    """``(click_id, event_time, session_start)`` for every distinct time of every click.

    A session ends where its click is inactive for over 30 minutes. Events are first joined into
    runs within each hour of a click, then runs into sessions. A click has at most two runs per
    hour, so even one with a large share of all events is small by the time that its whole
    history is put in order.
    """
    times = events.select("click_id", F.date_trunc("hour", "event_time").alias("hour"), "event_time").distinct()
    times = _runs(times, ["click_id", "hour"], "event_time", "event_time", "run")
    runs = times.groupBy("click_id", "hour", "run").agg(F.max("event_time").alias("run_end"))
    runs = _runs(runs, ["click_id"], "run", "run_end", "session_start")
    return (times.join(runs.select("click_id", "hour", "run", "session_start"),
                       ["click_id", "hour", "run"])
            .select("click_id", "event_time", "session_start"))


def sessions_by_gap(browser: DataFrame) -> DataFrame:
    """Sessions per click, split by more than 30 minutes of inactivity."""
    events = timed_events(browser)
    return (events.select("click_id", "event_time", "event_id").distinct()
            .join(session_starts(events), ["click_id", "event_time"])
            .groupBy("click_id", "session_start")
            .agg(F.max("event_time").alias("session_end"),
                 F.count_distinct("event_id").alias("events"))
            .select("click_id", "session_start", "session_end", "events"))


def weekly_retention(browser: DataFrame) -> DataFrame:
    """Active clicks per cohort (the week of a click's first event) and week since then."""
    dated = (browser.where("click_id != ''")
             .select("click_id", F.date_trunc("week", date_or_null(F.col("event_timestamp")))
                     .cast("date").alias("week")).where("week IS NOT NULL"))
    weeks = (dated.groupBy("click_id").agg(F.collect_set("week").alias("weeks"))
             .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    active = (weeks.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                            .alias("weeks_later")).agg(F.count("*").alias("active_clicks")))
    cohort = Window.partitionBy("cohort_week")
    return active.withColumn("cohort_clicks", F.max(
        F.when(F.col("weeks_later") == 0, F.col("active_clicks"))).over(cohort))


def ordered_funnel_daily(browser: DataFrame) -> DataFrame:
    """Clicks per day of their first page view that went on to the cart and to a purchase."""
    events = timed_events(browser)
    when = lambda kind: F.when(F.col("event_type") == kind, F.col("event_time"))
    clicks = (events.where("event_type IN ('pageview', 'purchase')").groupBy("click_id")
              .agg(F.min(when("pageview")).alias("viewed"), F.max(when("purchase")).alias("bought"))
              .where("viewed IS NOT NULL"))
    carts = (events.where("event_type = 'add_to_cart'").select("click_id", "event_time")
             .transform(join_split, clicks.select("click_id", "viewed"), ["click_id"])
             .where("event_time >= viewed")
             .groupBy("click_id").agg(F.min("event_time").alias("carted")))
    return (clicks.join(carts, "click_id", "left")
            .groupBy(utc_date(F.col("viewed")).alias("entry_date"))
            .agg(F.count("*").alias("viewed"), F.count("carted").alias("carted"),
                 F.count_if(F.col("bought") >= F.col("carted")).alias("purchased")))


def resolve_visitors(device: DataFrame) -> DataFrame:
    """The visitor of each click: clicks connected by shared account or cookie ids.

    Clicks and ids are nodes of one graph, told apart by their first letter, so an id that
    very many clicks share costs one link per click.
    """
    rows = device.where("click_id != ''")
    clicks = rows.select("click_id").distinct()
    named = lambda letter, column: F.concat(F.lit(letter), column)
    links = [rows.where(F.col(column) != "").select(named("k", "click_id").alias("a"),
                                                    named(letter, column).alias("b"))
             for letter, column in (("u", "user_custom_id"), ("v", "user_domain_id"))]
    found = connected_components(links[0].unionByName(links[1]), "a", "b")
    member = found.where("node LIKE 'k%'").select(F.expr("substr(node, 2)").alias("click_id"), "component")
    visitors = member.groupBy("component").agg(F.min("click_id").alias("visitor_id"),
                                               F.count("*").alias("clicks"))
    return (clicks.join(join_split(member, visitors, ["component"]).drop("component"), "click_id", "left")
            .select("click_id", F.coalesce("visitor_id", "click_id").alias("visitor_id"),
                    F.coalesce("clicks", F.lit(1)).cast("long").alias("clicks")))
