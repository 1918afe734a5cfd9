"""Credit for purchases, shared among all traffic sources on the way to them.

The sources that a visitor comes through up to a purchase form a path. Steps between sources
are taken as a Markov chain that ends in a purchase or in none, and a source is credited by how
many purchases the chain would lose without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickflow.functions.columns import tag_normal_form
from clickflow.operators.histories import numbered
from clickflow.operators.joins import join_split
from clickflow.operators.visitors import timed_events
from clickflow.plans.workspace import store

#: Paths still under way that are too few to matter for expected visits.
NEGLIGIBLE = 1e-15


def source_steps(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """``(utm_source, next_source, sold, steps)``: what follows each source, and how often.

    ``next_source`` is NULL where a path ends, sold or not. A purchase ends a path after its
    own source. A visitor is the smallest ``user_domain_id`` of a click, else the click. Equal
    events count once; those without an id, a click or an exact time count nowhere.
    """
    sources = (location.where("event_id != ''")
               .select("event_id", tag_normal_form(F.col("utm_source")).alias("source"))
               .where("source != ''").groupBy("event_id").agg(F.min("source").alias("source")))
    cookies = (device.where("click_id != '' AND user_domain_id != ''")
               .groupBy("click_id").agg(F.min("user_domain_id").alias("cookie")))
    events = (timed_events(browser.where("event_id != ''")).distinct()
              .join(sources, "event_id", "left")
              .withColumn("bought", F.col("event_type") == "purchase")
              .where("source IS NOT NULL OR bought"))
    visitor = F.coalesce(F.concat(F.lit("visitor "), "cookie"), F.concat(F.lit("click "), "click_id"))
    known = store(join_split(events, cookies, ["click_id"], "left").select(
        visitor.alias("visitor"), "event_time", "event_id", "event_type", "source", "bought"), "touches")
    history = store(numbered(known, ["visitor"], ["event_time", "event_id", "event_type"], "place")
                    .select("visitor", "place", "source", "bought"), "touch_history")
    after = history.select("visitor", (F.col("place") - 1).alias("place"),
                           F.struct("source").alias("after"))
    goes_on = ~F.col("bought") & F.col("after.source").isNotNull()
    return (history.where("source IS NOT NULL").join(after, ["visitor", "place"], "left")
            .groupBy(F.col("source").alias("utm_source"), F.when(goes_on, F.col("after.source")).alias("next_source"),
                     (~goes_on & (F.col("bought") | F.col("after").isNotNull())).alias("sold"))
            .agg(F.count("*").alias("steps")))


def expected_visits(chances: DataFrame) -> DataFrame:
    """``(a, b, visits)``: how often a path at ``a`` is expected at ``b``, from now to its end.

    ``chances`` holds the chance ``p`` of each step from ``a`` to ``b``. With Q for these
    steps, the visits are I + Q + Q^2 + ...; each round doubles how many powers are added up, so
    their number grows with the logarithm of the longest paths. A round is one join and one
    aggregation over at most as many rows as there are pairs of sources.
    """
    ends = chances.select("a").union(chances.select("b")).distinct()
    rows = (chances.select("a", "b", "p", F.lit(False).alias("visits"))
            .unionByName(ends.select("a", F.col("a").alias("b"), F.lit(1.0).alias("p"), F.lit(True).alias("visits"))))
    while True:
        seen = Observation()
        rows = store(rows.observe(seen, F.max(F.when(~F.col("visits"), F.col("p"))).alias("under_way")),
                     "expected_visits")
        if (seen.get["under_way"] or 0.0) < NEGLIGIBLE:
            return rows.where("visits").select("a", "b", F.col("p").alias("visits"))
        ahead = rows.where("NOT visits").select("a", F.col("b").alias("via"), F.col("p").alias("first"))
        further = (ahead.join(rows.withColumnRenamed("a", "via"), "via")
                   .select("a", "b", (F.col("first") * F.col("p")).alias("p"), "visits"))
        rows = (further.unionByName(rows.where("visits")).groupBy("a", "b", "visits")
                .agg(F.sum("p").alias("p")).select("a", "b", "p", "visits"))


def credit_all_touches(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """``(utm_source, touches, credit)`` for every source on any visitor's path.

    The purchases lost without a source are those of paths that ever come to it. Their share is
    (expected visits to it from the start) / (expected visits to it once there) * (chance of a
    purchase from there), so one table of expected visits serves all sources. Visits from the
    start need no solving: they are the observed touches per path. Credits add up to the number
    of paths that end in a purchase; without any, they are 0.
    """
    steps = store(source_steps(browser, location, device), "source_steps")
    sources = steps.groupBy("utm_source").agg(
        F.sum("steps").alias("touches"), F.sum(F.when(F.col("sold"), F.col("steps")).otherwise(0)).alias("sold"))
    chances = (steps.where("next_source IS NOT NULL").join(sources, "utm_source")
               .select(F.col("utm_source").alias("a"), F.col("next_source").alias("b"),
                       (F.col("steps") / F.col("touches")).alias("p")))
    visits = expected_visits(chances)
    # A source that no step enters or leaves is in no row of visits: it is visited once.
    sells = sources.select(F.col("utm_source").alias("b"), (F.col("sold") / F.col("touches")).alias("sells"))
    ahead = visits.join(sells, "b").groupBy(F.col("a").alias("utm_source")).agg(
        F.sum(F.col("visits") * F.col("sells")).alias("buys"),
        F.max(F.when(F.col("a") == F.col("b"), F.col("visits"))).alias("returns"))
    lost = store(sources.join(ahead, "utm_source", "left").select(
        "utm_source", "touches", "sold",
        (F.coalesce(F.col("buys") / F.col("returns"), F.col("sold") / F.col("touches")) * F.col("touches"))
        .alias("lost")), "lost_purchases")
    total = lost.agg(F.sum("sold").alias("sold"), F.sum("lost").alias("lost")).first()
    share = total.sold / total.lost if total.sold else 0.0
    return lost.select("utm_source", "touches", (F.col("lost") * share).alias("credit"))
