"""Which campaign a purchase is credited to, across all clicks of a visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import event_time_utc
from clickflow.operators.joins import join_split
from clickflow.operators.prepare import CLEANED_PRELUDE_SQL
from clickflow.plans.workspace import store

TAGS = ("utm_source", "utm_medium", "utm_campaign")


def attribute_purchases(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """Every purchase with the visitor's last campaign-tagged event until then.

    Inputs are cleaned: one row per key. Clicks that share a ``user_domain_id`` are one
    visitor. The purchase itself may be the touch; of touches at one time the largest event id
    counts. Purchases without a click id, an exact time or a touch have ''.

    The last touch is looked for within the purchase's hour and among the last touches of
    earlier hours, so a visitor with a large share of all events is never sorted in one task.
    """
    tagged = location.where(F.col("utm_source") != "").select(F.col("event_id").alias("tagged_id"), *TAGS)
    known = device.where(F.col("user_domain_id") != "").select("click_id", "user_domain_id")
    events = browser.select("event_id", "click_id", (F.col("event_type") == "purchase").alias("bought"),
                            event_time_utc(F.col("event_timestamp")).alias("at"))
    usable = (F.col("click_id") != "") & F.col("at").isNotNull()
    is_touch = usable & F.col("tagged_id").isNotNull()
    visitor = (F.when(~usable, F.concat(F.lit("event "), "event_id"))
               .when(F.col("user_domain_id").isNotNull(), F.concat(F.lit("visitor "), "user_domain_id"))
               .otherwise(F.concat(F.lit("click "), "click_id")))
    rows = store(
        events.join(tagged, F.col("event_id") == F.col("tagged_id"), "left")
        .where(F.col("bought") | is_touch)
        .transform(join_split, known, ["click_id"], "left")
        .select("event_id", "click_id", "bought", "at", visitor.alias("visitor"),
                F.coalesce(F.floor(F.unix_seconds("at") / 3600), F.lit(0)).alias("hour"),
                F.when(is_touch, F.struct("at", "event_id", *TAGS)).alias("touch")), "touches")

    within = Window.partitionBy("visitor", "hour").orderBy("at")  # rows at the same time included
    before = Window.partitionBy("visitor").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("visitor", "hour").agg(F.max("touch").alias("last"))
               .select("visitor", "hour", F.max("last").over(before).alias("earlier")))
    credited = (rows.withColumn("touch", F.max("touch").over(within)).where("bought")
                .join(earlier, ["visitor", "hour"])
                .withColumn("touch", F.coalesce("touch", "earlier")))
    value = lambda name: F.coalesce(F.col(f"touch.{name}"), F.lit(""))
    return credited.select("event_id", "click_id", value("event_id").alias("touch_event_id"),
                           *(value(tag).alias(tag) for tag in TAGS))


# -- Reference SQL (DuckDB) ------------------------------------------------------------

ATTRIBUTE_PURCHASES_SQL = CLEANED_PRELUDE_SQL.rstrip("\n") + r""", e AS (
    SELECT b.event_id, b.click_id, b.event_type, l.utm_source, l.utm_medium, l.utm_campaign,
           CASE WHEN d.user_domain_id <> '' THEN 'v' || d.user_domain_id
                WHEN b.click_id <> '' THEN 'c' || b.click_id END AS visitor,
           CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z?')
                THEN TRY_CAST(rtrim(event_timestamp, 'Z') AS TIMESTAMP) END AS at
    FROM cb b LEFT JOIN cl l ON b.event_id = l.event_id LEFT JOIN cd d ON b.click_id = d.click_id),
ranked AS (
    SELECT p.event_id, p.click_id, t.event_id AS touch, t.utm_source, t.utm_medium, t.utm_campaign,
           row_number() OVER (PARTITION BY p.event_id ORDER BY t.at DESC NULLS LAST, t.event_id DESC) AS n
    FROM e p LEFT JOIN e t ON p.visitor = t.visitor AND t.at <= p.at AND t.utm_source <> ''
    WHERE p.event_type = 'purchase')
SELECT event_id, click_id, coalesce(touch, '') AS touch_event_id, coalesce(utm_source, '') AS utm_source,
       coalesce(utm_medium, '') AS utm_medium, coalesce(utm_campaign, '') AS utm_campaign
FROM ranked WHERE n = 1
"""
