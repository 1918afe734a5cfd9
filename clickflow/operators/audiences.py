"""How many visitors campaigns reached, alone and in common, over any range of dates.

Visitors are kept as theta sketches, one per event date and campaign. Sketches can be united
over dates and intersected between campaigns, so any range is answered from the stored
summaries without reading an event again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import date_or_null, tag_normal_form

#: Up to 2 ** 18 visitors are counted exactly; beyond, the error is about 0.2% of the larger
#: audience. A sketch holds 8 bytes per visitor and never more than 2 MB.
SKETCH_SIZE = 18


def campaign_audiences(browser: DataFrame, location: DataFrame, device: DataFrame) -> DataFrame:
    """``(event_date, campaign, visitors)``: a sketch of who each campaign reached on each date.

    A visitor is a ``user_domain_id``; campaigns are compared trimmed and in lower case. Empty
    ids and campaigns count nowhere, and neither do events without a valid date. Clicks are
    reduced to one row per date and campaign before they meet their visitors, so a click with a
    large share of all events is small by then.
    """
    tagged = (location.where("event_id != ''")
              .select("event_id", tag_normal_form(F.col("utm_campaign")).alias("campaign"))
              .where("campaign != ''").distinct())
    events = browser.where("event_id != '' AND click_id != ''").select(
        "event_id", "click_id", date_or_null(F.col("event_timestamp")).alias("event_date")).where(
        "event_date IS NOT NULL")
    clicks = events.join(tagged, "event_id").select("event_date", "campaign", "click_id").distinct()
    visitors = device.where("user_domain_id != ''").select("click_id", "user_domain_id").distinct()
    return (clicks.join(visitors, "click_id").groupBy("event_date", "campaign")
            .agg(F.theta_sketch_agg("user_domain_id", SKETCH_SIZE).alias("visitors")))


def audience_overlap(audiences: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Visitors of every pair of campaigns from ``first`` to ``last``, both included.

    ``audiences`` comes from ``campaign_audiences``. The result has a row for each pair, since
    "none in common" is an answer too; the pairs are of campaigns, not of visitors.
    """
    reached = (audiences.where(F.col("event_date").between(first, last)).groupBy("campaign")
               .agg(F.theta_union_agg("visitors", SKETCH_SIZE).alias("visitors")))
    a, b = (reached.select(F.col("campaign").alias(f"campaign_{x}"), F.col("visitors").alias(x))
            for x in "ab")
    return a.join(b, F.col("campaign_a") < F.col("campaign_b")).select(
        "campaign_a", "campaign_b", F.theta_sketch_estimate("a").alias("visitors_a"),
        F.theta_sketch_estimate("b").alias("visitors_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("visitors_both"))


# -- Reference SQL (DuckDB) ------------------------------------------------------------
# Exact counts; {first} and {last} are the dates.

AUDIENCE_OVERLAP_SQL = r"""
WITH reached AS (
  SELECT DISTINCT lower(trim(utm_campaign, ' ')) AS campaign, user_domain_id AS visitor
  FROM location_events JOIN browser_events USING (event_id) JOIN device_events USING (click_id)
  WHERE event_id <> '' AND click_id <> '' AND user_domain_id <> '' AND trim(utm_campaign, ' ') <> ''
    AND regexp_full_match(event_timestamp[:10], '\d{{4}}-\d\d-\d\d')
    AND TRY_CAST(event_timestamp[:10] AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'),
sizes AS (SELECT campaign, count(*) AS n FROM reached GROUP BY ALL),
shared AS (SELECT a.campaign AS a, b.campaign AS b, count(*) AS n
           FROM reached a JOIN reached b ON a.visitor = b.visitor AND a.campaign < b.campaign GROUP BY ALL)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, a.n AS visitors_a, b.n AS visitors_b,
       coalesce(shared.n, 0) AS visitors_both
FROM sizes a JOIN sizes b ON a.campaign < b.campaign
LEFT JOIN shared ON shared.a = a.campaign AND shared.b = b.campaign
"""
