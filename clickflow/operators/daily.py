"""Date-partitioned activity aggregates over cleaned, denormalised events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import approx_distinct, event_date
from clickflow.operators.prepare import lookup_enrich

DAILY_KEYS = ("event_date", "device_type", "geo_country")


def daily_activity(wide: DataFrame, approx_users: bool = False) -> DataFrame:
    """Events and distinct clicks per event date, device type and country.

    ``event_date`` is the first ten characters of the event time (a bad date fails the
    job); '' is an ordinary value of every key and of the click id. Distinct users
    cannot be summed across rows. With ``approx_users`` they come from HyperLogLog
    sketches (about 1% off) instead of an exact distinct count.
    """
    users = (approx_distinct(F.col("click_id")) if approx_users
             else F.count_distinct("click_id"))
    return (wide.withColumn("event_date", event_date(F.col("event_timestamp")))
            .groupBy(*DAILY_KEYS)
            .agg(F.count(F.lit(1)).alias("events"), users.cast("long").alias("users")))


def daily_activity_by_continent(wide: DataFrame, countries: DataFrame) -> DataFrame:
    """Events and distinct clicks per event date and continent (NULL when unknown)."""
    enriched = lookup_enrich(
        wide.select("event_timestamp", "click_id", "geo_country"),
        countries.select("country_code", "continent_name"),
        "geo_country", "country_code",
    )
    return (enriched.withColumn("event_date", event_date(F.col("event_timestamp")))
            .groupBy("event_date", "continent_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("click_id").cast("long").alias("users")))


def campaign_daily(cleaned_browser: DataFrame, normalized_location: DataFrame) -> DataFrame:
    """Visits and distinct clicks per event date and normalised UTM source, campaign, medium.

    Inputs are cleaned (one row per key) and the location tags normalised, so each
    visit counts once. Only visits with a UTM source and a browser event are dated;
    the event date is the first ten characters of the event time (a bad date fails).
    """
    src = F.col("utm_source")
    visits = normalized_location.where(src.isNotNull() & (src != "")).select(
        "event_id", "utm_source", "utm_campaign", "utm_medium")
    events = cleaned_browser.select(F.col("event_id").alias("_b_event"), "click_id", "event_timestamp")
    j = visits.join(events, visits["event_id"] == events["_b_event"], "inner")
    return (j.withColumn("event_date", event_date(F.col("event_timestamp")))
            .groupBy("event_date", "utm_source", "utm_campaign", "utm_medium")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("click_id").cast("long").alias("users")))


# -- Reference SQL (DuckDB) ------------------------------------------------------------

def _daily_sql() -> str:
    from clickflow.operators.prepare import WIDE_EVENTS_SQL
    return ("WITH w AS (" + WIDE_EVENTS_SQL + ")\n"
            "SELECT CAST(substr(event_timestamp, 1, 10) AS DATE) AS event_date, device_type, "
            "geo_country, CAST(count(*) AS BIGINT) AS events, "
            "CAST(count(DISTINCT click_id) AS BIGINT) AS users FROM w GROUP BY 1, 2, 3")


def _by_continent_sql() -> str:
    from clickflow.operators.prepare import WIDE_EVENTS_SQL
    return ("WITH w AS (" + WIDE_EVENTS_SQL + ")\n"
            "SELECT CAST(substr(w.event_timestamp, 1, 10) AS DATE) AS event_date, c.continent_name, "
            "CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT w.click_id) AS BIGINT) AS users "
            "FROM w LEFT JOIN countries c ON w.geo_country = c.country_code GROUP BY 1, 2")


def _campaign_daily_sql() -> str:
    from clickflow.operators.prepare import CLEANED_PRELUDE_SQL
    return (CLEANED_PRELUDE_SQL.rstrip("\n")
            + ", nl AS (SELECT event_id, lower(trim(utm_source, ' ')) AS utm_source, "
            "lower(trim(utm_campaign, ' ')) AS utm_campaign, lower(trim(utm_medium, ' ')) AS utm_medium FROM cl)\n"
            "SELECT CAST(substr(b.event_timestamp, 1, 10) AS DATE) AS event_date, l.utm_source, "
            "l.utm_campaign, l.utm_medium, CAST(count(*) AS BIGINT) AS visits, "
            "CAST(count(DISTINCT b.click_id) AS BIGINT) AS users "
            "FROM nl l JOIN cb b ON l.event_id = b.event_id WHERE l.utm_source <> '' GROUP BY 1, 2, 3, 4")


DAILY_ACTIVITY_SQL = _daily_sql()
CAMPAIGN_DAILY_SQL = _campaign_daily_sql()
DAILY_ACTIVITY_BY_CONTINENT_SQL = _by_continent_sql()
