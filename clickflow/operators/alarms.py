"""Hours in which a country's traffic left its usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions.columns import utc_hour
from clickflow.operators.joins import join_split
from clickflow.plans.workspace import store

#: An hour is compared with the same weekday and hour of so many weeks before.
WEEKS = 8

#: An alarm needs a distance from the usual level of so many times its spread.
TIMES_SPREAD = 5

WEEK_HOURS = 7 * 24


def hourly_clicks(browser: DataFrame, geo: DataFrame) -> DataFrame:
    """``(country, hour, clicks)``: clicks with a browser event loaded in each UTC hour.

    A click's country is that of its latest geo row, in upper case; of rows loaded at one time
    the smallest counts. Clicks without a geo row have ''. Clicks are reduced to one row per hour
    before they meet their country.
    """
    arrivals = (browser.where("click_id != ''")
                .select("click_id", utc_hour(F.col(S.LOADED_AT)).alias("hour")).distinct())
    latest = F.min(F.struct((-F.unix_micros(S.LOADED_AT)).alias("age"), F.upper("geo_country").alias("country")))
    places = geo.where("click_id != ''").groupBy("click_id").agg(latest.alias("place"))
    return (join_split(arrivals, places, ["click_id"], "left")
            .groupBy(F.coalesce("place.country", F.lit("")).alias("country"), "hour")
            .agg(F.count("*").alias("clicks")))


def median_of(values: Column, size: int) -> Column:
    """The median of an array of ``size`` numbers as a double."""
    ordered = F.array_sort(values)
    return (ordered[(size - 1) // 2] + ordered[size // 2]) / F.lit(2.0)


def traffic_alarms(clicks: DataFrame) -> DataFrame:
    """Every country and hour with its usual number of clicks, and an alarm if it is far off.

    ``clicks`` comes from ``hourly_clicks``; hours without a row count as 0 from the first to
    the last hour of all countries. ``expected`` is the median of the same weekday and hour in
    the eight weeks before, and ``spread`` the median distance from it, so neither follows a
    single flood or outage. Counts vary by about the root of their level even in quiet weeks, so
    an alarm needs five times the largest of spread, that root and 1. Hours without eight weeks
    before them are left out.
    """
    clicks = store(clicks, "hourly_clicks")
    ends = clicks.agg(F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour"))).first()
    first, last = (end // 3600 for end in ends) if ends[0] is not None else (0, 0)
    slots = clicks.select("country").distinct().select(
        "country", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("n"))
    counted = clicks.select("country", F.floor(F.unix_seconds("hour") / 3600).alias("n"), "clicks")
    weeks = Window.partitionBy("country", F.col("n") % WEEK_HOURS).orderBy("n").rowsBetween(-WEEKS, -1)
    usual = (slots.join(counted, ["country", "n"], "left").fillna(0, ["clicks"])
             .withColumn("before", F.collect_list("clicks").over(weeks))
             .where(F.size("before") == WEEKS)
             .withColumn("expected", median_of(F.col("before"), WEEKS))
             .withColumn("spread", median_of(
                 F.transform("before", lambda n: F.abs(n - F.col("expected"))), WEEKS)))
    off = F.col("clicks") - F.col("expected")
    limit = TIMES_SPREAD * F.greatest("spread", F.sqrt("expected"), F.lit(1.0))
    alarm = F.when(off > limit, "spike").when(-off > limit, "drop").otherwise("")
    return usual.select("country", F.timestamp_seconds(F.col("n") * 3600).alias("hour"), "clicks",
                        "expected", "spread", alarm.alias("alarm"))
