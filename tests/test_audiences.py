"""Campaign audiences against exact counts. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from clickflow.operators.audiences import AUDIENCE_OVERLAP_SQL, audience_overlap, campaign_audiences
from clickflow.sources.tables import read_raw_tables
from tests.helpers import df_bag, duck_dir


def test_any_range_from_stored_summaries(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    r = read_raw_tables(spark, tables)
    campaign_audiences(r.browser, r.location, r.device).write.parquet(f"{scratch}/audiences")
    audiences = spark.read.parquet(f"{scratch}/audiences")
    for first, last in ((dt.date(2024, 1, 1), dt.date(2024, 4, 7)), (dt.date(2024, 2, 3), dt.date(2024, 2, 3)),
                        (dt.date(2030, 1, 1), dt.date(2030, 1, 2))):
        got = audience_overlap(audiences, first, last)
        assert df_bag(got) == duck_dir(AUDIENCE_OVERLAP_SQL.format(first=first, last=last), tables, got.columns)


def test_large_audiences_are_within_one_percent(spark):
    # Visitors 0 to 900,000 saw campaign a, 600,000 to 1,000,000 campaign b, on alternating dates.
    ids = spark.range(1_300_000).select(F.when(F.col("id") < 900_000, F.col("id")).otherwise(
        F.col("id") - 300_000).cast("string").alias("click_id"), F.col("id").cast("string").alias("event_id"),
        F.when(F.col("id") < 900_000, " A").otherwise("b").alias("utm_campaign"),
        F.concat(F.lit("2024-03-0"), F.col("id") % 2 + 1).alias("event_timestamp"))
    device = ids.select("click_id", F.col("click_id").alias("user_domain_id"))
    row = audience_overlap(campaign_audiences(ids, ids, device), dt.date(2024, 3, 1), dt.date(2024, 3, 2)).first()
    assert (row.campaign_a, row.campaign_b) == ("a", "b")
    assert abs(row.visitors_a - 900_000) < 9_000 and abs(row.visitors_b - 400_000) < 4_000
    assert abs(row.visitors_both - 300_000) < 9_000
