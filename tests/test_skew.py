"""Hot keys: joins whose hot side adaptive execution can split, with unchanged results."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from clickflow.operators.components import _large_star, _small_star, connected_components
from clickflow.operators.joins import attribute_visits, join_device, left_join
from clickflow.operators.visitors import ordered_funnel_daily
from tests.helpers import df_bag

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def final_plan(df, whole_rows: bool = False) -> str:
    """The adaptive plan as executed, for a count over ``df``.

    With ``whole_rows`` every column is read (through the largest row hash), so shuffles carry the
    full rows instead of only the join keys.
    """
    counted = df.agg(F.max(F.xxhash64(*df.columns)) if whole_rows else F.count(F.lit(1)))
    counted.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        counted.explain()
    return out.getvalue().split("== Initial Plan ==")[0]


def test_hot_right_key_is_split_and_result_is_a_left_join(spark, skew_conf):
    # Made-up rows: a third of the right side shares the key ''.
    left = spark.range(10000).select(
        F.when(F.col("id") % 20 == 0, F.lit("")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").alias("lid"))
    right = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("")).otherwise((F.col("id") * 7).cast("string")).alias("rk"),
        F.col("id").alias("rid"))
    small_left = left.where(F.col("lid") < 300)
    got = left_join(small_left, right, "k", "rk")
    expected = small_left.join(right, small_left["k"] == right["rk"], "left")
    assert df_bag(got) == df_bag(expected)
    assert "skew=true" in final_plan(left_join(left, right, "k", "rk"))


def test_hot_click_on_the_event_side_is_split(spark, skew_conf):
    # Made-up events: a third belong to one monitoring click.
    browser = spark.range(60000).select(
        F.concat(F.lit("e"), F.col("id").cast("string")).alias("event_id"),
        F.when(F.col("id") % 3 == 0, F.lit("probe")).otherwise(
            (F.col("id") % 5000).cast("string")).alias("click_id"),
        F.lit("2024-03-01 10:00:00").alias("event_timestamp"),
        F.lit("pageview").alias("event_type"))
    device = spark.range(5000).select(
        F.col("id").cast("string").alias("click_id"), F.lit("iOS 17").alias("os"),
        F.lit("iOS").alias("os_name"), F.lit("Mobile").alias("device_type"),
        F.lit(True).alias("device_is_mobile")).unionByName(
        spark.createDataFrame([("probe", "Linux", "Linux", "Computer", False)],
                              "click_id string, os string, os_name string, device_type string, "
                              "device_is_mobile boolean"))
    joined = join_device(browser, device)
    assert "skew=true" in final_plan(joined)
    assert joined.count() == 60000
    assert joined.where(F.col("click_id") == "probe").select("device_type").distinct().collect()[0][0] \
        == "Computer"


def test_hot_click_in_visit_attribution_is_split(spark, skew_conf):
    # Made-up tables: a third of the visits and many device and geo rows share one click.
    location = spark.range(300000).select(
        F.concat(F.lit("e"), F.col("id").cast("string")).alias("event_id"),
        F.lit("/p").alias("page_url_path"), F.lit("s").alias("utm_source"),
        F.lit("m").alias("utm_medium"), F.lit("c").alias("utm_campaign"))
    browser = spark.range(300000).select(
        F.concat(F.lit("e"), F.col("id").cast("string")).alias("event_id"),
        F.when(F.col("id") % 3 == 0, F.lit("probe")).otherwise(
            (F.col("id") % 4000).cast("string")).alias("click_id"),
        F.lit("pageview").alias("event_type"))
    device = spark.range(4004).select(
        F.when(F.col("id") >= 4000, F.lit("probe")).otherwise(
            F.col("id").cast("string")).alias("click_id"),
        F.concat(F.lit("t"), (F.col("id") % 3).cast("string")).alias("device_type"),
        F.lit("iOS").alias("os_name"))
    geo = spark.range(4002).select(
        F.when(F.col("id") >= 4000, F.lit("probe")).otherwise(
            F.col("id").cast("string")).alias("click_id"),
        F.lit("US").alias("geo_country"),
        F.concat(F.lit("r"), (F.col("id") % 7).cast("string")).alias("geo_region_name"))
    got = attribute_visits(location, browser, device, geo)
    assert "skew=true" in final_plan(got, whole_rows=True)
    # 200,000 visits of ordinary clicks match one device and one geo row each; the
    # 100,000 probe visits each match 4 device rows and 2 geo rows.
    assert got.count() == 200000 + 100000 * 4 * 2
    small = location.where(F.col("event_id").isin("e0", "e1", "e2", "e3", "e9999"))
    b = browser.withColumnRenamed("event_id", "b_event")
    d = device.withColumnRenamed("click_id", "d_click")
    g = geo.withColumnRenamed("click_id", "g_click")
    plain = (small.join(b, small["event_id"] == b["b_event"], "left")
             .join(d, F.coalesce(b["click_id"], F.lit("")) == d["d_click"], "left")
             .join(g, F.coalesce(b["click_id"], F.lit("")) == g["g_click"], "left")
             .select("event_id", "page_url_path", "utm_source", "utm_medium", "utm_campaign",
                     F.coalesce("click_id", F.lit("")).alias("click_id"),
                     *[F.coalesce(c, F.lit("")).alias(c) for c in
                       ("device_type", "os_name", "geo_country", "geo_region_name")]))
    assert df_bag(attribute_visits(small, browser, device, geo)) == df_bag(plain)


def test_visits_without_a_click_are_joined_in_many_tasks(spark):
    # Made-up tables: visits without an event match all device and geo rows without a click id.
    location = spark.range(2000).selectExpr(
        "concat('e', id) AS event_id", "'/p' AS page_url_path", "'s' AS utm_source", "'m' AS utm_medium",
        "'c' AS utm_campaign")
    browser = spark.createDataFrame([("e1", "k", "pageview")], "event_id string, click_id string, event_type string")
    device = spark.range(30).selectExpr("'' AS click_id", "concat('t', id % 2) AS device_type", "'iOS' AS os_name")
    geo = spark.range(20).selectExpr("'' AS click_id", "'US' AS geo_country", "concat('r', id % 3) AS geo_region_name")
    got = attribute_visits(location, browser, device, geo)
    per_task = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1 + 1999 * 30 * 20
    assert max(per_task) < sum(per_task) / 10
    pairs = {(r.device_type, r.geo_region_name): r["count"] for r in got.where("event_id = 'e7'").groupBy(
        "device_type", "geo_region_name").count().collect()}
    assert pairs == {(f"t{i}", f"r{k}"): 15 * n for i in range(2) for k, n in enumerate((7, 7, 6))}


def test_hot_node_in_connected_components_is_split(spark, skew_conf):
    # Made-up links: a third of them end at one node.
    links = spark.range(60000).select(
        (F.col("id") + 10).alias("u"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 9).cast("long").alias("v"))
    assert "skew=true" in final_plan(_large_star(links), whole_rows=True)
    # Here the links that are rewired start at one node.
    assert "skew=true" in final_plan(_small_star(links.select(
        F.when(F.col("v") == 1, F.lit(10**9)).otherwise(F.col("u")).alias("u"), F.col("v") + F.col("u") % 97)
        .toDF("u", "v")), whole_rows=True)
    found = connected_components(links.where("u < 3000"), "u", "v")
    assert {r.component for r in found.collect()} == {1}


def test_hot_click_in_the_ordered_funnel_is_split(spark, skew_conf):
    # Made-up events: a third belong to one click.
    events = spark.range(90000).select(
        F.when(F.col("id") % 3 == 0, F.lit("probe")).otherwise(F.col("id").cast("string")).alias("click_id"),
        F.col("id").cast("string").alias("event_id"),
        F.when(F.col("id") % 2 == 0, F.lit("add_to_cart")).otherwise(F.lit("pageview")).alias("event_type"),
        F.concat(F.lit("2024-03-01 10:00:00."), F.lpad(F.col("id").cast("string"), 6, "0")).alias("event_timestamp"))
    assert "skew=true" in final_plan(ordered_funnel_daily(events), whole_rows=True)
    assert ordered_funnel_daily(events).first().viewed == 30001
