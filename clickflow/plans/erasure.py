"""Erase customers on request: a raw layer and marts without them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.operators.joins import join_split
from clickflow.plans.layers import Warehouse, cluster_by_key, raw_rows, scan_raw_layer, with_load_month
from clickflow.plans.refresh import refresh_marts
from clickflow.plans.workspace import store
from clickflow.sources.tables import Raw


def without_visitors(raw: Raw, requests: DataFrame) -> Raw:
    """``raw`` without the rows of the accounts in ``requests(user_custom_id)``.

    Gone are their device rows, all rows of the clicks on these, and the page visits of those
    clicks' events. Other accounts or cookies on erased rows erase nothing more. An empty id
    names no one.

    The ids to erase are stored first. So they are found once, and if they are few, they are sent
    to the raw rows instead of all rows being shuffled.
    """
    accounts = store(requests.where("user_custom_id != ''").select("user_custom_id").distinct(), "erased_accounts")
    clicks = (raw.device.where("click_id != ''").join(accounts, "user_custom_id", "left_semi")
              .select("click_id").distinct())
    clicks = store(clicks, "erased_clicks")
    events = (raw.browser.where("event_id != ''").join(clicks, "click_id", "left_semi")
              .select("event_id").distinct())
    events = store(events, "erased_events")
    keep = lambda df, gone, key: join_split(df, gone, [key], "left_anti")
    return Raw(keep(raw.browser, clicks, "click_id"), keep(raw.location, events, "event_id"),
               keep(keep(raw.device, accounts, "user_custom_id"), clicks, "click_id"),
               keep(raw.geo, clicks, "click_id"))


def _monthly(raw: Raw) -> DataFrame:
    counts = [with_load_month(raw.get(e).select(S.LOADED_AT)).groupBy(F.lit(e).alias("entity"), S.LOAD_MONTH)
              .agg(F.count("*").alias("row_count")) for e in S.ENTITIES]
    return reduce(DataFrame.unionByName, counts)


def erase_visitors(spark: SparkSession, raw: Raw, requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the raw layer anew without the requested accounts and rebuild the marts from it.

    ``warehouse`` is new, and no file in it ever holds an erased row, not even for a while. The
    marts' views move to it at the end, so a run that stops has changed nothing for readers and
    is run again with another new warehouse. What ``raw`` was read from is left alone: erasure
    is complete once its owner deletes it, with all earlier mart versions.

    Returns rows erased and kept per table and load month.
    """
    left = without_visitors(raw, requests)
    before = _monthly(raw).collect()  # one row per table and month
    report = []
    for entity in S.ENTITIES:
        months = [m for m in before if m.entity == entity]
        written = Observation()  # rows are counted as they are written, not read again for that
        kept = [F.count_if(F.col(S.LOAD_MONTH) == m.load_month).alias(f"kept_{i}") for i, m in enumerate(months)]
        rows = raw_rows(left.get(entity), entity).observe(written, F.count("*").alias("row_count"), *kept)
        cluster_by_key(rows, entity).write.mode("errorifexists").partitionBy(S.LOAD_MONTH).parquet(warehouse.raw(entity))
        counts = [written.get[f"kept_{i}"] for i in range(len(months))]
        report += [(entity, m.load_month, m.row_count - n, n) for m, n in zip(months, counts)]
    refresh_marts(spark, scan_raw_layer(spark, warehouse), warehouse)
    return spark.createDataFrame(report, f"entity string, {S.LOAD_MONTH} int, erased long, kept long")
