"""Erasure and compaction of raw rows, on events made up for these tests."""

import datetime as dt
import random
import uuid
from collections import Counter

from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.plans.compaction import arrange, compact_table, partition_files
from clickflow.plans.erasure import erase_visitors, without_visitors
from clickflow.plans.layers import Warehouse, raw_rows, scan_raw_layer
from clickflow.sources.tables import Raw
from tests.helpers import df_bag, raw_from_json


def test_erased_visitors_are_in_no_file_and_no_mart(spark, scratch):
    at = "2024-01-05 10:00:00"
    raw = raw_from_json(spark, {
        S.DEVICE: [{"click_id": c, "user_custom_id": u, "user_domain_id": "cookie"} for c, u in
                   [("k1", "gone"), ("k1", "stays"), ("k2", "stays"), ("", "gone"), ("", "stays"), ("k3", ""), ("k4", "gone ")]],
        S.BROWSER: [{"event_id": e, "click_id": c, "event_timestamp": at} for e, c in
                    [("e1", "k1"), ("e1", "k1"), ("e2", "k2"), ("", "k1"), ("e3", ""), ("", ""), ("e2", "k1")]],
        S.GEO: [{"click_id": c, "geo_country": "de"} for c in ("k1", "k2", "", "k9")],
        S.LOCATION: [{"event_id": e, "page_url_path": "/"} for e in ("e1", "e2", "e3", "", "e9")]})
    requests = spark.createDataFrame([("gone",), ("gone",), ("",), ("unknown",)], "user_custom_id string")
    warehouse = Warehouse(f"{scratch}/new")
    report = erase_visitors(spark, raw, requests, warehouse)
    assert {(r.entity, r.load_month): (r.erased, r.kept) for r in report.collect()} == {
        (S.DEVICE, 202403): (3, 4), (S.BROWSER, 202403): (4, 3), (S.GEO, 202403): (1, 3), (S.LOCATION, 202403): (2, 3)}
    stored = scan_raw_layer(spark, warehouse)
    assert sorted(r.user_custom_id for r in stored.device.collect()) == ["", "gone ", "stays", "stays"]
    assert sorted(r.event_id for r in stored.location.collect()) == ["", "e3", "e9"]
    again = without_visitors(stored, requests)
    assert all(df_bag(again.get(e)) == df_bag(stored.get(e)) for e in S.ENTITIES)
    users = {r.user_id for r in spark.table("analytics.user_activity").collect()}
    assert "k1" not in users and "k2" in users


def test_erasure_report_counts_rows_as_they_are_written(spark, scratch, capsys):
    # One table loses all of its rows here, and one has none.
    raw = raw_from_json(spark, {S.DEVICE: [{"click_id": "k1", "user_custom_id": "gone"}] * 2, S.GEO: [],
                                S.BROWSER: [{"event_id": "e1", "click_id": "k1", "event_timestamp": "2024-01-05 10:00:00"},
                                            {"event_id": "e2", "click_id": "k2", "event_timestamp": "2024-01-05 10:00:00"}],
                                S.LOCATION: [{"event_id": "e2", "page_url_path": "/"}] * 3})
    later = F.when(F.col("event_id") == "e2", F.lit("2024-05-01").cast("timestamp")).otherwise(F.col(S.LOADED_AT))
    raw = Raw(raw.browser.withColumn(S.LOADED_AT, later), raw.location, raw.device, raw.geo)
    report = erase_visitors(spark, raw, spark.createDataFrame([("gone",)], "user_custom_id string"), Warehouse(f"{scratch}/new"))
    report.explain()
    assert "FileScan" not in capsys.readouterr().out
    assert {tuple(r) for r in report.collect()} == {
        (S.DEVICE, 202403, 2, 0), (S.BROWSER, 202403, 1, 0), (S.BROWSER, 202405, 0, 1), (S.LOCATION, 202403, 0, 3)}


def test_few_erased_ids_shuffle_no_raw_rows(spark, capsys):
    raw = raw_from_json(spark, {S.DEVICE: [{"click_id": "k1", "user_custom_id": "gone"}],
                                S.BROWSER: [{"event_id": "e1", "click_id": "k1"}, {"event_id": "e2", "click_id": "k2"}]})
    left = without_visitors(raw, spark.createDataFrame([("gone",)], "user_custom_id string"))
    for entity in S.ENTITIES:
        left.get(entity).explain()
        assert "hashpartitioning" not in capsys.readouterr().out
    assert [r.event_id for r in left.browser.collect()] == ["e2"]


def test_compacted_table_keeps_its_rows_and_skips_files_for_either_key(spark, scratch):
    rng = random.Random(8)
    key = lambda: str(uuid.UUID(int=rng.getrandbits(128)))
    clicks = [key() for _ in range(900)] + ["", "ÿ", "hot"] + ["hot"] * 100
    start = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)
    rows = [(key() if i % 50 else "", "2024-01-01", "x", rng.choice(clicks), "", "", "", start + dt.timedelta(minutes=7 * i))
            for i in range(4000)]
    table = f"browser_{uuid.uuid4().hex[:8]}"
    df = raw_rows(spark.createDataFrame(rows + rows[:5], "event_id string, event_timestamp string, event_type string, "
                                        "click_id string, browser_name string, browser_language string, "
                                        "browser_user_agent string, _loaded_at timestamp"), S.BROWSER)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (load_month) LOCATION '{scratch}/loads'")
    compact_table(spark, table, ["event_id", "click_id"], f"{scratch}/none")  # nothing there yet
    df.repartition(40).write.mode("append").partitionBy("load_month").parquet(f"{scratch}/loads")
    spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.catalog.refreshTable(table)
    before, files = df_bag(spark.table(table)), {r.load_month: r.files for r in partition_files(spark, table).collect()}
    for i in range(2):  # the second time starts from compacted files
        compact_table(spark, table, ["event_id", "click_id"], f"{scratch}/compacted{i}", rows_per_file=100)
        after = partition_files(spark, table).collect()
        assert df_bag(spark.table(table)) == before
        assert all(r.files <= files[r.load_month] for r in after)
    for column in ("event_id", "click_id"):
        spans = (spark.table(table).groupBy("_metadata.file_path").agg(F.min(column), F.max(column)).collect())
        wanted = Counter(getattr(r, column) for r in spark.table(table).collect())
        read = [sum(low <= value <= high for _, low, high in spans) for value in wanted]
        assert len(spans) > 20 and sum(read) / len(read) < 0.45 * len(spans)


def test_months_with_ids_of_their_own_are_cut_evenly_in_one_pass(spark, scratch):
    # Made-up ids that grow with time, and a last month without any.
    rows = (spark.range(6000).select(
        F.when(F.col("id") < 4000, F.format_string("%07d", "id")).alias("click_id"),
        (F.lit(202401) + F.floor(F.col("id") / 2000)).cast("int").alias("load_month")))
    table = f"clicks_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (click_id string, load_month int) USING parquet "
              f"PARTITIONED BY (load_month) LOCATION '{scratch}/loads'")
    rows.repartition(20).write.mode("append").partitionBy("load_month").parquet(f"{scratch}/loads")
    spark.sql(f"MSCK REPAIR TABLE {table}")
    before = compact_table(spark, table, ["click_id"], f"{scratch}/compacted", rows_per_file=500)
    assert {tuple(r) for r in before.collect()} == {(202401 + i, 2000, 20) for i in range(3)}
    per_file = spark.table(table).groupBy("load_month", "_metadata.file_path").count().collect()
    assert Counter(r.load_month for r in per_file) == {202401: 4, 202402: 4, 202403: 1}
    assert all(400 < r["count"] < 600 for r in per_file if r.load_month < 202403)
    assert df_bag(spark.table(table)) == df_bag(rows)


def test_leading_bytes_are_read_once_a_row_and_not_once_a_cut(spark, capsys):
    rows = spark.createDataFrame([("a", 202401), ("m", 202401), ("", 202401), (None, 202401)], "click_id string, load_month int")
    months = spark.createDataFrame([(202401, 2, 0, [27303072740933632] * 63)],  # "a" and six zero bytes
                                   "load_month int, files long, first long, _cuts_click_id array<long>")
    found = arrange(rows, ["click_id"], months, 2)
    assert {r.click_id: r.part for r in found.select("click_id", F.spark_partition_id().alias("part")).collect()} == {
        "a": 0, "": 0, None: 0, "m": 1}
    found.explain()
    lambdas = [line for line in capsys.readouterr().out.splitlines() if "lambdafunction" in line]
    assert lambdas and not any("conv(" in line for line in lambdas)
