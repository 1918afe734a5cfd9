"""Periodic runs: ingest delivered lines, rebuild the marts, refresh the daily table."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.functions.columns import event_date
from clickflow.operators import ingest as I
from clickflow.operators import marts as M
from clickflow.operators.daily import DAILY_KEYS, daily_activity
from clickflow.operators.joins import EMPTY
from clickflow.operators.prepare import wide_events
from clickflow.plans.layers import (
    Warehouse, append_raw, create_layers, publish_mart, switch_view, table_counts,
)
from clickflow.plans.workspace import now_seconds, run_id, store
from clickflow.sources.tables import Raw

MART_BUILDERS = {
    "user_activity": M.user_activity,
    "traffic_source_metrics": M.traffic_source_metrics,
    "funnel_analysis": M.funnel_analysis,
}


class MartBuildError(RuntimeError):
    """Some marts failed to build; the others were replaced."""

    def __init__(self, failures: dict[str, BaseException]):
        self.failures = failures
        names = ", ".join(sorted(failures))
        super().__init__(f"marts not replaced: {names}; first error: "
                         f"{next(iter(failures.values()))}")


def refresh_marts(spark: SparkSession, raw: Raw, warehouse: Warehouse,
                  missing: str = EMPTY, clock: dt.datetime | None = None) -> DataFrame:
    """Rebuild the three marts and replace them safely; return their row counts.

    Every mart is written to a new folder first, with one ``_updated_at`` for the run;
    only after all writes are the views switched, each in one catalog update. A mart
    whose build fails keeps its previous complete version (readers never see an
    emptied or partial mart) and the run raises ``MartBuildError`` after switching
    the marts that did build. The counts are read back from the stored marts.
    """
    create_layers(spark, warehouse)
    clock = clock or now_seconds()
    run = run_id(clock)
    paths, failures = {}, {}

    def publish(name: str) -> str:
        return publish_mart(MART_BUILDERS[name](raw, missing, clock), name, warehouse, run)

    # The three builds are independent Spark jobs; submitting them together lets the
    # scheduler fill the cluster while one mart is in a narrow stage.
    with ThreadPoolExecutor(max_workers=len(MART_BUILDERS)) as pool:
        futures = {name: pool.submit(publish, name) for name in MART_BUILDERS}
    for name, future in futures.items():
        try:
            paths[name] = future.result()
        except Exception as err:
            failures[name] = err
    for name, path in paths.items():
        switch_view(spark, name, path)
    if failures:
        raise MartBuildError(failures)
    return table_counts({name: spark.read.parquet(path) for name, path in paths.items()})


def load_lines_to_raw(spark: SparkSession, lines: DataFrame, warehouse: Warehouse,
                      clock: dt.datetime | None = None) -> tuple[DataFrame, str]:
    """Batch ingest of delivered lines straight into the raw tables.

    Rejected lines of mapped files go to a quarantine table (file, text, reason).
    Accepted lines are decoded once, into a persisted staging frame (memory, spilling
    to disk; lost blocks are recomputed from the lines), and appended from it to each
    entity's monthly partitions with one load time for the run.
    Returns ``(entity, rows, distinct_keys)`` of what was appended, and the
    quarantine folder.
    """
    clock = clock or now_seconds()
    run = run_id(clock)
    quarantine = warehouse.quarantine(run)
    lines = store(I.mapped_lines(lines), "checked_lines")
    staged = I.decode_accepted(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The quarantine and the four appends are independent writes; running them
        # together overlaps each write's planning and commit with the others' tasks.
        with ThreadPoolExecutor(max_workers=1 + len(S.ENTITIES)) as pool:
            writes = [pool.submit(lambda: I.rejected_lines(lines).write.mode("errorifexists")
                                  .parquet(quarantine))]
            staged.count()  # decode every accepted line once, before the appends share it
            writes += [pool.submit(append_raw, I.entity_rows(staged, e), e, warehouse, clock)
                       for e in S.ENTITIES]
        for w in writes:
            w.result()
        counts = []
        for entity in S.ENTITIES:
            rows = I.entity_rows(staged, entity)
            counts.append(rows.agg(
                F.lit(entity).alias("entity"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(S.KEYS[entity]).alias("distinct_keys")))
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        result = spark.createDataFrame(out.where(F.col("rows") > 0).collect(), out.schema)
    finally:
        staged.unpersist()
    return result, quarantine


def affected_dates(old: Raw, new: Raw) -> DataFrame:
    """Event dates whose daily rows can change when ``new`` raw rows are added.

    A date is affected when a browser row dated on it (old or new) shares its event id
    with a new browser or location row, or its click id with a new device or geo row:
    a late device or geo row touches every date of its click. Cleaning drops rows with an
    empty key, so these can't change a date.
    """
    browser = old.browser.unionByName(new.browser).select(
        "event_id", "click_id", "event_timestamp")
    new_events = (new.browser.select("event_id")
                  .unionByName(new.location.select("event_id")).where("event_id != ''").distinct())
    new_clicks = (new.device.select("click_id")
                  .unionByName(new.geo.select("click_id")).where("click_id != ''").distinct())
    by_event = browser.join(new_events, "event_id", "left_semi")
    by_click = browser.join(new_clicks, "click_id", "left_semi")
    touched = by_event.unionByName(by_click)
    return touched.select(event_date(F.col("event_timestamp")).alias("event_date")).distinct()


def rows_for_dates(raw: Raw, dates: DataFrame) -> Raw:
    """The raw rows that decide the cleaned wide events dated on ``dates``.

    Every row of each browser key with a row on one of the dates (cleaning may pick
    any of them), the location rows of those events and the device and geo rows of
    their clicks.
    """
    b = raw.browser
    dated = b.withColumn("_d", event_date(F.col("event_timestamp")))
    wanted = dates.select(F.col("event_date").alias("_w"))
    keys = dated.join(wanted, dated["_d"].eqNullSafe(wanted["_w"]), "left_semi") \
                .select("event_id").distinct()
    browser = b.join(keys, "event_id", "left_semi")
    clicks = browser.select("click_id").distinct()
    return Raw(
        browser,
        raw.location.join(keys, "event_id", "left_semi"),
        raw.device.join(clicks, "click_id", "left_semi"),
        raw.geo.join(clicks, "click_id", "left_semi"),
    )


def write_daily(daily: DataFrame, path: str, dynamic: bool = False) -> None:
    """Store the daily table partitioned by ``event_date``.

    With ``dynamic`` only the dates present in ``daily`` are replaced; other date
    folders are left as they are.
    """
    # The aggregate has at most (device types x countries) rows per date, so one task
    # per date is small and each date folder gets one file.
    writer = (daily.select(*DAILY_KEYS, "events", "users")
              .repartition("event_date")
              .sortWithinPartitions("event_date", "device_type", "geo_country")
              .write.partitionBy("event_date"))
    if dynamic:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("errorifexists").parquet(path)


def refresh_daily(spark: SparkSession, old: Raw, new: Raw, path: str) -> DataFrame:
    """Bring the stored daily table at ``path`` up to date with ``new`` raw rows.

    Only affected dates are recomputed, from all raw rows that decide them, and only
    their partitions are rewritten. An affected date left with no rows (its events all
    moved to other dates) is overwritten with nothing. Returns the affected dates.

    The affected dates are one row per calendar day at most, so they are collected
    once: the joins that use them then see a small literal table instead of
    re-running the key joins over the raw tables.
    """
    found = affected_dates(old, new).collect()
    dates = spark.createDataFrame(found, "event_date date")
    everything = old.union(new)
    scoped = rows_for_dates(everything, dates)
    wide = wide_events(scoped)
    computed = daily_activity(wide)
    wanted = dates.select(F.col("event_date").alias("_w"))
    daily = (computed.join(wanted, computed["event_date"].eqNullSafe(wanted["_w"]), "left_semi")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_daily(daily, path, dynamic=True)
        written = {r.event_date for r in daily.select("event_date").distinct().collect()}
    finally:
        daily.unpersist()
    emptied = [r.event_date for r in found if r.event_date not in written]
    empty_daily_dates(spark, emptied, path)
    return dates


def empty_daily_dates(spark: SparkSession, dates, path: str) -> None:
    """Overwrite the stored daily partitions of ``dates`` (None for NULL) with no rows.

    A dynamic partition overwrite only replaces partitions it writes rows to, so a date
    that lost all its rows is cleared with a static-partition ``INSERT OVERWRITE`` that
    selects nothing. The table registered over ``path`` for this has a name of its own
    and is dropped afterwards; dropping a table with a location keeps its files.
    """
    if not dates:
        return
    name = "daily_activity_" + run_id().replace("-", "_").lower()
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} (device_type STRING, geo_country STRING, "
              f"events BIGINT, users BIGINT, event_date DATE) USING parquet "
              f"PARTITIONED BY (event_date) LOCATION '{location}'")
    try:
        for d in dates:
            value = "NULL" if d is None else f"DATE'{d.isoformat()}'"
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (event_date = {value}) "
                      f"SELECT CAST(NULL AS STRING), CAST(NULL AS STRING), "
                      f"CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def ingest_then_refresh(spark: SparkSession, lines: DataFrame, existing: Raw,
                        warehouse: Warehouse) -> DataFrame:
    """Ingest delivered lines into the raw layer, then rebuild and replace all marts.

    The raw layer seen by the refresh is ``existing`` plus everything stored under
    ``warehouse``. Returns the mart row counts.
    """
    from clickflow.plans.layers import scan_raw_layer

    load_lines_to_raw(spark, lines, warehouse)
    raw = scan_raw_layer(spark, warehouse, base=existing)
    return refresh_marts(spark, raw, warehouse)


def load_jsonl_files(spark: SparkSession, inbox: str, warehouse: Warehouse,
                     clock: dt.datetime | None = None) -> DataFrame:
    """Ingest the delivered JSON-lines files under ``inbox`` into the raw tables.

    Each entity reads only files with its exact name; an entity whose files are
    missing or unreadable fails on its own and the others still load. Returns one row
    per entity: ``(entity, status, rows, distinct_keys, error)``.
    """
    from clickflow.sources.jsonl import has_files, read_jsonl

    clock = clock or now_seconds()
    report = []
    for entity in S.ENTITIES:
        name = next(f for f, t in S.TOPIC_FILES.items() if t == entity)
        try:
            lines = read_jsonl(spark, inbox, pattern=name).withColumn(
                "line_number", F.lit(None).cast("long"))
            if lines.isEmpty() and not has_files(spark, inbox, name):
                raise FileNotFoundError(f"no {name} under {inbox}")
            counts, _ = load_lines_to_raw(spark, lines, Warehouse(warehouse.root), clock)
            row = {r.entity: r for r in counts.collect()}.get(entity)
            report.append((entity, "loaded", row.rows if row else 0,
                           row.distinct_keys if row else 0, None))
        except Exception as err:
            report.append((entity, "failed", 0, 0, str(err)))
    schema = "entity string, status string, rows long, distinct_keys long, error string"
    return spark.createDataFrame(report, schema)
