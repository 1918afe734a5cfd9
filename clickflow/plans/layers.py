"""The raw and analytics layers on storage.

Layout under one warehouse root::

    raw/<entity>/batch/load_month=yyyymm/   batch appends (sorted by key, load time)
    raw/<entity>/stream/load_month=yyyymm/  the streaming sink of that entity
    raw/<entity>/loads/run=<run id>/load_month=yyyymm/   what one ingest of files added
    ledger/                                  the files that ingest has loaded, and their runs
    marts/<mart>/run=<run id>/               one folder per published mart version
    quarantine/run=<run id>/                 rejected lines with file, text and reason

A streaming file sink keeps its own log, and files that a batch job adds to its
folder would be invisible to readers, so batch and stream output stay apart and
``scan_raw`` unions them. Rows under ``loads`` count once the ledger names their run. Marts are published by writing a new folder and then
pointing the view ``analytics.<mart>`` at it: readers never see a partial mart.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import schemas as S
from clickflow.functions.columns import load_month
from clickflow.sources.tables import Raw

ANALYTICS_DB = "analytics"
RAW_DB = "raw"

# Stored schema of each mart, in its declared column order.
MART_SCHEMAS = {
    "user_activity": T.StructType([
        T.StructField("user_id", T.StringType()), T.StructField("device_type", T.StringType()),
        T.StructField("os_name", T.StringType()), T.StructField("geo_country", T.StringType()),
        T.StructField("geo_region_name", T.StringType()), T.StructField("total_events", T.LongType()),
        T.StructField("unique_pages", T.LongType()), T.StructField("first_event_time", T.StringType()),
        T.StructField("last_event_time", T.StringType()), T.StructField("session_count", T.LongType()),
        T.StructField("conversion_flag", T.IntegerType()), T.StructField(S.UPDATED_AT, T.TimestampType()),
    ]),
    "traffic_source_metrics": T.StructType([
        T.StructField("utm_source", T.StringType()), T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_medium", T.StringType()), T.StructField("device_type", T.StringType()),
        T.StructField("geo_country", T.StringType()), T.StructField("visits", T.LongType()),
        T.StructField("unique_users", T.LongType()), T.StructField("conversions", T.LongType()),
        T.StructField("conversion_rate", T.DoubleType()), T.StructField(S.UPDATED_AT, T.TimestampType()),
    ]),
    "funnel_analysis": T.StructType([
        T.StructField("funnel_step", T.StringType()), T.StructField("visits", T.LongType()),
        T.StructField("unique_users", T.LongType()), T.StructField("step_order", T.IntegerType()),
        T.StructField(S.UPDATED_AT, T.TimestampType()),
    ]),
}

# One row per delivered file that ingest has dealt with; see ``ledger``.
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("delivered_at", T.TimestampType()),
    T.StructField("entity", T.StringType()), T.StructField("digest", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("run", T.StringType()),
])


@dataclass(frozen=True)
class Warehouse:
    """Paths of one deployment's layers."""

    root: str

    def raw(self, entity: str, writer: str = "batch") -> str:
        return f"{self.root}/raw/{entity}/{writer}"

    def mart_run(self, mart: str, run: str) -> str:
        return f"{self.root}/marts/{mart}/run={run}"

    def quarantine(self, run: str) -> str:
        return f"{self.root}/quarantine/run={run}"

    def ledger(self) -> str:
        return f"{self.root}/ledger"

    def topics(self) -> str:
        return f"{self.root}/topics"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def stamp_time(df: DataFrame, name: str, clock: dt.datetime | None = None) -> DataFrame:
    """Set ``name`` to ``clock`` (whole seconds), or to the current time when absent."""
    value = (F.lit(clock.replace(microsecond=0)).cast("timestamp") if clock is not None
             else F.date_trunc("second", F.current_timestamp()))
    return df.withColumn(name, value)


def with_load_month(df: DataFrame) -> DataFrame:
    return df.withColumn(S.LOAD_MONTH, load_month(F.col(S.LOADED_AT)))


def raw_rows(df: DataFrame, entity: str) -> DataFrame:
    """Rows in the raw table's column order, with their load-month partition key."""
    cols = [f.name for f in S.raw_schema(entity).fields]
    return with_load_month(df.select(*cols))


def cluster_by_key(df: DataFrame, entity: str) -> DataFrame:
    """Sort rows within each task by partition, key and load time before a write.

    The writer needs rows grouped by ``load_month`` anyway; sorting on the longer key
    satisfies that and leaves every file sorted by key and load time, which gives
    Parquet min/max statistics that skip row groups on key filters.
    """
    return df.sortWithinPartitions(S.LOAD_MONTH, S.KEYS[entity], S.LOADED_AT)


def append_raw(df: DataFrame, entity: str, warehouse: Warehouse,
               clock: dt.datetime | None = None) -> None:
    """Append rows to the entity's raw table in monthly load partitions.

    Nothing is deduplicated. Rows without ``_loaded_at`` get ``clock`` (or now).
    """
    if S.LOADED_AT not in df.columns:
        df = stamp_time(df, S.LOADED_AT, clock)
    rows = cluster_by_key(raw_rows(df, entity), entity)
    rows.write.mode("append").partitionBy(S.LOAD_MONTH).parquet(warehouse.raw(entity))


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _has_files(spark: SparkSession, path: str) -> bool:
    """Whether SQL can read a folder: it takes the columns from the files in it."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _stored_schema(entity: str) -> T.StructType:
    return S.raw_schema(entity).add(S.LOAD_MONTH, T.IntegerType())


def read_ledger(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The delivered files that ingest has dealt with, none before the first run."""
    ledger = _read_or_none(spark, warehouse.ledger(), LEDGER_SCHEMA)
    return spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger


def committed_runs(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """The ingest runs whose raw rows count: one name per run."""
    return sorted(r.run for r in read_ledger(spark, warehouse).select("run").distinct().collect())


def scan_raw(spark: SparkSession, entity: str, warehouse: Warehouse,
             base: DataFrame | None = None, runs: list[str] | None = None) -> DataFrame:
    """The whole raw table: batch, stream and ingest output, plus ``base`` rows if given.

    ``load_month`` is a partition column, so a filter on it prunes folders. Of ingest output,
    the rows of ``runs`` are read; by default, of all committed runs.
    """
    schema = _stored_schema(entity)
    parts = [_read_or_none(spark, warehouse.raw(entity, w), schema) for w in ("batch", "stream")]
    runs = committed_runs(spark, warehouse) if runs is None else runs
    if runs:
        loads = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
        parts.append(loads.parquet(warehouse.raw(entity, "loads")).where(F.col("run").isin(runs)).drop("run"))
    if base is not None:
        parts.append(raw_rows(base, entity))
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None]
                  or [spark.createDataFrame([], schema)])


def scan_raw_layer(spark: SparkSession, warehouse: Warehouse, base: Raw | None = None) -> Raw:
    """The four raw tables as of one moment: an ingest run is in all of them or in none."""
    runs = committed_runs(spark, warehouse)
    return Raw(*(scan_raw(spark, e, warehouse, base.get(e) if base else None, runs).drop(S.LOAD_MONTH)
                 for e in S.ENTITIES))


def register_raw_views(spark: SparkSession, warehouse: Warehouse) -> None:
    """Point ``raw.<entity>`` at everything stored in this warehouse's raw tables.

    The views read new files by themselves, ingest output once the ledger names its run. Call
    this again once a table's first batch, stream or ingest output is there; ``create_layers``
    does so at every refresh.
    """
    ingested = _has_files(spark, warehouse.ledger())
    for entity in S.ENTITIES:
        schema = _stored_schema(entity)
        columns = ", ".join(f.name for f in schema.fields)
        parts = [f"SELECT {columns} FROM parquet.`{path}`"
                 for path in (warehouse.raw(entity, w) for w in ("batch", "stream")) if _has_files(spark, path)]
        if ingested and _has_files(spark, warehouse.raw(entity, "loads")):
            parts.append(f"SELECT {columns} FROM parquet.`{warehouse.raw(entity, 'loads')}` "
                         f"WHERE run IN (SELECT run FROM parquet.`{warehouse.ledger()}`)")
        parts = parts or ["SELECT " + ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields) + " WHERE false"]
        spark.sql(f"CREATE OR REPLACE VIEW {RAW_DB}.{entity} AS " + " UNION ALL ".join(parts))


def create_databases(spark: SparkSession, warehouse: Warehouse) -> None:
    """Declare the ``raw`` and ``analytics`` namespaces, if they are not there yet."""
    for name in (RAW_DB, ANALYTICS_DB):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{warehouse.root}/catalog/{name}'")


def create_layers(spark: SparkSession, warehouse: Warehouse) -> None:
    """Declare the ``raw`` and ``analytics`` namespaces, raw tables and marts, idempotently.

    ``raw.<entity>`` is a view of the whole raw table. Each mart that has no view
    yet gets an empty first version, so ``analytics.<mart>`` is readable (and empty)
    before the first refresh.
    """
    create_databases(spark, warehouse)
    register_raw_views(spark, warehouse)
    for name, schema in MART_SCHEMAS.items():
        if not spark.catalog.tableExists(f"{ANALYTICS_DB}.{name}"):
            path = warehouse.mart_run(name, "initial")
            spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(path)
            switch_view(spark, name, path)


def publish_mart(df: DataFrame, name: str, warehouse: Warehouse, run: str) -> str:
    """Write one mart version to its own new folder; return the folder."""
    cols = list(S.MART_COLUMNS.get(name, df.columns))
    keys = list(S.MART_SORT_KEYS.get(name, ()))
    out = df.select(*cols)
    if keys:
        out = out.sortWithinPartitions(*keys)
    path = warehouse.mart_run(name, run)
    out.write.mode("errorifexists").parquet(path)
    return path


def switch_view(spark: SparkSession, name: str, path: str) -> None:
    """Point ``analytics.<name>`` at a stored mart version, in one catalog update."""
    spark.sql(f"CREATE OR REPLACE VIEW {ANALYTICS_DB}.{name} AS "
              f"SELECT * FROM parquet.`{path}`")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table_name, row_count)``."""
    frames = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mart_views(spark: SparkSession) -> DataFrame:
    """The views SQL users see in ``analytics``: name, rows and columns of each."""
    views = [t.name for t in spark.catalog.listTables(ANALYTICS_DB)
             if t.tableType == "VIEW" and not t.isTemporary]
    frames = []
    for v in sorted(views):
        df = spark.table(f"{ANALYTICS_DB}.{v}")
        frames.append(df.agg(
            F.lit(v).alias("view_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- Reference SQL (DuckDB) ------------------------------------------------------------

def _raw_counts_sql() -> str:
    parts = []
    for e in S.ENTITIES:
        k = S.KEYS[e]
        parts.append(
            f"SELECT '{e}' AS entity, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(DISTINCT {k}) AS BIGINT) AS distinct_keys, "
            f"CAST(count(*) FILTER (WHERE {k} = '') AS BIGINT) AS empty_keys, "
            f"min({S.LOADED_AT}) AS first_loaded_at, max({S.LOADED_AT}) AS last_loaded_at FROM {e}")
    return "\nUNION ALL\n".join(parts)


def _monthly_sql() -> str:
    parts = [f"SELECT '{e}' AS entity, CAST(strftime(timezone('UTC', {S.LOADED_AT}), '%Y%m') AS INTEGER) "
             f"AS load_month, CAST(count(*) AS BIGINT) AS row_count FROM {e} GROUP BY 1, 2"
             for e in S.ENTITIES]
    return "\nUNION ALL\n".join(parts)


RAW_TABLE_COUNTS_SQL = _raw_counts_sql()
APPEND_RAW_MONTHLY_SQL = _monthly_sql()
