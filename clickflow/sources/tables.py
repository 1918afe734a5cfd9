"""Readers for stored tables: raw event tables, delivered lines and the country lookup.

Every reader passes an explicit schema, so nothing is inferred and Parquet column
pruning and filter pushdown apply to whatever the caller selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickflow import schemas as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """A raw event table stored as ``<tables_dir>/<entity>.parquet``."""
    return spark.read.schema(S.raw_schema(entity)).parquet(table_path(tables_dir, entity))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered JSON lines not yet ingested: ``event_lines(file_path, line_number, line)``."""
    return spark.read.schema(S.LINES_SCHEMA).parquet(table_path(tables_dir, "event_lines"))


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each delivered file had arrived: ``deliveries(file_path, delivered_at)``."""
    return spark.read.schema("file_path string, delivered_at timestamp").parquet(
        table_path(tables_dir, "deliveries"))


def read_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(S.COUNTRIES_SCHEMA).parquet(table_path(tables_dir, "countries"))


@dataclass(frozen=True)
class Raw:
    """The four raw event tables of one raw layer, as DataFrames."""

    browser: DataFrame
    location: DataFrame
    device: DataFrame
    geo: DataFrame

    def get(self, entity: str) -> DataFrame:
        return {
            S.BROWSER: self.browser,
            S.LOCATION: self.location,
            S.DEVICE: self.device,
            S.GEO: self.geo,
        }[entity]

    def map(self, fn) -> "Raw":
        """Apply ``fn(df, entity)`` to each table."""
        return Raw(*(fn(self.get(e), e) for e in S.ENTITIES))

    def union(self, other: "Raw") -> "Raw":
        return Raw(*(self.get(e).unionByName(other.get(e)) for e in S.ENTITIES))


def read_raw_tables(spark: SparkSession, tables_dir: str) -> Raw:
    return Raw(*(read_raw(spark, tables_dir, e) for e in S.ENTITIES))
