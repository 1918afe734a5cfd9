"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

from clickflow import schemas as S
from clickflow.operators import ingest as I
from clickflow.sources.tables import Raw

CLOCK = dt.datetime(2024, 3, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


def lines_frame(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """An event_lines table from file path -> lines."""
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, S.LINES_SCHEMA)


def raw_from_json(spark: SparkSession, entities: dict[str, list[dict]],
                  clock: dt.datetime = CLOCK) -> Raw:
    """Raw tables from JSON objects per entity, decoded the way ingest decodes them."""
    files = {f"in/{e}.jsonl": [json.dumps(o) for o in entities.get(e, [])] for e in S.ENTITIES}
    lines = lines_frame(spark, files)
    frames = []
    for e in S.ENTITIES:
        decoded = I.decode_lines(lines, e)
        stamped = decoded.selectExpr("*", f"timestamp'{clock.strftime('%Y-%m-%d %H:%M:%S')}+00:00' AS _loaded_at")
        frames.append(spark.createDataFrame(stamped.collect(), S.raw_schema(e))
                      if stamped.take(1) else spark.createDataFrame([], S.raw_schema(e)))
    return Raw(*frames)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def bag(rows, cols=None) -> list[tuple]:
    """A sorted multiset of rows (dicts, Rows or tuples), values normalised."""
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            r = r.asDict()
        if isinstance(r, dict):
            r = [r[c] for c in cols] if cols else list(r.values())
        out.append(tuple(_norm(v) for v in r))
    return sorted(out, key=repr)


def df_bag(df: DataFrame, drop=()) -> list[tuple]:
    cols = [c for c in df.columns if c not in drop]
    return bag(df.select(*cols).collect(), cols)


def duck(sql: str, tables: dict[str, DataFrame], cols) -> list[tuple]:
    """Run DuckDB SQL over Spark DataFrames registered under the given names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in tables.items():
        con.register(name, df.toPandas())
    res = con.execute(sql).fetchdf()
    return bag(res.to_dict("records"), list(cols))


def duck_dir(sql: str, tables_dir: str, cols) -> list[tuple]:
    """Run DuckDB SQL over the Parquet tables of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["browser_events", "location_events", "device_events", "geo_events",
              "event_lines", "countries"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    res = con.execute(sql).fetchdf()
    return bag(res.to_dict("records"), list(cols))
