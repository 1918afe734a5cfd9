"""Marts updated from new rows equal marts rebuilt from all rows. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.operators.joins import EMPTY
from clickflow.plans.changes import rows_for_clicks, rows_for_tags
from clickflow.plans.layers import Warehouse
from clickflow.sources.tables import Raw
from tests.helpers import CLOCK
LATER = CLOCK + dt.timedelta(days=1)
VALUES = {
    "event_id": ["", "e1", "e2", "e3", "e4", "e5"], "click_id": ["", "c1", "c2", "c3"],
    "event_timestamp": ["2024-03-01 10:00:00", "2024-03-02T10:00:00Z"], "page_url_path": ["", "/a", "/b"],
    "utm_source": ["", "mail", "ads"], "utm_campaign": ["", "spring"], "device_type": ["", "Mobile"],
    "geo_country": ["", "DE"], "device_is_mobile": [None, True],
}


def random_raw(spark, draw, rows, blank_clicks=True):
    values = VALUES if blank_clicks else VALUES | {"click_id": VALUES["click_id"][1:]}
    return Raw(*(spark.createDataFrame(
        [tuple(CLOCK if f == S.LOADED_AT else draw.choice(values.get(f, [""])) for f in S.raw_schema(e).names)
         for _ in range(draw.randrange(rows + 1))], S.raw_schema(e)) for e in S.ENTITIES))


def test_rows_to_compute_again_are_found_once(spark, capsys):
    frame = lambda e, n: spark.range(n).select(*(
        F.concat(F.lit(f[0]), "id").alias(f) if f in ("event_id", "click_id", "utm_source") else F.lit("").alias(f)
        for f in S.raw_schema(e).names))
    raw = Raw(*(frame(e, 50) for e in S.ENTITIES))
    of_clicks = rows_for_clicks(raw, spark.createDataFrame([("c7",)], "click_id string"))
    of_tags = rows_for_tags(raw, spark.createDataFrame([("u7", "", "")], "utm_source string, utm_campaign string, utm_medium string"))
    for df, sources in ((of_clicks.browser, 0), (of_clicks.location, 1), (of_tags.browser, 0), (of_tags.location, 0)):
        df.explain()
        assert capsys.readouterr().out.count("Range (") == sources
        assert [r.event_id for r in df.collect()] == ["e7"]


def test_rows_of_other_clicks_are_dropped_where_they_are_read(spark, capsys):
    text = lambda e: [F.lit("").alias(f) for f in S.raw_schema(e).names if f not in ("event_id", "click_id")]
    ids = spark.range(3000).select(F.concat(F.lit("e"), "id").alias("event_id"),
                                   F.concat(F.lit("c"), F.col("id") % 1000).alias("click_id"))
    raw = Raw(*(ids.select(key, *text(e)) if e != S.BROWSER else ids.select("*", *text(e))
                for e, key in S.KEYS.items()))
    rows = rows_for_clicks(raw, spark.createDataFrame([("c7",), ("c8",), (None,)], "click_id string"))
    for entity, key in S.KEYS.items():
        df = rows.get(entity)
        of_clicks = {"c7", "c8"} if key == "click_id" else {"e7", "e8", "e1007", "e1008", "e2007", "e2008"}
        found = [r[0] for r in df.select(key).collect()]
        assert of_clicks <= set(found) and len(found) < 20
        df.explain()
        assert f"hashpartitioning({key}" not in capsys.readouterr().out
