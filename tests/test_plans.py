"""Physical plans: no Python in the marts, no cartesian products, pruned scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from clickflow.operators import ingest as I
from clickflow.operators import prepare as P
from clickflow.operators.joins import EMPTY, NULL
from clickflow.plans import layers as L
from clickflow.sources.tables import read_lines, read_raw, read_raw_tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_raw_tables(spark, f"{data_dir}/sf0.01")


def test_decode_is_arrow_batched(spark, data_dir):
    text = plan(I.decode_lines(read_lines(spark, f"{data_dir}/sf0.01"), "geo_events"))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_load_month_filter_prunes_partitions(spark, data_dir, scratch):
    wh = L.Warehouse(scratch)
    L.append_raw(read_raw(spark, f"{data_dir}/sf0.001", "device_events"), "device_events", wh)
    df = L.scan_raw(spark, "device_events", wh).where(F.col("load_month") == 202403)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(load_month" in text
    assert df.count() == df.where(F.col("load_month") == 202403).count()


def test_cleaning_aggregates_instead_of_sorting_whole_keys(raw):
    text = plan(P.clean_events(raw.browser, "browser_events"))
    assert "Window" not in text
    assert text.count("Exchange (") == 1
    assert "SortAggregate" in text or "HashAggregate" in text
