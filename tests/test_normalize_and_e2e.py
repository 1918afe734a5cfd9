"""Normalised event times, full-table line validation, and ingest followed by the funnel."""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from clickflow import schemas as S
from clickflow.operators import prepare as P
from clickflow.plans import jobs

TIMES = [
    "2024-03-01 10:00:00", "2024-03-01T10:00:00", "2024-03-01T10:00:00Z",
    "2024-03-01 10:00:00.5", "2024-03-01T10:00:00.123456Z", "2024-03-01 10:00:00.1234567",
    "2024-03-01 10:00", " 2024-03-01 10:00:00", "2024-03-01 10:00:00 ", "", "soon",
    "2024-02-30 10:00:00", "2024-13-01 10:00:00", "2024-03-01X10:00:00", "2024-3-01 10:00:00",
    "2024-03-01", "2024-03-01 25:00:00", "2023-12-31T23:59:59.999999Z",
]
EXACT = re.compile(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?")


def expected_time(text):
    m = EXACT.fullmatch(text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:].ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}")
    except ValueError:
        return None


def expected_date(text):
    head = text[:10]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def test_normalize_browser_times(spark):
    # Made-up browser rows covering exact, near-miss and invalid timestamps.
    rows = [(f"e{i}", t, "pageview", "c", "", "", "", dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
            for i, t in enumerate(TIMES)]
    df = spark.createDataFrame(rows, S.raw_schema("browser_events"))
    got = {r.event_id: (r.event_time, r.event_date) for r in P.normalize_browser(df).collect()}
    for i, t in enumerate(TIMES):
        assert got[f"e{i}"] == (expected_time(t), expected_date(t)), t
        if got[f"e{i}"][0] is not None:
            assert got[f"e{i}"][0].date() == got[f"e{i}"][1]


def python_status(line):
    try:
        value = json.loads(line.strip())
    except ValueError:
        return "malformed"
    return "accepted" if isinstance(value, dict) else "not_object"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_validation_of_every_delivered_line(spark, data_dir, name):
    import os
    tables = os.path.join(data_dir, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    lines = pd.read_parquet(f"{tables}/event_lines.parquet")
    expected = {(r.file_path, r.line_number): python_status(r.line) for r in lines.itertuples()}
    got = {(r.file_path, r.line_number): r.status
           for r in jobs.validate_json_lines(spark, tables).collect()}
    assert got == expected
