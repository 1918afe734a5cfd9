"""Each job against the SQL statement of its result, over the sf0.01 tables."""

import os

import pytest
from clickflow.operators import daily as D
from clickflow.plans import jobs
from tests.helpers import df_bag, duck_dir


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_daily_activity_job_stores_by_date(spark, tables):
    got = jobs.daily_activity(spark, tables)
    assert df_bag(got) == duck_dir(D.DAILY_ACTIVITY_SQL, tables, got.columns)
