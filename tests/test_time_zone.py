"""Jobs that bucket load times by UTC day or month give the same result in a non-UTC session."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from fleetmart import jobs
from fleetmart.plans import analytics_sql
from fleetmart.streaming import streams_sql


@pytest.fixture
def sao_paulo(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("name, sql", [
    ("late_logistics_rows", analytics_sql.LATE_LOGISTICS_ROWS_SQL),
    ("monthly_churn", analytics_sql.MONTHLY_CHURN_SQL),
    ("stream_daily_loads", streams_sql.STREAM_DAILY_LOADS_SQL),
])
def test_utc_buckets(sao_paulo, sf_tiny, name, sql):
    assert_same_rows(getattr(jobs, name)(sao_paulo, sf_tiny), sql, sf_tiny)
