"""Results do not depend on how many shuffle partitions a session uses."""

from __future__ import annotations

import pytest

from sourcehealth import jobs
from tests.conftest import rows_as_multiset

JOBS = ["identifier_collisions", "batch_novelty", "staging_rebuild", "daily_source_health", "sku_activity_mart",
        "status_drift_alerts", "schema_drift", "window_continuity", "source_row_numbers"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_for_any_partition_count(spark, sf_medium, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_as_multiset(getattr(jobs, name)(spark, sf_medium).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


TZ_JOBS = ["daily_source_health", "freshness_mart", "rejection_summary", "daily_profile_history", "sku_activity_mart",
           "volume_anomaly_alerts", "event_time_parse", "window_coverage", "latest_schema_hash"]


@pytest.mark.parametrize("name", TZ_JOBS)
def test_same_rows_in_any_session_time_zone(spark, sf_medium, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Ho_Chi_Minh", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(rows_as_multiset(getattr(jobs, name)(spark, sf_medium).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
