"""Physical plans keep the properties the jobs rely on at scale: pruned scans, no nested-loop joins."""

from __future__ import annotations

import contextlib
import io
import re

from sourcehealth import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", text)


def test_profiles_read_only_the_columns_they_use(spark, sf_medium):
    [schema] = read_schemas(plan_text(jobs.profile_completeness(spark, sf_medium)))
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["pkId", "order_sn", "order_status", "create_time", "quantity", "item_sku", "synced_at"]
    )
    [schema] = read_schemas(plan_text(jobs.sku_activity_mart(spark, sf_medium)))
    assert len(schema.split(",")) == 5


def test_range_joins_never_use_a_nested_loop(spark, sf_medium):
    for job in (jobs.window_coverage, jobs.window_violations, jobs.identifier_collisions):
        assert "NestedLoop" not in plan_text(job(spark, sf_medium))


def test_store_scans_push_filters_down(spark, sf_medium):
    text = plan_text(jobs.committed_observations(spark, sf_medium))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,succeeded)" in text
