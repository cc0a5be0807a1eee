"""Profiles on small made-up sources: skipped pairs, rounding, empty input."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

import pytest

from sourcehealth.operators import profile
from sourcehealth.plans.report import source_profile_report
from sourcehealth.sources.tables import read_contract, read_source
from tests.helpers import filler_row, source_frame


@pytest.fixture(scope="module")
def contract(spark, sf_small):
    return read_contract(spark, sf_small)


def test_lifecycle_skips_pairs_with_a_null_or_invalid_side(spark, contract):
    early, late = "2026-09-01T00:00:00.0000000", "2026-09-02T00:00:00.0000000"
    rows = [filler_row(contract, create_time=late, pay_time=early),
            filler_row(contract, create_time=late, pay_time="2026-09-01 00:00:00.0000000"),
            filler_row(contract, create_time=late, pay_time=None),
            filler_row(contract, create_time=early, pay_time=early)]
    [row] = profile.profile_lifecycle(source_frame(spark, contract, rows)).collect()
    assert row.pay_before_create_count == 1


def test_watermark_density_rounds_half_up(spark, contract):
    # Three texts holding 1, 1 and 2 rows (mean 4/3), then a fourth text (mean 5/4).
    times = ["2026-09-01T00:00:00.0000001", "2026-09-01T00:00:00.0000002", "2026-09-01T00:00:00.0000003",
             "2026-09-01T00:00:00.0000003"]
    [row] = profile.profile_watermark_density(
        source_frame(spark, contract, [filler_row(contract, synced_at=t) for t in times])).collect()
    assert (row.distinct_synced_at_count, row.min_rows_per_synced_at, row.max_rows_per_synced_at) == (3, 1, 2)
    assert row.avg_rows_per_synced_at == Decimal("1.3333")
    rows = [filler_row(contract, synced_at=t) for t in times + ["2026-09-01T00:00:00.0000004"]]
    [row] = profile.profile_watermark_density(source_frame(spark, contract, rows)).collect()
    assert row.avg_rows_per_synced_at == Decimal("1.2500")
    # Eight texts with one row each: the mean is exactly 1.
    eight = [filler_row(contract, synced_at=f"2026-09-01T00:00:00.000000{i}") for i in range(8)]
    [row] = profile.profile_watermark_density(source_frame(spark, contract, eight)).collect()
    assert row.avg_rows_per_synced_at == Decimal("1.0000")


def test_empty_source_counts_are_zero(spark, contract):
    empty = spark.createDataFrame([], contract.spark_schema())
    [vol] = profile.profile_volume(empty).collect()
    assert vol.total_rows == 0 and vol.synced_before_create_count == 0 and vol.min_synced_at is None
    groups = {r.identifier_name: r for r in profile.profile_identifier_groups(empty).collect()}
    assert groups["pkId"].largest_group_size == 0 and groups["order_sn"].duplicated_value_count == 0
    [rng] = profile.profile_numeric_ranges(empty).collect()
    assert rng.negative_escrow_amount_count == 0 and rng.min_quantity is None


def test_the_report_holds_every_profile(spark, sf_small):
    source = read_source(spark, sf_small, read_contract(spark, sf_small))
    found = {(r.section, r.row_label, r.metric): r.value for r in source_profile_report(source).collect()}
    single = {"volume": profile.profile_volume, "completeness": profile.profile_completeness, "numeric_ranges": profile.profile_numeric_ranges,
              "lifecycle": profile.profile_lifecycle, "watermark_density": profile.profile_watermark_density}
    for section, job in single.items():
        frame = job(source)
        for metric, value in frame.select(*[frame[c].cast("string") for c in frame.columns]).first().asDict().items():
            assert found.pop((section, None, metric)) == value
    assert {section for section, _, _ in found} == {"status_distribution", "identifier_groups"}


def test_a_stored_null_label_stays_apart_from_null(spark, contract):
    statuses = ["<NULL>", "<NULL>", None, None, None, "OK", " OK"]
    found = profile.profile_status_distribution(source_frame(spark, contract, [filler_row(contract, order_status=s) for s in statuses])).collect()
    assert [tuple(row) for row in found] == [("<NULL>", 3), ("<NULL>", 2), (" OK", 1), ("OK", 1)]


def test_each_level_of_the_drilldown_equals_its_own_grouping(spark, contract):
    day = "2026-09-0{}T00:00:00.0000000"
    cells = [(1, "VN", "OK", "s1"), (1, "VN", "OK", "s1"), (1, "VN", None, "s2"), (2, "vn", "OK", "s1"), (2, None, "OK", "s3"), (None, "VN", "OK", "s1")]
    rows = [filler_row(contract, synced_at=d and day.format(d), country=c, order_status=s, shop_id=shop) for d, c, s, shop in cells]
    found = profile.status_drilldown(source_frame(spark, contract, rows)).collect()
    expected = {}
    for d, c, s, shop in cells:
        for by in product((True, False), repeat=3):
            key = (*(value if shown else None for value, shown in zip((d and f"2026-09-0{d}", c, s), by, strict=True)), *by)
            expected.setdefault(key, []).append(shop)
    assert {(r.sync_date and str(r.sync_date), *r[1:6]): (r.row_count, r.distinct_shop_count) for r in found} == {
        key: (len(shops), len(set(shops))) for key, shops in expected.items()}
    assert len(found) == len(expected)
