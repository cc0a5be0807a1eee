"""Day-over-day alerts on small made-up sources."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from sourcehealth.operators import alerts
from sourcehealth.sources.tables import read_contract
from tests.helpers import filler_row, source_frame


@pytest.fixture(scope="module")
def contract(spark, sf_small):
    return read_contract(spark, sf_small)


def _at(day: int) -> str:
    return f"2026-09-{day:02d}T10:00:00.0000000"


def test_status_drift_new_and_vanished(spark, contract):
    rows = [filler_row(contract, synced_at=_at(1), order_status="COMPLETED"),
            filler_row(contract, synced_at=_at(1), order_status=None),
            filler_row(contract, synced_at=_at(3), order_status="COMPLETED"),
            filler_row(contract, synced_at=_at(3), order_status="cancelled "),
            filler_row(contract, synced_at="2026-09-02 10:00:00.0000000", order_status="IGNORED")]
    got = {(r.sync_date.day, r.order_status, r.change, r.previous_date.day)
           for r in alerts.status_drift_alerts(source_frame(spark, contract, rows)).collect()}
    assert got == {(3, "cancelled ", "new", 1), (3, "<NULL>", "vanished", 1)}


def test_volume_spikes_and_drops_use_seven_full_days(spark, contract):
    counts = {1: 2, 2: 2, 3: 2, 4: 2, 6: 2, 7: 2, 8: 2, 9: 20, 10: 0, 11: 1}
    rows = [filler_row(contract, synced_at=_at(d)) for d, n in counts.items() for _ in range(n)]
    got = {r.sync_date.day: (r.row_count, round(r.trailing_mean, 6), r.direction)
           for r in alerts.volume_anomaly_alerts(source_frame(spark, contract, rows), 3.0).collect()}
    # Day 5 has no rows and counts as 0; day 8 is the first with seven earlier days.
    assert got[9] == (20, round(12 / 7, 6), "spike")
    assert 8 not in got
    assert got[10][2] == "drop" and got[10][0] == 0
    assert got[11] == (1, 4.0, "drop")


def test_null_rate_drift_compares_with_the_previous_day_with_rows(spark, contract):
    rows = [filler_row(contract, synced_at=_at(1), note=None), filler_row(contract, synced_at=_at(1)),
            filler_row(contract, synced_at=_at(4)), filler_row(contract, synced_at=_at(4))]
    got = {(r.sync_date.day, r.column_name): (r.null_rate, r.previous_rate)
           for r in alerts.null_rate_drift(source_frame(spark, contract, rows), contract, 0.05).collect()}
    assert got == {(4, "note"): (0.0, 0.5)}


def test_sku_activity_counts_rows_not_orders(spark, contract):
    rows = [filler_row(contract, synced_at=_at(1), item_sku="S1", order_sn="A", order_status="CANCELLED", quantity=2),
            filler_row(contract, synced_at=_at(1), item_sku="S1", order_sn="A", quantity=None),
            filler_row(contract, synced_at=_at(1), item_sku="S1", order_sn="B", quantity=3),
            filler_row(contract, synced_at="bad", item_sku="S1")]
    [row] = alerts.sku_activity_mart(source_frame(spark, contract, rows)).collect()
    assert (row.item_sku, row.sync_date, row.row_count, row.distinct_order_sn_count, row.cancelled_row_count,
            row.quantity_total) == ("S1", dt.date(2026, 9, 1), 3, 2, 1, 5)


def test_a_move_of_exactly_the_threshold_is_not_flagged(spark, contract):
    rows = [filler_row(contract, synced_at=_at(day), note=None if i < nulls else "x") for day, nulls in ((1, 10), (2, 11), (3, 13)) for i in range(20)]
    found = alerts.null_rate_drift(source_frame(spark, contract, rows), contract, 0.05).collect()
    assert [(r.sync_date.day, r.column_name, r.null_rate, r.previous_rate) for r in found] == [(3, "note", 0.65, 0.55)]


def test_a_measure_that_leaves_its_range_by_more_than_the_margin(spark, contract):
    prices = {**{day: ("10.00", "20.00") for day in range(1, 8)}, 8: ("0.00", "30.00"), 9: ("-30.01", "60.00")}
    rows = [filler_row(contract, synced_at=_at(day), original_price=Decimal(price)) for day, pair in prices.items() for price in pair * 2]
    found = alerts.numeric_range_drift(source_frame(spark, contract, rows)).collect()
    # Day 8 reaches both margins exactly; day 9 passes the lower one (0 - 30) by a cent and meets the upper one (30 + 30).
    assert [(r.sync_date.day, r.column_name, r.above_range, r.below_range) for r in found] == [(9, "original_price", False, True)]


def test_a_shift_between_equal_extremes_is_found(spark, contract):
    def day(date, prices):
        return [filler_row(contract, synced_at=f"{date}T09:00:00.0000000", original_price=price, quantity=None) for price in prices]

    even = [Decimal(n) for n in range(1, 101)]
    rows = day("2026-03-05", even) + day("2026-04-01", even) + day("2026-04-30", [Decimal(1), *[Decimal(100)] * 99]) + day("2026-06-01", even)
    found = {(r.column_name, str(r.sync_date)): r for r in alerts.amount_shape_drift(source_frame(spark, contract, rows)).collect()}
    # March has no month before it, and neither has June; an amount that never changes has a single bound.
    assert {name for name, _ in found} == {"original_price", "buyer_total_amount", "commission_fee", "escrow_amount"}
    assert {date for _, date in found} == {"2026-04-01", "2026-04-30"}
    same, moved = (found["original_price", date] for date in ("2026-04-01", "2026-04-30"))
    assert (same.value_count, same.stability_index, same.shifted) == (100, 0, False)
    shares = [0.01, *[0.0001] * 8, 0.99]
    assert moved.shifted and abs(moved.stability_index - sum((p - 0.1) * math.log(p / 0.1) for p in shares)) < 1e-9
    assert found["commission_fee", "2026-04-30"].stability_index == 0
