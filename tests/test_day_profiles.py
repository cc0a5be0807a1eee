"""Profiles merged from stored days keep the stated bounds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from sourcehealth.plans.day_profiles import range_profile, rolling_profile, store_day_profiles

SOURCE = "synced_at string, pkId string, order_sn string, user_id string, buyer_total_amount decimal(18,2)"


def made_up_rows():
    rng = random.Random(4)
    rows = [(f"2026-03-{day:02}T10:00:00.0000000", f"k{rng.randrange(9000)}", f"o{day % 3}", None, Decimal(rng.randrange(100000)) / 100)
            for day in (1, 2, 3, 9, 30) for _ in range(2500)]
    return rows + [("2026-05-01T00:00:00.0000000", None, "o", "", None), ("2026-05-01T00:00:00Z", "bad", "o", "u", None), (None, "none", "o", "u", None)]


def test_windows_keep_their_bounds(spark, tmp_path):
    rows = made_up_rows()
    store_day_profiles(spark.createDataFrame(rows, SOURCE).repartition(3), str(tmp_path / "p"))
    stored = spark.read.parquet(str(tmp_path / "p"))
    found = {(r.sync_date, r.window_days): r for r in rolling_profile(stored).collect()}
    days = [dt.date(2026, 3, day) for day in (1, 2, 3, 9, 30)] + [dt.date(2026, 5, 1)]
    assert sorted(found) == [(day, size) for day in days for size in (7, 28)]
    for (last, size), got in found.items():
        inside = [row for row in rows if row[0] and len(row[0]) == 27 and 0 <= (last - dt.date.fromisoformat(row[0][:10])).days < size]
        assert got.row_count == len(inside)
        for at, name in ((1, "pk_id"), (2, "order_sn"), (3, "user_id")):
            exact = len({row[at] for row in inside if row[at] is not None})
            assert abs(got[f"approx_distinct_{name}"] - exact) <= 0.05 * exact
        amounts = [float(row[4]) for row in inside if row[4] is not None]
        if not amounts:
            assert got.approx_median_amount is None
        else:
            assert min(sum(a <= got.approx_median_amount for a in amounts), sum(a >= got.approx_median_amount for a in amounts)) >= 0.48 * len(amounts)
    assert range_profile(stored, []).first().row_count == 12501


def test_a_day_profiled_again_replaces_the_old_profile(spark, tmp_path):
    rows = made_up_rows()
    path = str(tmp_path / "p")
    store_day_profiles(spark.createDataFrame(rows, SOURCE), path)
    store_day_profiles(spark.createDataFrame([row for row in rows if row[0] and "03-02" in row[0]] + [("2026-03-02T23:00:00.0000000", "late", "o", "u", None)], SOURCE), path)
    counts = {str(r.sync_date): r.row_count for r in spark.read.parquet(path).collect()}
    assert counts["2026-03-02"] == 2501 and counts["2026-03-01"] == 2500 and len(counts) == 6
