"""Quality rules, the gate and the health mart on small hand-built stores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sourcehealth.operators import marts, rules, store
from sourcehealth.sources.tables import (
    BATCH_RUNS_SCHEMA,
    RAW_OBSERVATIONS_SCHEMA,
    RULE_RESULTS_SCHEMA,
    SCHEMA_SNAPSHOTS_SCHEMA,
)

UTC = dt.timezone.utc


def t(h, m=0, s=0, us=0, day=28):
    return dt.datetime(2026, 9, day, h, m, s, us, tzinfo=UTC)


def run(batch_id, status="succeeded", started=None, lo=None, hi=None, wm=None, counts=(None, None, None, None),
        source="orders", version=1, error=None):
    started = started or t(1)
    return (batch_id, source, version, status, started, started + dt.timedelta(minutes=5), lo, hi, wm,
            *counts, error, started)


def runs_df(spark, rows):
    return spark.createDataFrame(rows, BATCH_RUNS_SCHEMA)


def raw(batch_id, n, h, synced, pk="PK1"):
    record = (pk, "SN", "COMPLETED", "S", "I", "M", "2026-09-01T00:00:00.0000000", "x", Decimal("1.00"), Decimal("1.00"))
    return (batch_id, n, h, synced, synced, record)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_OBSERVATIONS_SCHEMA)


def by_batch(df):
    return {r.batch_id: r for r in df.collect()}


def test_freshness_boundaries(spark):
    rows = [run(f"b{lag}", started=t(12) + dt.timedelta(minutes=lag), hi=t(12)) for lag in (60, 1440, 1441)]
    rows.append(run("bneg", started=t(11), hi=t(12)))
    got = by_batch(rules.source_freshness(runs_df(spark, rows), 1440))
    assert [got[b].status for b in ("b60", "b1440", "b1441", "bneg")] == ["passed", "passed", "failed", "passed"]
    assert got["b1441"].affected_row_count == 1 and got["b60"].affected_row_count == 0
    assert got["b60"].observed_value == Decimal("60")


def test_freshness_keeps_fractions_of_a_minute(spark):
    rows = [run("b", started=t(12, 0, 0, 1), hi=t(12))]
    got = by_batch(rules.source_freshness(runs_df(spark, rows)))
    # One microsecond is 1/60,000,000 of a minute, rounded half up at 9 places.
    assert got["b"].observed_value == Decimal("0.000000017")


def test_count_reconciliation(spark):
    rows = [run("ok", counts=(3, 2, 1, 0)), run("bad", counts=(3, 1, 0, 0)), run("open", status="running")]
    got = by_batch(rules.count_reconciliation(runs_df(spark, rows)))
    assert set(got) == {"ok", "bad"}
    assert got["ok"].status == "passed"
    assert got["bad"].status == "failed" and got["bad"].observed_value == Decimal(2) and got["bad"].affected_row_count == 2


def test_exact_duplicates_counts_repeats_within_a_batch(spark):
    runs = runs_df(spark, [run("b1", started=t(1)), run("b2", started=t(2)), run("empty", started=t(3))])
    obs = raw_df(spark, [raw("b1", 1, "h1", t(0)), raw("b1", 2, "h1", t(0)), raw("b2", 1, "h1", t(0)),
                         raw("ghost", 1, "h9", t(0))])
    got = by_batch(rules.exact_duplicates(obs, runs))
    assert set(got) == {"b1", "b2", "empty"}
    assert (got["b1"].affected_row_count, got["b2"].affected_row_count, got["empty"].affected_row_count) == (1, 0, 0)
    staged = store.staging_rebuild(obs, runs).collect()
    assert len(staged) == 1
    assert staged[0].first_seen_batch_id == "b1" and staged[0].last_seen_batch_id == "b2"


def test_identifier_collisions_follow_history(spark):
    runs = runs_df(spark, [run("b1", started=t(1)), run("b2", started=t(2)), run("b3", started=t(3)),
                           run("f4", status="failed", started=t(4))])
    obs = raw_df(spark, [raw("b1", 1, "h1", t(0), "K"), raw("b2", 1, "h2", t(0), "K"), raw("b3", 1, "h3", t(0), "Z"),
                         raw("f4", 1, "h4", t(0), "Z")])
    got = by_batch(rules.identifier_collisions(obs, runs))
    assert [got[b].affected_row_count for b in ("b1", "b2", "b3", "f4")] == [0, 1, 0, 1]


def test_window_violations_bounds_are_inclusive(spark):
    runs = runs_df(spark, [run("b", lo=t(9, 50), hi=t(10)), run("nolimit")])
    obs = raw_df(spark, [raw("b", 1, "h1", t(9, 50)), raw("b", 2, "h2", t(10)), raw("b", 3, "h3", t(10, 0, 0, 1)),
                         raw("nolimit", 1, "h4", t(3))])
    got = by_batch(rules.window_violations(obs, runs))
    assert got["b"].affected_row_count == 1 and got["b"].severity == "error"
    assert got["nolimit"].affected_row_count == 0


def _results(spark, rows):
    full = [(b, code, sev, st, None, None, 1, "{}", t(1)) for b, code, sev, st in rows]
    return spark.createDataFrame(full, RULE_RESULTS_SCHEMA)


def test_quality_gate_and_counts_compare_text_exactly(spark):
    res = _results(spark, [("b", "r1", "error", "failed"), ("b", "r2", "warning", "failed"), ("b", "r3", "WARNING", "failed"),
                           ("c", "r1", "info", "failed"), ("c", "r2", "warning", "failed"), ("c", "r2", "warning", "failed")])
    gate = by_batch(rules.quality_gate(res))
    assert gate["b"].blocked and gate["b"].quality_warning_count == 1
    assert not gate["c"].blocked and gate["c"].quality_warning_count == 2
    q = by_batch(marts.quality_by_batch(res))
    assert (q["b"].failed_quality_rule_count, q["b"].warning_quality_failure_count, q["b"].error_quality_failure_count) == (3, 1, 1)


def _snapshot(batch_id, h):
    return (batch_id, "dbo", "orders", h, 1, [(1, "a", "int", None, 10, 0, None, False)], t(1))


def test_daily_health_adds_up_each_day_of_a_source(spark):
    runs = runs_df(spark, [
        run("early", started=t(3, day=11), wm=t(2, day=11), counts=(70, 61, 4, 5)),
        run("late", started=t(21, day=11), wm=t(20, day=11), counts=(9, 9, 0, 0)),
        run("stuck", status="running", started=t(22, day=11)),
        run("next", status="failed", started=t(0, day=12)),
        run("other", started=t(5, day=11), wm=t(5, day=11), counts=(1, 1, 0, 0), source="returns"),
    ])
    res = _results(spark, [("early", "a", "warning", "failed"), ("early", "b", "warning", "failed"), ("late", "a", "error", "passed"),
                           ("next", "c", "error", "failed")])
    snaps = spark.createDataFrame([_snapshot("early", "3" * 64), _snapshot("other", "4" * 64)], SCHEMA_SNAPSHOTS_SCHEMA)
    found = {(r.metric_date.day, r.source_name): r for r in marts.daily_source_health(runs, res, snaps).collect()}
    assert sorted(found) == [(11, "orders"), (11, "returns"), (12, "orders")]
    day = found[11, "orders"]
    assert (day.run_count, day.succeeded_run_count, day.failed_run_count) == (3, 2, 0)
    assert (day.extracted_record_count, day.loaded_record_count, day.rejected_record_count) == (79, 70, 5)
    assert (day.failed_quality_rule_count, day.warning_quality_failure_count, day.error_quality_failure_count) == (2, 2, 0)
    assert day.latest_committed_watermark == dt.datetime(2026, 9, 11, 20) and day.latest_schema_hash == "3" * 64
    assert found[12, "orders"].error_quality_failure_count == 1 and found[12, "orders"].latest_committed_watermark is None


def test_latest_schema_hash_falls_back_to_an_earlier_run(spark):
    runs = runs_df(spark, [run("r1", started=t(1)), run("r2", started=t(2))])
    snaps = spark.createDataFrame([_snapshot("r1", "a" * 64)], SCHEMA_SNAPSHOTS_SCHEMA)
    [row] = marts.latest_schema_hash(snaps, runs).collect()
    assert row.latest_schema_hash == "a" * 64


def test_recent_health_window_and_order(spark):
    runs = runs_df(spark, [run(f"r{d}", started=t(1, day=d)) for d in (20, 25, 26, 28)])
    empty = _results(spark, []).limit(0)
    snaps = spark.createDataFrame([], SCHEMA_SNAPSHOTS_SCHEMA)
    mart = marts.daily_source_health(runs, empty, snaps)
    got = [r.metric_date.day for r in marts.recent_source_health(mart, "orders", dt.date(2026, 9, 28), 3).collect()]
    assert got == [28, 26]
    try:
        marts.recent_source_health(mart, "orders", dt.date(2026, 9, 28), 0)
    except ValueError:
        pass
    else:
        raise AssertionError("days below 1 must be refused")


def test_scorecard_has_five_rules_per_succeeded_batch(spark):
    runs = runs_df(spark, [run("b", lo=t(0), hi=t(1), counts=(1, 1, 0, 0)), run("f", status="failed")])
    obs = raw_df(spark, [raw("b", 1, "h", t(0, 30))])
    got = rules.batch_quality_scorecard(obs, runs).collect()
    assert sorted(r.rule_code for r in got) == sorted([rules.EXACT_DUPLICATES, rules.IDENTIFIER_COLLISIONS,
                                                      rules.SOURCE_FRESHNESS, rules.WINDOW_VIOLATIONS,
                                                      rules.COUNT_RECONCILIATION])
    assert all(r.batch_id == "b" for r in got)


def test_ledger_fold_lets_only_a_running_batch_finish(spark):
    from sourcehealth.operators import ledger

    runs = runs_df(spark, [run("s", wm=t(1), counts=(1, 1, 0, 0)), run("f", status="failed", error="ValueError: x"),
                           run("r", status="running")])
    events = ledger.ledger_events_from_runs(runs)
    folded = by_batch(ledger.run_ledger(events))
    assert folded["s"].status == "succeeded" and folded["s"].committed_watermark is not None
    assert folded["f"].status == "failed" and folded["f"].committed_watermark is None
    assert folded["r"].status == "running"
    # A repeated success changes nothing, and neither does a failure that comes later.
    late = events.where("event = 'succeeded'").selectExpr("* except (event, event_at)", "'failed' event", "event_at + interval 1 hour event_at")
    again = by_batch(ledger.run_ledger(events.union(events.where("event = 'succeeded'")).unionByName(late)))
    assert again["s"].status == "succeeded" and again["s"].conflicting_finish and not folded["s"].conflicting_finish
    classes = {(r.source_name, r.error_class): r.failed_run_count for r in ledger.failure_classes(runs).collect()}
    assert classes == {("orders", "ValueError"): 1}


def test_running_counts_split_a_hot_key_across_partitions(spark):
    # One key carries most events, so its range spans several partitions.
    rows = [("HOT", (t(1), f"b{i:03d}"), i % 3 == 0 and 1 or 0, f"q{i}") for i in range(300)]
    rows += [(f"K{i}", (t(1), f"b{i:03d}"), i % 2, f"q{i}") for i in range(40)]
    timeline = spark.createDataFrame(
        rows, "key string, run_order struct<t:timestamp,b:string>, kind int, batch_id string"
    ).withColumn("gained", F.when(F.col("kind") == 0, 1).otherwise(0))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.key, r.batch_id): r.running for r in rules.running_gains(timeline).collect()}
        parts = rules.running_gains(timeline).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1][1], r[2]))
        seen = 0
        for r in mine:
            seen += r[2] == 0
            expected[(key, r[3])] = seen
    assert parts == len(rows)
    assert got == expected


def test_extraction_window_overlap_first_run_and_reversal(spark):
    from sourcehealth.operators import ledger

    runs = runs_df(spark, [run("a", wm=t(10), source="known"), run("b", status="failed", wm=None, source="new"),
                           run("c", wm=t(23), status="running", source="new")])
    got = {r.source_name: r for r in ledger.extraction_window(runs, t(10, 30), t(0), 10).collect()}
    assert got["known"].window_start == dt.datetime(2026, 9, 28, 9, 50) and not got["known"].first_run
    assert got["new"].window_start == dt.datetime(2026, 9, 28, 0, 0) and got["new"].first_run
    assert got["known"].window_valid and got["new"].window_valid
    late = {r.source_name: r for r in ledger.extraction_window(runs, t(9), t(0), 10).collect()}
    assert not late["known"].window_valid
    with pytest.raises(ValueError):
        ledger.extraction_window(runs, t(9), t(0), -1)


def test_backfill_and_continuity(spark):
    from sourcehealth.operators import ledger

    runs = runs_df(spark, [run("old", version=None, started=t(1), lo=t(0), hi=t(1), wm=t(1)),
                           run("neg", version=-1, started=t(2), lo=t(0, 50), hi=t(2), wm=t(2)),
                           run("gap", version=1, started=t(3), lo=t(2, 30), hi=t(3), wm=t(3))])
    back = by_batch(ledger.contract_version_backfill(runs))
    assert (back["old"].hash_contract_version, back["old"].version_valid) == (1, True)
    assert back["neg"].version_valid is False
    cont = by_batch(ledger.window_continuity(runs))
    assert cont["old"].previous_watermark is None and cont["old"].has_gap is False
    assert cont["neg"].gap_minutes == Decimal("-10") and not cont["neg"].has_gap
    assert cont["gap"].gap_minutes == Decimal("30") and cont["gap"].has_gap


def test_constraint_and_key_audits_find_planted_violations(spark):
    from sourcehealth.operators import audits

    runs = runs_df(spark, [
        run("ok", wm=t(1), counts=(3, 2, 1, 0)),
        run("bad", status="RUNNING", wm=t(1), counts=(3, 2, None, 0), version=0),
        run("neg", status="succeeded", wm=None, counts=(-1, -1, 0, 0)),
    ])
    obs = raw_df(spark, [raw("ok", 1, "a" * 64, t(0)), raw("ok", 1, "A" * 64, t(0)), raw("ghost", 0, "b" * 64, t(0))])
    rejected = spark.createDataFrame(
        [("ok", 2, None, t(1), "r", "x", None), ("ok", 3, "zz", t(1), "r", "x", None)],
        "batch_id string, source_row_number bigint, source_row_hash string, rejected_at timestamp, rule_code string, "
        "reason string, source_record struct<pkId:string>",
    )
    results = _results(spark, [("ok", "r1", "warning", "failed"), ("ok", "r1", "WARNING", "failed")])
    snaps = spark.createDataFrame([_snapshot("ok", "c" * 64), _snapshot("nobody", "short")], SCHEMA_SNAPSHOTS_SCHEMA)
    got = {(r.table_name, r.constraint_name): r.violation_count
           for r in audits.constraint_audit(runs, obs, rejected, results, snaps).collect()}
    assert got[("batch_runs", "status_values")] == 1
    assert got[("batch_runs", "reconciliation")] == 1
    assert got[("batch_runs", "nonnegative_counts")] == 1
    assert got[("batch_runs", "watermark_on_success")] == 1
    assert got[("batch_runs", "success_complete")] == 1
    assert got[("batch_runs", "version_positive")] == 1
    assert got[("raw_observations", "row_number_positive")] == 1
    assert got[("raw_observations", "hash_format")] == 1
    assert got[("rejected_rows", "hash_format")] == 1
    assert got[("rule_results", "severity_values")] == 1
    assert got[("schema_snapshots", "hash_format")] == 1
    keys = {r.table_name: r for r in audits.key_integrity_audit(runs, obs, rejected, results, snaps).collect()}
    assert (keys["raw_observations"].duplicate_key_groups, keys["raw_observations"].rows_in_duplicate_groups) == (1, 2)
    assert keys["raw_observations"].orphan_rows == 1
    assert keys["rule_results"].duplicate_key_groups == 1
    assert keys["schema_snapshots"].orphan_rows == 1
    assert keys["batch_runs"].orphan_rows == 0


def test_key_history_tells_collisions_from_repeated_syncs(spark):
    runs = runs_df(spark, [run("b1", started=t(1)), run("b2", started=t(2)), run("b3", started=t(3)), run("f", status="failed", started=t(1))])
    def line(batch_id, h, item, pk="K"):
        record = (pk, "SN", "COMPLETED", "S", item, None, "2026-09-01T00:00:00.0000000", "x", Decimal("1.00"), Decimal("1.00"))
        return (batch_id, 1, h, t(0), t(0), record)
    seen = [line("b1", "h1", "I"), line("b2", "h1", "I"), line("b2", "h2", "I"), line("b3", "h3", "J"), line("b3", "h2", "I"),
            line("f", "h9", "Z"), line("b2", "h4", "I", pk=None)]
    found = {r.batch_id: tuple(r)[3:] for r in store.collision_key_history(raw_df(spark, seen), runs).collect()}
    assert found == {"b1": (1, 1, 1, 1, "new"), "b2": (1, 2, 0, 1, "re-sync"), "b3": (1, 3, 1, 2, "collision")}
