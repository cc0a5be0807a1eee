"""Windowed extraction and the incremental batch: numbering, routing, gating, replays and recovery."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sourcehealth.contract import SchemaDriftError
from sourcehealth.operators import extraction
from sourcehealth.plans.ingest import BatchInterrupted, current_staging, run_batch
from sourcehealth.plans.replay import resume_batch, store_state
from sourcehealth.plans.store import MonitoringStore
from sourcehealth.sources.tables import read_contract, read_source
from tests.helpers import filler_row, source_frame

UTC = dt.timezone.utc
LO = dt.datetime(2026, 3, 14, 20, 20, tzinfo=UTC)
HI = dt.datetime(2026, 3, 14, 20, 30, tzinfo=UTC)


@pytest.fixture(scope="module")
def contract(spark, sf_small):
    return read_contract(spark, sf_small)


def _store(tmp_path, name="store"):
    from pyspark.sql import SparkSession

    return MonitoringStore(SparkSession.getActiveSession(), str(tmp_path / name))


def test_row_numbers_are_dense_and_independent_of_partitioning(spark, sf_medium, contract):
    src = read_source(spark, sf_medium, contract)
    lo, hi = extraction.full_range(src, contract.watermark)
    results = []
    for parts in (1, 3, 8):
        validated = extraction.validated_window(src.repartition(parts), contract, lo, hi)
        numbered = extraction.dense_row_numbers(
            validated.drop("source_row_number"),
            [F.col(c).asc_nulls_first() for c in extraction.ROW_ORDER_COLUMNS] + [F.col("canonical_json").asc_nulls_first()],
            "n", partitions=parts + 2,
        )
        rows = numbered.select("n", "canonical_json", "synced_at").orderBy("n").collect()
        assert [r.n for r in rows] == list(range(1, len(rows) + 1))
        results.append([(r.canonical_json, r.synced_at) for r in rows])
    assert results[0] == results[1] == results[2]


def test_ties_cut_apart_are_numbered_by_their_content(spark, contract):
    # Made-up rows that tie on every order column; they differ in their notes, and many partitions cut the ties apart.
    source = source_frame(spark, contract, [filler_row(contract, note=f"note {i % 7}") for i in range(60)]).repartition(6)
    previous = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rows = extraction.validated_window(source, contract, LO, HI).orderBy("source_row_number").select("source_row_number", "canonical_json", "note").collect()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    assert [r.source_row_number for r in rows] == list(range(1, 61))
    assert [r.canonical_json for r in rows] == sorted(r.canonical_json for r in rows)
    assert len({r.note for r in rows}) == 7


def test_a_window_is_fingerprinted_once(spark, contract, monkeypatch):
    # Sampling the ranges must not fingerprint the rows as well.
    source = source_frame(spark, contract, [filler_row(contract, pkId=f"PK-{i}") for i in range(20)])
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    plain = extraction.with_fingerprint
    monkeypatch.setattr(extraction, "with_fingerprint", lambda df, *rest, **options: plain(df.withColumn("note", counted("note")), *rest, **options))
    assert extraction.validated_window(source, contract, LO, HI).select("source_row_hash").distinct().count() == 20
    assert read.value == 20


def test_split_law_and_rejections(spark, sf_medium, contract):
    src = read_source(spark, sf_medium, contract)
    lo, hi = extraction.full_range(src, contract.watermark)
    [counts] = extraction.validate_and_split(src, contract, lo, hi).collect()
    assert counts.extracted_count == counts.loaded_count + counts.rejected_count
    validated = extraction.validated_window(src, contract, lo, hi)
    q = extraction.quarantine_rows(validated, "b").collect()
    assert len(q) == counts.rejected_count
    assert all(r.source_row_hash is None and r.rule_code == extraction.REJECTION_RULE_CODE for r in q)
    raw = extraction.raw_observation_rows(validated, "b").collect()
    assert len(raw) == counts.loaded_count
    numbers = sorted([r.source_row_number for r in q] + [r.source_row_number for r in raw])
    assert numbers == list(range(1, counts.extracted_count + 1))


def test_two_valid_rows_load_in_order(spark, contract, tmp_path):
    rows = [filler_row(contract, pkId="PK-2", synced_at="2026-03-14T20:25:00.5081726"),
            filler_row(contract, pkId="PK-1", synced_at="2026-03-14T20:25:00.5081726")]
    store = _store(tmp_path)
    out = run_batch(spark, source_frame(spark, contract, rows), contract, store, "orders", HI, LO,
                    window=(LO, HI), batch_id="b1")
    assert out.status == "succeeded" and out.committed_watermark == HI
    raw = store.committed("raw").orderBy("source_row_number").collect()
    assert [(r.source_row_number, r.source_record.pkId) for r in raw] == [(1, "PK-1"), (2, "PK-2")]


def test_bad_row_is_quarantined_and_the_batch_succeeds(spark, contract, tmp_path):
    # A made-up row with a deliberately corrupted sync time.
    rows = [filler_row(contract, pkId="PK-1"), filler_row(contract, pkId="PK-2", synced_at="not-a-time")]
    store = _store(tmp_path)
    out = run_batch(spark, source_frame(spark, contract, rows), contract, store, "orders", HI, LO,
                    window=(LO, HI), batch_id="b1")
    assert (out.status, out.extracted_count, out.loaded_count, out.duplicate_count, out.rejected_count) == (
        "succeeded", 2, 1, 0, 1)
    [rej] = store.committed("rejected").collect()
    assert rej.source_row_hash is None and rej.source_row_number == 2
    assert "not-a-time" not in rej.reason


def test_schema_drift_stops_before_any_write(spark, contract, tmp_path):
    df = source_frame(spark, contract, [filler_row(contract)])
    swapped = df.select(df.columns[1], df.columns[0], *df.columns[2:])
    store = _store(tmp_path)
    with pytest.raises(SchemaDriftError):
        run_batch(spark, swapped, contract, store, "orders", HI, LO, window=(LO, HI))
    assert store.events().count() == 0
    with pytest.raises(SchemaDriftError):
        run_batch(spark, df.withColumn("original_price", F.col("original_price").cast("double")), contract, store,
                  "orders", HI, LO, window=(LO, HI))


def test_window_violation_fails_the_batch_and_hides_its_rows(spark, contract, tmp_path):
    # A row just before the window is loaded when the window is forced wider than the gate's bounds.
    rows = [filler_row(contract, pkId="PK-1", synced_at="2026-03-14T20:19:58.4000000"), filler_row(contract)]
    store = _store(tmp_path)
    from sourcehealth.plans import ingest

    original = ingest.extraction.validated_window

    def wider(source, c, lo, hi):
        return original(source, c, lo - dt.timedelta(minutes=1), hi)

    ingest.extraction.validated_window = wider
    try:
        out = run_batch(spark, source_frame(spark, contract, rows), contract, store, "orders", HI, LO,
                        window=(LO, HI), batch_id="b1")
    finally:
        ingest.extraction.validated_window = original
    assert out.status == "failed" and out.committed_watermark is None
    assert store.committed("raw").count() == 0 and current_staging(store).count() == 0
    [res] = store.table("results").collect()
    assert res.rule_code == "batch_synced_at_window_violation_count" and res.affected_row_count == 1
    assert store_state(store, "orders")["watermark"] is None


def test_empty_window_succeeds_with_zero_counts(spark, contract, tmp_path):
    store = _store(tmp_path)
    rows = [filler_row(contract, synced_at="2026-03-15T00:00:00.0000000")]
    out = run_batch(spark, source_frame(spark, contract, rows), contract, store, "orders", HI, LO, window=(LO, HI))
    assert (out.status, out.extracted_count, out.loaded_count, out.rejected_count) == ("succeeded", 0, 0, 0)


def test_replay_and_resume_keep_the_store_clean(spark, contract, tmp_path):
    rows = [filler_row(contract, pkId=f"PK-{i}", synced_at=f"2026-03-14T20:2{i}:00.0000000") for i in range(5)]
    rows.append(rows[0])
    src = source_frame(spark, contract, rows)
    store = _store(tmp_path)
    first = run_batch(spark, src, contract, store, "orders", HI, LO, window=(LO, HI))
    before = store_state(store, "orders")
    run_batch(spark, src, contract, store, "orders", HI + dt.timedelta(hours=1), LO, window=(LO, HI))
    after = store_state(store, "orders")
    assert after["raw_rows"] == 2 * before["raw_rows"]
    assert after["staged_digest"] == before["staged_digest"] and after["watermark"] == first.window_end
    # A batch interrupted after its raw write is invisible until resumed.
    store2 = _store(tmp_path, "resumed")
    with pytest.raises(BatchInterrupted):
        run_batch(spark, src, contract, store2, "orders", HI, LO, window=(LO, HI), batch_id="x", stop_after="raw")
    assert store_state(store2, "orders")["raw_rows"] == 0
    resume_batch(spark, src, contract, store2, "x", HI)
    assert store_state(store2, "orders") == before


def test_a_finished_batch_cannot_finish_again(spark, contract, tmp_path):
    store = _store(tmp_path)
    src = source_frame(spark, contract, [filler_row(contract)])
    run_batch(spark, src, contract, store, "orders", HI, LO, window=(LO, HI), batch_id="done")
    with pytest.raises(ValueError):
        run_batch(spark, src, contract, store, "orders", HI, LO, window=(LO, HI), batch_id="done")
    assert store.runs().count() == 1


def test_collision_warning_sees_earlier_batches(spark, contract, tmp_path):
    store = _store(tmp_path)
    first = source_frame(spark, contract, [filler_row(contract, pkId="PK-1", synced_at="2026-03-14T20:21:00.0000000")])
    second = source_frame(spark, contract, [filler_row(contract, pkId="PK-1", synced_at="2026-03-14T20:22:00.0000000")])
    a = run_batch(spark, first, contract, store, "orders", HI, LO, window=(LO, HI))
    b = run_batch(spark, second, contract, store, "orders", HI + dt.timedelta(minutes=1), LO, window=(LO, HI))
    assert (a.quality_warning_count, b.quality_warning_count) == (0, 1)
    results = {(r.batch_id, r.rule_code): r.affected_row_count for r in store.committed("results").collect()}
    assert results[(b.batch_id, "masked_pkid_collision_count")] == 1
    assert results[(a.batch_id, "masked_pkid_collision_count")] == 0


def test_compacted_staging_equals_the_full_fold(spark, contract, tmp_path):
    from sourcehealth.plans.ingest import compact_staging
    from tests.conftest import rows_as_multiset

    compacted, plain = _store(tmp_path, "compacted"), _store(tmp_path, "plain")
    batches = [
        [filler_row(contract, pkId="PK-1", synced_at="2026-03-14T20:21:00.0000000"), filler_row(contract, pkId="PK-2")],
        [filler_row(contract, pkId="PK-1", synced_at="2026-03-14T20:21:00.0000000"),
         filler_row(contract, pkId="PK-3", synced_at="2026-03-14T20:23:00.0000000")],
        [filler_row(contract, pkId="PK-2"), filler_row(contract, pkId="PK-4", synced_at="2026-03-14T20:24:00.0000000")],
    ]
    for i, rows in enumerate(batches):
        src = source_frame(spark, contract, rows)
        started = HI + dt.timedelta(minutes=i)
        stamp = dt.datetime(2026, 3, 14, 22, i, tzinfo=UTC)
        for store in (compacted, plain):
            run_batch(spark, src, contract, store, "orders", started, LO, window=(LO, HI), batch_id=f"b{i}",
                      clock=lambda stamp=stamp: stamp)
        if i == 1:
            compact_staging(compacted)
    assert rows_as_multiset(current_staging(compacted).collect()) == rows_as_multiset(current_staging(plain).collect())
    counts = {r.pkId: r.observation_count for r in current_staging(compacted).collect()}
    assert counts == {"PK-1": 2, "PK-2": 2, "PK-3": 1, "PK-4": 1}
    compact_staging(compacted)
    assert rows_as_multiset(current_staging(compacted).collect()) == rows_as_multiset(current_staging(plain).collect())


def test_high_watermark_needs_a_valid_event_time(spark, contract):
    from pyspark.errors import PySparkException

    # Made-up rows whose sync times are all malformed or missing.
    rows = [filler_row(contract, synced_at="2026-03-14 20:25:00.5081726"), filler_row(contract, synced_at=None)]
    src = source_frame(spark, contract, rows)
    with pytest.raises(PySparkException):
        extraction.source_high_watermark_checked(src).collect()
    with pytest.raises(ValueError):
        extraction.require_high_watermark(src)
    good = source_frame(spark, contract, [filler_row(contract)])
    [row] = extraction.source_high_watermark_checked(good).collect()
    assert row.valid_row_count == 1


def test_stores_keep_the_whole_record(spark, contract, tmp_path):
    # Made-up rows, one with a deliberately corrupted time.
    rows = [filler_row(contract, pkId="PK-1", item_name="Áo", quantity=None), filler_row(contract, pkId="PK-2", pay_time="noon")]
    store = _store(tmp_path)
    run_batch(spark, source_frame(spark, contract, rows), contract, store, "orders", HI, LO, window=(LO, HI))
    assert [tuple(r.source_record) for r in store.committed("raw").collect()] == [rows[0]]
    assert [tuple(r.source_record) for r in store.committed("rejected").collect()] == [rows[1]]
    assert [tuple(r.standardized_record) for r in current_staging(store).collect()] == [rows[0]]


def test_resume_over_a_changed_source_shows_only_the_last_attempt(spark, contract, tmp_path):
    # The corrupted row of the interrupted attempt is mended before the batch resumes.
    broken = source_frame(spark, contract, [filler_row(contract, pkId="PK-1", pay_time="noon")])
    mended = source_frame(spark, contract, [filler_row(contract, pkId="PK-1")])
    store, clean = _store(tmp_path), _store(tmp_path, "clean")
    with pytest.raises(BatchInterrupted):
        run_batch(spark, broken, contract, store, "orders", HI, LO, window=(LO, HI), batch_id="x", stop_after="raw")
    resume_batch(spark, mended, contract, store, "x", HI)
    run_batch(spark, mended, contract, clean, "orders", HI, LO, window=(LO, HI), batch_id="x")
    assert store_state(store, "orders") == store_state(clean, "orders")
    assert store.committed("rejected").count() == 0


def test_finishing_is_guarded(spark, tmp_path):
    store = _store(tmp_path)
    event = {"batch_id": "g", "event_at": HI, "extracted_count": 5, "loaded_count": 3, "duplicate_count": 0, "rejected_count": 1}
    with pytest.raises(ValueError):
        store.finish(event | {"event": "failed"})
    store.append_event({"batch_id": "g", "event": "started", "event_at": LO})
    with pytest.raises(ValueError):
        store.finish(event | {"event": "succeeded"})
    store.finish(event | {"event": "succeeded", "rejected_count": 2})
    with pytest.raises(ValueError):
        store.finish(event | {"event": "failed"})


def test_a_drifted_file_is_refused(spark, sf_small, contract, tmp_path):
    stored = spark.read.parquet(f"{sf_small}/marketplace_orders.parquet")
    for name, drifted in {"renamed": stored.withColumnRenamed("note", "notes"), "missing": stored.drop("note"),
                          "added": stored.withColumn("extra", F.lit(1)), "retyped": stored.withColumn("quantity", F.col("quantity").cast("long"))}.items():
        drifted.limit(5).write.parquet(f"{tmp_path}/{name}/marketplace_orders.parquet")
        with pytest.raises(SchemaDriftError):
            read_source(spark, f"{tmp_path}/{name}", contract)


def test_collision_warning_sees_content_staged_elsewhere(spark, contract, tmp_path):
    rows = [filler_row(contract, pkId=key, synced_at="2026-03-14T20:25:00.5081726") for key in ("PK-1", "PK-2")]
    staged = spark.createDataFrame([("PK-1", "0" * 64), ("PK-3", "1" * 64), ("PK-3", "2" * 64)], "pkId string, source_row_hash string")
    for name, history, warnings in (("alone", None, 0), ("staged", staged, 1)):
        out = run_batch(spark, source_frame(spark, contract, rows), contract, _store(tmp_path, name), "orders", HI, LO, window=(LO, HI), staged=history)
        assert out.quality_warning_count == warnings
