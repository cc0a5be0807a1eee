"""The backfill loads each sync day once, goes on after a stop, and stages nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sourcehealth.operators import extraction
from sourcehealth.operators.fingerprint import row_fingerprint
from sourcehealth.plans.backfill import run_backfill
from sourcehealth.plans.ingest import committed_watermark_of
from sourcehealth.plans.store import MonitoringStore
from sourcehealth.sources.tables import read_contract
from tests.helpers import filler_row, source_frame


def test_backfill(spark, sf_small, tmp_path, monkeypatch):
    contract = read_contract(spark, sf_small)

    def row(key, synced_at, **own):
        return filler_row(contract, pkId=key, synced_at=synced_at, **own)

    source = source_frame(spark, contract, [
        row("a", "2026-01-05T23:59:59.9999999"), row("a", "2026-01-05T23:59:59.9999999"), row("b", "2026-01-05T00:00:00.0000000"),
        row("c", "2026-01-06T00:00:00.0000000"), row("d", "2026-01-06T10:00:00.0000000", pay_time="yesterday"),
        row("e", "2026-02-30T10:00:00.0000000"), row("f", None), row("g", "2026-03-01T10:00:00.0000000"),
    ])
    staged = row_fingerprint(source.where("pkId = 'c'"), contract).select("source_row_hash")
    store = MonitoringStore(spark, str(tmp_path))

    write = MonitoringStore.write_batch

    def stopped(self, table, df, **options):
        if table == "staging_deltas" and df.where("pkId = 'g'").count():
            raise RuntimeError("stopped")
        write(self, table, df, **options)

    with monkeypatch.context() as patch:
        patch.setattr(MonitoringStore, "write_batch", stopped)
        with pytest.raises(RuntimeError):
            run_backfill(source, contract, store, "orders", "all", staged, days_per_round=2)
    assert store.committed("raw").count() == 4

    expected = {(dt.date(2026, 1, 5), 3, 3, 0, 2), (dt.date(2026, 1, 6), 2, 1, 1, 0), (dt.date(2026, 3, 1), 1, 1, 0, 1), (None, 1, 0, 1, 0)}
    assert {tuple(r) for r in run_backfill(source, contract, store, "orders", "all", staged, days_per_round=2).collect()} == expected
    assert store.committed("raw").count() == 5
    assert store.committed("rejected").count() == 2
    assert store.committed("snapshots").count() == 4
    numbers = store.committed("raw").groupBy("batch_id").agg({"source_row_number": "max"}).collect()
    assert sorted(r[1] for r in numbers) in ([1, 1, 3], [1, 2, 3])

    mark = committed_watermark_of(store.runs(), "orders")
    assert mark == dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    again = run_backfill(source, contract, store, "orders", "second time", staged)
    assert {r.new_fingerprint_count for r in again.collect()} == {0}
    assert committed_watermark_of(store.runs(), "orders") == mark


def test_every_row_is_fingerprinted_once(spark, sf_small, tmp_path, monkeypatch):
    contract = read_contract(spark, sf_small)
    source = source_frame(spark, contract, [filler_row(contract, pkId=f"PK-{i}") for i in range(20)])
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    plain = extraction.with_fingerprint
    monkeypatch.setattr(extraction, "with_fingerprint", lambda df, *rest, **options: plain(df.withColumn("note", counted("note")), *rest, **options))
    report = run_backfill(source, contract, MonitoringStore(spark, str(tmp_path)), "orders", "all")
    assert [(r.loaded_count, r.new_fingerprint_count) for r in report.collect()] == [(20, 20)]
    assert read.value == 20
