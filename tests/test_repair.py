"""A repair loads exactly what staging lacks, once, and changes nothing else."""

from __future__ import annotations

import pytest

from sourcehealth.operators.ledger import committed_watermark
from sourcehealth.plans.repair import RECORD, current_rows, repair_staging
from sourcehealth.plans.store import MonitoringStore
from sourcehealth.sources.tables import STAGED_ORDERS_SCHEMA, read_contract
from tests.helpers import filler_row, source_frame


@pytest.fixture(scope="module")
def contract(spark, sf_small):
    return read_contract(spark, sf_small)


def at(day, ticks=0):
    return f"2026-03-{day:02}T08:00:00.{ticks:07}"


def tables(spark, contract):
    """Made-up orders: staging has reached the 20th, has lost a few and holds one that changed since."""
    own = [dict(pkId=f"k{i}", synced_at=at(i)) for i in range(1, 20)]
    source = own + [own[3], dict(pkId="late", synced_at=at(2)), dict(pkId="changed", quantity=2, synced_at=at(5)), dict(pkId="no order", model_id=None, synced_at=at(6)),
                    dict(pkId="last", synced_at=at(20, 5)), dict(pkId="too new", synced_at=at(20, 6)), dict(pkId="malformed", pay_time="yesterday", synced_at=at(3)),
                    dict(pkId="no time", synced_at=None)]
    rows = source_frame(spark, contract, [filler_row(contract, **values) for values in source])
    staged = own[:10] + own[12:] + [own[0], dict(pkId="changed", quantity=1, synced_at=at(5)), dict(pkId="last", synced_at=at(20, 5)),
                                    dict(pkId="no order", model_id="", synced_at=at(6))]
    kept = source_frame(spark, contract, [filler_row(contract, **values) for values in staged]).select(*RECORD).collect()
    return rows, spark.createDataFrame([(i, *row) for i, row in enumerate(kept)], STAGED_ORDERS_SCHEMA)


def found(differences):
    return sorted((row.difference, row.pkId) for row in differences.collect())


def test_a_second_repair_finds_nothing_missing(spark, contract, tmp_path):
    source, staged = tables(spark, contract)
    store = MonitoringStore(spark, str(tmp_path))
    surplus = [("surplus", "changed"), ("surplus", "no order")]
    missing = [("missing", name) for name in ("changed", "k11", "k12", "late", "no order")]
    assert found(repair_staging(source, staged, contract, store, "orders")) == missing + surplus
    rows = current_rows(staged, store)
    assert rows.count() == staged.count() + 5 == rows.select("staged_id").distinct().count()
    assert found(repair_staging(source, staged, contract, store, "orders")) == surplus
    [run] = store.runs().collect()
    assert (run.status, run.loaded_count, run.committed_watermark) == ("succeeded", 5, None)
    assert committed_watermark(store.runs()).first().committed_watermark is None


def test_a_repair_that_fails_leaves_nothing_visible(spark, contract, tmp_path, monkeypatch):
    source, staged = tables(spark, contract)
    store = MonitoringStore(spark, str(tmp_path))
    write = MonitoringStore.write_batch

    def stopped(self, *args, **options):
        write(self, *args, **options)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(MonitoringStore, "write_batch", stopped)
        with pytest.raises(OSError):
            repair_staging(source, staged, contract, store, "orders")
    assert current_rows(staged, store).count() == staged.count()
    assert len(found(repair_staging(source, staged, contract, store, "orders"))) == 7
    assert sorted(run.status for run in store.runs().collect()) == ["failed", "succeeded"]


def test_empty_tables(spark, contract, tmp_path):
    source, staged = tables(spark, contract)
    store = MonitoringStore(spark, str(tmp_path))
    assert found(repair_staging(source, staged.limit(0), contract, store, "orders")) == []
    assert len(found(repair_staging(source.limit(0), staged, contract, store, "orders"))) == staged.drop("staged_id").distinct().count()
    assert current_rows(staged, store).count() == staged.count()
