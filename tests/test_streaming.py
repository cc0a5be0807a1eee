"""The streaming ingest: independent of trigger grouping, and safe across a stop and restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import is_invalid_datetime_text
from sourcehealth.operators import fingerprint
from sourcehealth.plans.store import MonitoringStore
from sourcehealth.sources.tables import read_contract, read_source
from sourcehealth.streaming.ingest_stream import staged_fingerprints, start_stream_ingest


@pytest.fixture(scope="module")
def contract(spark, sf_small):
    return read_contract(spark, sf_small)


def _expected(spark, sf_small, contract):
    src = read_source(spark, sf_small, contract)
    hashed = fingerprint.row_fingerprint(src, contract)
    valid = hashed.where(F.col("source_row_hash").isNotNull() & F.col("synced_at").isNotNull())
    return {r.source_row_hash: r["count"] for r in valid.groupBy("source_row_hash").count().collect()}


def _split_source(spark, sf_small, contract, folder, pieces):
    src = read_source(spark, sf_small, contract)
    with_id = src.withColumn("__piece", F.abs(F.xxhash64(*[F.col(f"`{c}`") for c in contract.names[:5]])) % pieces)
    for i in range(pieces):
        with_id.where(F.col("__piece") == i).drop("__piece").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _run(spark, contract, source_dir, root, max_files, compact_every=50):
    store = MonitoringStore(spark, root)
    q = start_stream_ingest(spark, source_dir, contract, store, f"{root}/_ckpt", "stream",
                            max_files_per_trigger=max_files, compact_every=compact_every)
    q.awaitTermination()
    return store


def test_stream_matches_batch_fingerprints_whatever_the_triggers(spark, sf_small, contract, tmp_path):
    expected = _expected(spark, sf_small, contract)
    src_dir = tmp_path / "src"
    _split_source(spark, sf_small, contract, str(src_dir), 3)
    files = sorted(str(p) for p in src_dir.rglob("*.parquet"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(files):
        (flat / f"f{i}.parquet").write_bytes(open(f, "rb").read())
    one = _run(spark, contract, str(flat), str(tmp_path / "one"), None)
    many = _run(spark, contract, str(flat), str(tmp_path / "many"), 1, compact_every=2)
    for store in (one, many):
        got = {r.source_row_hash: r.observation_count for r in staged_fingerprints(store).collect()}
        assert got == expected
    assert many.runs().where(F.col("status") == "succeeded").count() >= 2
    # Invalid rows only reach the quarantine.
    quarantined = one.committed("rejected").count()
    src = read_source(spark, sf_small, contract)
    from sourcehealth.functions.canonical import any_invalid_datetime

    bad = src.where(F.col("synced_at").isNotNull() & any_invalid_datetime(contract.columns)).count()
    assert quarantined == bad


def test_stop_and_restart_neither_loses_nor_doubles(spark, sf_small, contract, tmp_path):
    expected = _expected(spark, sf_small, contract)
    src_dir = tmp_path / "src"
    _split_source(spark, sf_small, contract, str(src_dir), 2)
    files = sorted(str(p) for p in src_dir.rglob("*.parquet"))
    live = tmp_path / "live"
    live.mkdir()
    (live / "f0.parquet").write_bytes(open(files[0], "rb").read())
    root = str(tmp_path / "store")
    _run(spark, contract, str(live), root, None)
    # The stream stops; more data arrives; the stream restarts from its checkpoint.
    (live / "f1.parquet").write_bytes(open(files[1], "rb").read())
    store = _run(spark, contract, str(live), root, None)
    _run(spark, contract, str(live), root, None)
    got = {r.source_row_hash: r.observation_count for r in staged_fingerprints(store).collect()}
    assert got == expected
    assert store.path("daily_source_health")
    health = spark.read.parquet(store.path("daily_source_health"))
    assert health.agg(F.sum("run_count")).first()[0] == store.runs().count()


def test_a_folder_of_part_files_and_one_file_give_the_same_rows(spark, sf_small, contract, tmp_path):
    from sourcehealth import jobs

    for table in ("marketplace_orders", "contract_columns"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    folder = {tuple(r) for r in jobs.streaming_ingest(spark, str(tmp_path)).collect()}
    assert folder and folder == {tuple(r) for r in jobs.streaming_ingest(spark, sf_small).collect()}


def test_a_failed_micro_batch_is_read_again(spark, sf_small, contract, tmp_path, monkeypatch):
    from pyspark.errors import StreamingQueryException

    from sourcehealth.operators import rules

    source = tmp_path / "orders"
    read_source(spark, sf_small, contract).write.parquet(str(source))
    honest = rules.rule_row

    def failing(batch_id, code, severity, *rest, **options):
        return honest(batch_id, code, severity, 1 if severity == "error" else 0)

    monkeypatch.setattr(rules, "rule_row", failing)
    with pytest.raises(StreamingQueryException):
        _run(spark, contract, str(source), str(tmp_path / "store"), None)
    monkeypatch.undo()
    store = _run(spark, contract, str(source), str(tmp_path / "store"), None)
    got = {r.source_row_hash: r.observation_count for r in staged_fingerprints(store).collect()}
    assert got == _expected(spark, sf_small, contract)
