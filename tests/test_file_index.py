"""The index of source files: equal windows from fewer files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from sourcehealth.sources.file_index import FileIndex, write_by_day
from sourcehealth.sources.tables import read_contract
from sourcehealth.sources.window_scan import window_scan
from tests.helpers import filler_row, source_frame

UTC = dt.timezone.utc
DAYS = ["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04"]
LO, HI = dt.datetime(2026, 3, 2, 10, tzinfo=UTC), dt.datetime(2026, 3, 2, 10, 10, tzinfo=UTC)


@pytest.fixture(scope="module")
def contract(spark, sf_small):
    return read_contract(spark, sf_small)


def _laid_out(spark, contract, path, texts):
    rows = [filler_row(contract, pkId=f"PK-{i}", synced_at=text) for i, text in enumerate(texts)]
    write_by_day(source_frame(spark, contract, rows), path, contract.watermark)
    return _read(spark, contract, path)


def _read(spark, contract, path):
    return spark.read.schema(contract.spark_schema()).parquet(path).select(*[f"`{n}`" for n in contract.names])


def _marks(df):
    return sorted((r.synced_at, r.pkId) for r in df.collect())


def _spoil(path, day):
    """Overwrite a day's files with text that is no Parquet, made up for the test: whoever opens one fails."""
    for file in Path(path).glob(f"_sync_day={day}/*.parquet"):
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_text("not parquet")


def test_a_window_opens_only_files_that_can_hold_it(spark, contract, tmp_path):
    edges = ["2026-03-02T09:59:59.9999999", "2026-03-02T10:00:00.0000000", "2026-03-02T10:10:00.0000009", "2026-03-02T10:10:00.0000010"]
    odd = ["2026-03-02 10:05", "", "2026-02-30T00:00:00.0000000", None]
    path = f"{tmp_path}/orders by day"
    source = _laid_out(spark, contract, path, [f"{d}T12:00:00.0000000" for d in DAYS] + edges + odd)
    expected = _marks(window_scan(source, contract, LO, HI))
    assert [mark for mark, _ in expected] == sorted([*edges[1:3], *odd[:3]])
    index = FileIndex(spark, f"{tmp_path}/index", contract.watermark)
    index.update(source)
    assert index.time_range(source) == (dt.datetime(2026, 3, 1, 12, tzinfo=UTC), dt.datetime(2026, 3, 4, 12, tzinfo=UTC))
    for day in ("2026-03-01", "2026-03-03", "2026-03-04"):
        _spoil(path, day)
    assert _marks(window_scan(index.narrow(source, LO, HI), contract, LO, HI)) == expected


def test_new_and_removed_files(spark, contract, tmp_path):
    path = f"{tmp_path}/orders"
    source = _laid_out(spark, contract, path, [f"{d}T10:05:00.0000000" for d in DAYS[:2]])
    index = FileIndex(spark, f"{tmp_path}/index", contract.watermark)
    index.update(source)
    _spoil(path, DAYS[0])
    late = ["2026-03-02T10:06:00.0000000", "2026-03-03T10:06:00.0000000"]
    source = _laid_out(spark, contract, path, late)
    # Files that the index knows are not opened again.
    index.update(source)
    index.update(source)
    assert index.current(source).count() == 4
    found = _marks(window_scan(index.narrow(source, LO, HI), contract, LO, HI))
    assert [mark for mark, _ in found] == ["2026-03-02T10:05:00.0000000", late[0]]
    for file in Path(path).glob(f"_sync_day={DAYS[0]}/*.parquet"):
        file.unlink()
    assert index.current(_read(spark, contract, path)).count() == 3


def test_a_source_without_rows_or_valid_times(spark, contract, tmp_path):
    source = _laid_out(spark, contract, f"{tmp_path}/orders", [None, "soon"])
    index = FileIndex(spark, f"{tmp_path}/index", contract.watermark)
    index.update(source)
    with pytest.raises(ValueError, match="valid watermark"):
        index.time_range(source)
    assert _marks(window_scan(index.narrow(source, LO, HI), contract, LO, HI)) == [("soon", "PK-1")]


def test_the_indexed_batch_ends_like_the_plain_one(spark, sf_small):
    from sourcehealth import jobs

    plain = jobs.incremental_batch_ingest(spark, sf_small).first().asDict()
    indexed = jobs.indexed_batch_ingest(spark, sf_small).first().asDict()
    assert 0 < indexed.pop("opened_files") < indexed.pop("source_files")
    assert indexed == plain
