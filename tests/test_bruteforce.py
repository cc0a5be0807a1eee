"""Jobs without reference SQL, checked row by row against a plain-Python version on the real test tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import unicodedata
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from sourcehealth import jobs
from tests.conftest import data_root

TIME_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{7}")


def valid_time(text):
    if text is None or not TIME_TEXT.fullmatch(text):
        return False
    try:
        dt.datetime.strptime(text[:26], "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return False
    return True


def canonical_decimal(value: Decimal) -> str:
    if value == 0:
        return "0"
    text = format(value, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def python_canonical(row: dict, contract: list[dict], marker: str):
    values = [marker]
    for c in contract:
        v = row[c["column_name"]]
        if c["hash_class"] == "datetime":
            if v is not None and not valid_time(v):
                return None
            values.append(v)
        elif v is None:
            values.append(None)
        elif c["hash_class"] == "string":
            values.append(unicodedata.normalize("NFC", v))
        elif c["hash_class"] == "decimal":
            values.append(canonical_decimal(v))
        else:
            values.append(int(v))
    return json.dumps(values, ensure_ascii=False, separators=(",", ":"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _load(folder):
    by_position = {}
    for r in pq.read_table(f"{folder}/contract_columns.parquet").to_pylist():
        if r["contract_version"] == 1:
            by_position.setdefault(r["ordinal_position"], r)
    contract = [by_position[p] for p in sorted(by_position)]
    rows = pq.read_table(f"{folder}/marketplace_orders.parquet").to_pylist()
    return contract, contract[0]["domain_marker"], rows


def test_canonical_json_and_fingerprint_match_python(spark, folder):
    contract, marker, rows = _load(folder)
    expected = sorted((r["pkId"], r["synced_at"] or "", python_canonical(r, contract, marker) or "") for r in rows)
    got = sorted((r.pkId, r.synced_at or "", r.canonical_json or "") for r in jobs.canonical_json(spark, folder).collect())
    assert got == expected
    want_hashes = sorted(
        hashlib.sha256(t.encode("utf-8")).hexdigest() if t else "" for _, _, t in expected
    )
    got_hashes = sorted(r.source_row_hash or "" for r in jobs.row_fingerprint(spark, folder).collect())
    assert got_hashes == want_hashes


def test_row_numbers_match_a_python_sort(spark, folder):
    contract, marker, rows = _load(folder)
    stamps = [dt.datetime.strptime(r["synced_at"][:26], "%Y-%m-%dT%H:%M:%S.%f") for r in rows if valid_time(r["synced_at"])]
    lo, hi = min(stamps), max(stamps)

    def extracted(r):
        s = r["synced_at"]
        if s is None:
            return False
        if not valid_time(s):
            return True
        return lo <= dt.datetime.strptime(s[:26], "%Y-%m-%dT%H:%M:%S.%f") <= hi

    def key(r):
        parts = [r["synced_at"], r["pkId"], r["order_sn"], r["item_id"], r["model_id"], python_canonical(r, contract, marker)]
        # Nulls first, then text by code point.
        return tuple((0, "") if p is None else (1, p) for p in parts)

    ordered = sorted((r for r in rows if extracted(r)), key=key)
    expected = [(i + 1, r["pkId"], r["synced_at"]) for i, r in enumerate(ordered)]
    got = sorted((r.source_row_number, r.pkId, r.synced_at) for r in jobs.source_row_numbers(spark, folder).collect())
    assert [g[0] for g in got] == list(range(1, len(expected) + 1))
    # Rows that tie on every key are identical in content, so either order of them gives these triples.
    assert got == expected


def test_nfc_audit_and_decimal_forms_match_python(spark, folder):
    contract, marker, rows = _load(folder)
    audit = {r.column_name: r for r in jobs.nfc_string_audit(spark, folder).collect()}
    for c in contract:
        if c["data_type"] != "nvarchar":
            continue
        values = [r[c["column_name"]] for r in rows]
        got = audit[c["column_name"]]
        assert got.null_count == sum(v is None for v in values)
        assert got.empty_count == sum(v == "" for v in values)
        assert got.non_nfc_count == sum(v is not None and unicodedata.normalize("NFC", v) != v for v in values)
        assert got.over_length_count == sum(
            v is not None and c["character_maximum_length"] is not None
            and len(unicodedata.normalize("NFC", v)) > c["character_maximum_length"]
            for v in values
        )
    forms = {(r.column_name, r.value): (r.canonical_text, r.row_count) for r in jobs.decimal_canonical_forms(spark, folder).collect()}
    expected = {}
    for c in contract:
        if c["data_type"] != "decimal":
            continue
        for r in rows:
            v = r[c["column_name"]]
            if v is not None:
                k = (c["column_name"], v.quantize(Decimal("0.001")))
                text, n = expected.get(k, (canonical_decimal(v), 0))
                expected[k] = (text, n + 1)
    assert forms == expected


def test_approximate_distincts_stay_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.1")
    [row] = jobs.approx_profile_volume(spark, folder).collect()
    [exact] = jobs.profile_volume(spark, folder).collect()
    rows = pq.read_table(f"{folder}/marketplace_orders.parquet", columns=["user_id"]).to_pylist()
    users = len({r["user_id"] for r in rows if r["user_id"] is not None})
    assert row.total_rows == exact.total_rows
    for approx, truth in [(row.approx_distinct_pk_id, exact.distinct_pk_id_count),
                          (row.approx_distinct_order_sn, exact.distinct_order_sn_count),
                          (row.approx_distinct_synced_at, exact.distinct_synced_at_count),
                          (row.approx_distinct_user_id, users)]:
        assert abs(approx - truth) <= 0.05 * truth


def test_window_coverage_matches_python(spark):
    folder = os.path.join(data_root(), "sf0.01")
    runs = pq.read_table(f"{folder}/batch_runs.parquet").to_pylist()
    counts = {}
    for r in runs:
        counts[r["source_name"]] = counts.get(r["source_name"], 0) + 1
    source = sorted(counts, key=lambda s: (-counts[s], s))[0]
    windows = [(r["overlap_start_synced_at"], r["extraction_end_synced_at"]) for r in runs
               if r["source_name"] == source and r["status"] == "succeeded"
               and r["overlap_start_synced_at"] is not None and r["extraction_end_synced_at"] is not None]
    expected = {}
    for r in pq.read_table(f"{folder}/marketplace_orders.parquet", columns=["synced_at"]).to_pylist():
        if not valid_time(r["synced_at"]):
            continue
        t = dt.datetime.strptime(r["synced_at"][:26], "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
        day = t.date()
        total, covered = expected.get(day, (0, 0))
        expected[day] = (total + 1, covered + any(lo <= t <= hi for lo, hi in windows))
    got = {r.sync_date: (r.row_count, r.covered_rows) for r in jobs.window_coverage(spark, folder).collect()}
    assert got == expected
    assert any(c < n for n, c in expected.values()) and any(c > 0 for _, c in expected.values())
