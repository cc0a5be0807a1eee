"""Canonical JSON and fingerprints: a full record, escapes, NFC, decimals and datetime texts."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sourcehealth.functions.canonical import canonical_decimal_text, with_fingerprint
from sourcehealth.functions.timetext import is_valid_datetime_text, utc_timestamp_from_text
from sourcehealth.operators import fingerprint
from sourcehealth.sources.tables import read_contract
from tests.helpers import filler_row, source_frame

# Made-up values for a record that meets every hash class: amounts as stored beside the text the fingerprint gives them.
TEXTS = ["Phở bò", "a|b", "", None, "tab\there", "漢字 \U0001f35c", "0", "null", '"quoted"', "back\\slash"]
AMOUNTS = [("17.40", "17.4"), ("0.05", "0.05"), ("-3.10", "-3.1"), ("600.00", "600"), ("-0.00", "0"), (None, None), ("9999999.99", "9999999.99")]
TIMES = ["2025-11-30T23:59:59.0000001", None, "2024-02-29T00:00:00.0000000"]


def awkward_record(contract):
    """The record and, beside it, the values its fingerprint should hold."""
    stored, written = [], []
    for i, column in enumerate(contract.columns):
        amount, text = AMOUNTS[i % len(AMOUNTS)]
        value = {"string": TEXTS[i % len(TEXTS)], "integer": (i * 37 - 900) if i % 4 else None, "datetime": TIMES[i % len(TIMES)],
                 "decimal": amount and Decimal(amount)}[column.hash_class]
        stored.append(value)
        written.append(text if column.hash_class == "decimal" else value)
    return tuple(stored), written


@pytest.fixture(scope="module")
def contract(spark, sf_small) -> Contract:
    return read_contract(spark, sf_small)


def _hash_rows(spark, contract, rows):
    df = source_frame(spark, contract, rows)
    return [(r.canonical_json, r.source_row_hash) for r in with_fingerprint(df, contract).select("canonical_json", "source_row_hash").collect()]


def test_full_record_digest(spark, contract):
    record, written = awkward_record(contract)
    [(text, digest)] = _hash_rows(spark, contract, [record])
    expected_values = [contract.domain_marker, *written]
    expected = json.dumps(expected_values, ensure_ascii=False, separators=(",", ":"))
    assert text == expected
    assert digest == hashlib.sha256(expected.encode("utf-8")).hexdigest()
    assert len(json.loads(text)) == 85


def test_json_matches_python_serialisation_on_awkward_text(spark, contract):
    # Made-up remarks holding control characters, quotes, backslashes and literal escape text.
    remarks = ["\u001f", "\\u001F", "a\u000bb", 'q"u\\o\tte\n', "\u007f é", "\\\u001e", ""]
    rows = [filler_row(contract, buyer_remark=r) for r in remarks]
    got = _hash_rows(spark, contract, rows)
    for remark, (text, digest) in zip(remarks, got):
        values = [contract.domain_marker]
        for c, v in zip(contract.columns, filler_row(contract, buyer_remark=remark)):
            if c.hash_class == "decimal":
                values.append("41.3")
            elif c.hash_class == "string":
                values.append(unicodedata.normalize("NFC", v))
            else:
                values.append(v)
        expected = json.dumps(values, ensure_ascii=False, separators=(",", ":"))
        assert text == expected
        assert digest == hashlib.sha256(expected.encode("utf-8")).hexdigest()


def test_nfc_and_nfd_hash_alike_but_null_and_empty_differ(spark, contract):
    composed = unicodedata.normalize("NFC", "Café")
    rows = [filler_row(contract, item_name="Café"), filler_row(contract, item_name=composed),
            filler_row(contract, note=None), filler_row(contract, note="")]
    (_, h_nfd), (_, h_nfc), (_, h_null), (_, h_empty) = _hash_rows(spark, contract, rows)
    assert h_nfd == h_nfc
    assert h_null != h_empty


def test_seventh_digit_changes_the_hash_and_invalid_text_nulls_it(spark, contract):
    rows = [filler_row(contract, synced_at="2026-03-14T20:25:00.5081726"),
            filler_row(contract, synced_at="2026-03-14T20:25:00.5081727"),
            filler_row(contract, pay_time="2026-02-30T00:00:00.0000000")]
    (_, a), (_, b), (text, c) = _hash_rows(spark, contract, rows)
    assert a != b
    assert text is None and c is None


@pytest.mark.parametrize(
    "value,expected",
    [("100.00", "100"), ("90.50", "90.5"), ("1.230", "1.23"), ("-0.00", "0"), ("-6.00", "-6"), ("0.001", "0.001"),
     ("120.000", "120"), ("-0.500", "-0.5")],
)
def test_decimal_canonical_text(spark, value, expected):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(18,3)")
    assert df.select(canonical_decimal_text(F.col("v"), 3)).first()[0] == expected
    assert df.select(canonical_decimal_text(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "text,valid",
    [("2026-03-14T20:25:00.5081726", True), ("2024-02-29T23:59:59.9999999", True),
     ("2026-03-14T20:25:00.508172", False), ("2026-02-30T00:00:00.0000000", False),
     ("2026-03-14T20:25:00.5081726Z", False), ("2026-03-14 20:25:00.5081726", False),
     (" 2026-03-14T20:25:00.5081726", False), ("2026-03-14T20:25:00.5081726\n", False),
     ("2026-03-14T24:00:00.0000000", False), ("0000-01-01T00:00:00.0000000", False),
     ("2026-03-14T20:25:00.50817268", False)],
)
def test_datetime_text_validity(spark, text, valid):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(is_valid_datetime_text("s")).first()[0] is valid


def test_event_time_truncates_to_microseconds(spark):
    df = spark.createDataFrame([("2026-03-14T20:25:00.5081726",), ("2026-03-14T20:25:00.9999999",)], "s string")
    got = [r[0] for r in df.select(F.unix_micros(utc_timestamp_from_text("s"))).collect()]
    base = int(dt.datetime(2026, 3, 14, 20, 25, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 508172, base + 999999]


def test_audits_add_up(spark, sf_medium, contract):
    from sourcehealth import jobs

    total = spark.read.parquet(f"{sf_medium}/marketplace_orders.parquet").count()
    for r in jobs.timestamp_text_audit(spark, sf_medium).collect():
        assert r.null_count + r.valid_count + r.invalid_count == total
    audit = {r.column_name: r for r in jobs.nfc_string_audit(spark, sf_medium).collect()}
    assert len(audit) == 52
    decimals = jobs.decimal_canonical_forms(spark, sf_medium)
    assert decimals.where(F.col("canonical_text").rlike(r"\.$|\.[0-9]*0$|[eE]")).count() == 0


def test_fingerprint_job_hashes_every_row(spark, sf_small):
    from sourcehealth import jobs

    rows = jobs.row_fingerprint(spark, sf_small).collect()
    texts = {r.pkId: r for r in jobs.canonical_json(spark, sf_small).collect()}
    assert len(rows) == spark.read.parquet(f"{sf_small}/marketplace_orders.parquet").count()
    for r in rows:
        if r.source_row_hash is not None:
            assert len(r.source_row_hash) == 64
    assert texts


def test_audits_of_an_empty_source_give_zero_rows_per_column(spark, contract):
    empty = spark.createDataFrame([], contract.spark_schema())
    audit = fingerprint.nfc_string_audit(empty, contract).collect()
    assert len(audit) == 52 and all(r.null_count == 0 and r.over_length_count == 0 for r in audit)
    times = fingerprint.timestamp_text_audit(empty, contract).collect()
    assert len(times) == 8 and all(r.valid_count == 0 for r in times)
