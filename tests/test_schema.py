"""Schema checks against the contract: column order, drift, snapshot hashes and change history."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from sourcehealth.sources.jdbc import source_query
from sourcehealth.sources.tables import COLUMN_CATALOG_SCHEMA, read_contract

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def contract(spark, sf_small):
    return read_contract(spark, sf_small)


def _capture(contract, capture_id, at, edit=None):
    rows = []
    for c in contract.columns:
        row = [capture_id, at, "src", "dbo", "orders", c.ordinal_position, c.name, c.data_type,
               c.character_maximum_length, c.numeric_precision, c.numeric_scale, c.datetime_precision, c.is_nullable]
        rows.append(row)
    if edit:
        rows = edit(rows)
    return [tuple(r) for r in rows]


def _catalog(spark, rows):
    return spark.createDataFrame(rows, COLUMN_CATALOG_SCHEMA)


def _swap(rows):
    rows[0][6], rows[1][6] = rows[1][6], rows[0][6]
    return rows


def _drop_last(rows):
    return rows[:-1]


def _retype(rows):
    for r in rows:
        if r[6] == "original_price":
            r[7] = "float"
    return rows


def _longer(rows):
    rows[0][8] = 51
    return rows


def test_jdbc_subquery_renders_datetimes_in_the_database(contract):
    q = source_query(contract, "dbo.orders", lambda n: f"FORMAT({n}, 'yyyy-MM-ddTHH:mm:ss.fffffff')", "1 = 1")
    assert q.startswith("(SELECT \"pkId\"") and "FORMAT(\"synced_at\"" in q and q.endswith("WHERE 1 = 1) src")
