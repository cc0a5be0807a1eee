"""Small source frames for tests."""

from __future__ import annotations

from decimal import Decimal

from sourcehealth.contract import Contract

#: What a column holds in a made-up row unless the test says otherwise, by the way it is hashed.
DEFAULTS = {"string": "đủ", "integer": 6, "decimal": Decimal("41.30"), "datetime": "2026-03-14T20:24:41.0700305"}


def filler_row(contract: Contract, **own) -> tuple:
    """A made-up valid row: ``own`` values by column name, and defaults elsewhere."""
    return tuple(own.get(c.name, DEFAULTS[c.hash_class]) for c in contract.columns)


def source_frame(spark, contract: Contract, rows: list[tuple]):
    return spark.createDataFrame(rows, contract.spark_schema())
