"""Fingerprints and the audits of the values that feed them.

All of these are single-scan jobs over the source table: the row-level outputs
are narrow projections (no shuffle), and the audits are one aggregate whose
partial results are combined map-side before a one-row final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.contract import Contract
from sourcehealth.functions.canonical import canonical_decimal_text, nfc, with_fingerprint, with_canonical_json
from sourcehealth.functions.timetext import is_invalid_datetime_text, is_valid_datetime_text, utc_timestamp_from_text
from sourcehealth.operators._util import count_if, rows_from_struct_array


def row_fingerprint(source: DataFrame, contract: Contract) -> DataFrame:
    """One row per source row: pkId, synced_at as stored, and the content fingerprint."""
    hashed = with_fingerprint(source, contract)
    return hashed.select("pkId", "synced_at", "source_row_hash")


def canonical_json_rows(source: DataFrame, contract: Contract) -> DataFrame:
    """One row per source row: pkId, synced_at as stored, and the exact bytes the fingerprint hashes."""
    return with_canonical_json(source, contract).select("pkId", "synced_at", "canonical_json")


def timestamp_text_audit(source: DataFrame, contract: Contract) -> DataFrame:
    """Per datetime column: how many values are null, valid seven-digit texts, or invalid."""
    columns = contract.of_type("datetime2")
    aggs = []
    for c in columns:
        col = F.col(f"`{c.name}`")
        aggs += [
            count_if(col.isNull()).alias(f"n_{c.ordinal_position}"),
            count_if(is_valid_datetime_text(col)).alias(f"v_{c.ordinal_position}"),
            count_if(is_invalid_datetime_text(col)).alias(f"i_{c.ordinal_position}"),
        ]
    one_row = source.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c.name).alias("column_name"),
            F.col(f"n_{c.ordinal_position}").alias("null_count"),
            F.col(f"v_{c.ordinal_position}").alias("valid_count"),
            F.col(f"i_{c.ordinal_position}").alias("invalid_count"),
        )
        for c in columns
    ]
    return rows_from_struct_array(one_row, structs)


def decimal_canonical_forms(source: DataFrame, contract: Contract) -> DataFrame:
    """Every distinct non-null decimal value per decimal column, with its canonical text and row count.

    Values are unpivoted into (column, value) pairs and counted; the partial
    aggregate runs before the shuffle, so only distinct pairs per task move.
    """
    columns = contract.of_type("decimal")
    pairs = source.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c.name).alias("column_name"), F.col(f"`{c.name}`").cast("decimal(20,3)").alias("value"))
                    for c in columns
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        "column_name", "value", canonical_decimal_text(F.col("value")).alias("canonical_text"), "row_count"
    )


def _per_column(spark, columns, counted: DataFrame, names: list[str]) -> DataFrame:
    """Counts per contract column, with zeros for columns that have no rows (an empty source)."""
    listed = spark.createDataFrame([(c.name, c.ordinal_position) for c in columns], "column_name string, position int")
    out = listed.join(counted, "column_name", "left").orderBy("position")
    return out.select("column_name", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def nfc_string_audit(source: DataFrame, contract: Contract) -> DataFrame:
    """Per string column: nulls, exact empties, values not in NFC, and values longer than declared.

    Values are unpivoted to (column, value, NFC value) and counted per column:
    a few small aggregates instead of one aggregate with four per column, and
    the partial aggregate leaves one row per column per task to shuffle.
    """
    columns = contract.of_type("nvarchar")
    cells = source.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col(f"`{c.name}`").alias("raw"),
                nfc(F.col(f"`{c.name}`")).alias("norm"),
                F.lit(c.character_maximum_length).cast("int").alias("max_length"),
            )
            for c in columns
        ]))
    )
    counted = cells.groupBy("column_name").agg(
        count_if(F.col("raw").isNull()).alias("null_count"),
        count_if(F.col("raw") == F.lit("")).alias("empty_count"),
        count_if(F.col("raw").isNotNull() & (F.col("raw") != F.col("norm"))).alias("non_nfc_count"),
        count_if(F.col("raw").isNotNull() & (F.length("norm") > F.col("max_length"))).alias("over_length_count"),
    )
    return _per_column(source.sparkSession, columns, counted,
                       ["null_count", "empty_count", "non_nfc_count", "over_length_count"])


def event_time_parse(source: DataFrame, watermark: str = "synced_at") -> DataFrame:
    """Each distinct non-null watermark text, its UTC event time (null when invalid) and its row count."""
    counted = (
        source.select(F.col(f"`{watermark}`").alias("synced_at_text"))
        .where(F.col("synced_at_text").isNotNull())
        .groupBy("synced_at_text")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counted.select("synced_at_text", utc_timestamp_from_text(F.col("synced_at_text")).alias("sync_time"), "row_count")
