"""Validation, numbering and routing of one extraction window.

A window's rows are validated, fingerprinted and numbered densely from 1 in a
fixed order.  Valid rows become raw observations; rows with any invalid
datetime text go to quarantine with a null fingerprint.  A bad row never fails
the batch.

Dense numbering in a global order is done without a single-task window:
rows are range-partitioned on the sort key (so even a hot first key is
split by the later keys), sorted within each partition, numbered locally, and
shifted by the row counts of all earlier partitions.  The table of counts has
one row per partition, so it is safe to broadcast.  The numbered rows are
materialised once, so every later use sees the same numbers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.contract import Contract
from sourcehealth.functions.canonical import any_invalid_datetime, with_canonical_json, with_fingerprint
from sourcehealth.functions.timetext import is_valid_datetime_text, micros_to_utc, utc_timestamp_from_text
from sourcehealth.session import scratch_path, shared_dir
from sourcehealth.sources.window_scan import SYNC_TIME, window_scan

REJECTION_RULE_CODE = "source_record_contract_validation"
# Fixed text: a reason must never quote a source value.
REJECTION_REASON = "source record failed contract validation: a datetime value is not a valid seven-digit UTC text"

# Columns, after the watermark text, that order the rows of a window.
ROW_ORDER_COLUMNS = ("synced_at", "pkId", "order_sn", "item_id", "model_id")

def dense_row_numbers(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n over the whole DataFrame in ``order`` (ascending, nulls first), without gaps.

    Rows that tie on every order column may take their numbers in either order;
    their place in the input keeps many of them from meeting in one partition.
    The rows are stored once with their partition tags (in the session's
    shared checkpoint folder): range bounds come from a sample, and two
    evaluations of the same range shuffle may cut the data differently, so the
    sizes and the rows must be read from one materialised copy.
    """
    tagged = _stored_in_order(_ranged(df, order, partitions), order)
    return _numbered(tagged, _parts(tagged), name)


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    # Without an explicit count, adaptive execution sizes the range partitions by the data;
    # coalescing neighbouring ranges keeps the order, and the tags are read after it.
    keys = [*order, F.col("__place")]
    placed = df.withColumn("__place", F.monotonically_increasing_id())
    return (placed.repartitionByRange(partitions, *keys) if partitions else placed.repartitionByRange(*keys)).drop("__place")


def _stored_in_order(ranged: DataFrame, order: Sequence[Column], leave_out: str = "") -> DataFrame:
    """Each partition sorted and stored, with its number ``__part`` and ids ``__mid`` that rise without gaps within it.

    The copy is Parquet, so that a later use reads only the columns that it needs.
    """
    spark = ranged.sparkSession
    path = scratch_path(spark, "numbered-rows")
    tagged = ranged.sortWithinPartitions(*order).drop(leave_out).withColumns(
        {"__part": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    tagged.write.parquet(path)
    return spark.read.schema(tagged.schema).parquet(path)


def _parts(tagged: DataFrame) -> DataFrame:
    """One row per partition: its first and last id, and how many rows stand before it."""
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"), F.min("__mid").alias("__first"), F.max("__mid").alias("__last"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return pin(sizes.select("__part", "__first", "__last", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before")))


def _numbered(tagged: DataFrame, parts: DataFrame, name: str) -> DataFrame:
    # A row's local position is its id minus the partition's first id.
    numbered = tagged.join(F.broadcast(parts.drop("__last")), "__part")
    return numbered.withColumn(name, (F.col("__before") + F.col("__mid") - F.col("__first") + 1).cast("bigint")).drop(
        "__part", "__mid", "__first", "__before"
    )


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the checkpoint files.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def validated_window(source: DataFrame, contract: Contract, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """The window's rows with ``sync_time``, ``rejected``, ``canonical_json``, ``source_row_hash`` and
    ``source_row_number`` (1..n over all extracted rows, rejected ones included)."""
    return numbered_rows(window_scan(source, contract, lo, hi), contract)


def numbered_rows(extracted: DataFrame, contract: Contract) -> DataFrame:
    """Extracted rows, checked, fingerprinted and numbered by sync text first; stored, so that every use sees the same.

    Only ties on all other order columns need the canonical JSON, so rows are
    spread without it and fingerprinted afterwards: sampling the ranges then
    costs no fingerprints, and the JSON is not shuffled.  Where rows that tie but
    differ were cut apart, they are put in order once more, by the JSON too.
    """
    keys = [F.col(c).asc_nulls_first() for c in ROW_ORDER_COLUMNS]
    order = [*keys, F.col("canonical_json").asc_nulls_first()]
    flagged = _ranged(extracted, keys).withColumn("rejected", any_invalid_datetime(contract.columns))
    tagged = _stored_in_order(with_fingerprint(flagged, contract, invalid_flag="rejected"), order, leave_out="canonical_json")
    parts = _parts(tagged)
    if _cuts_differing_ties(tagged, parts):
        again = with_canonical_json(tagged.drop("__part", "__mid"), contract, invalid_flag="rejected")
        return dense_row_numbers(again, order, "source_row_number")
    # The JSON is as long as the row, so it is not stored: whoever reads it has it written anew.
    return with_canonical_json(_numbered(tagged, parts, "source_row_number"), contract, invalid_flag="rejected")


def _cuts_differing_ties(tagged: DataFrame, parts: DataFrame) -> bool:
    """Whether a partition begins with the order columns that the one before it ends with, but with another fingerprint."""
    ends = parts.select(F.explode(F.array_distinct(F.array("__first", "__last"))).alias("__mid"))
    rows = tagged.select("__part", "__mid", F.struct(*ROW_ORDER_COLUMNS).alias("key"), "source_row_hash").join(F.broadcast(ends), "__mid")
    before = Window.orderBy("__mid")
    met = rows.select(
        (F.lag("__part").over(before) != F.col("__part")) & F.lag("key").over(before).eqNullSafe(F.col("key"))
        & ~F.lag("source_row_hash").over(before).eqNullSafe(F.col("source_row_hash")))
    return not met.where(met[0]).isEmpty()


def validate_and_split(source: DataFrame, contract: Contract, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """One row: extracted, loaded and rejected counts of the window."""
    extracted = window_scan(source, contract, lo, hi).withColumn("rejected", any_invalid_datetime(contract.columns))
    return extracted.agg(
        F.count(F.lit(1)).alias("extracted_count"),
        F.coalesce(F.sum(F.when(~F.col("rejected"), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("loaded_count"),
        F.coalesce(F.sum(F.when(F.col("rejected"), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("rejected_count"),
    )


def source_row_numbers(validated: DataFrame) -> DataFrame:
    return validated.select("source_row_number", "pkId", F.col("synced_at"))


def source_record(contract: Contract) -> Column:
    """The stored record: every column of the source as it was read, as a struct."""
    return F.struct(*[F.col(f"`{name}`").alias(name) for name in contract.names])


def quarantine_rows(validated: DataFrame, batch_id: str) -> DataFrame:
    """Rejected rows as the quarantine store keeps them, with a null fingerprint and a fixed reason."""
    return validated.where(F.col("rejected")).select(
        F.lit(batch_id).alias("batch_id"),
        "source_row_number",
        "pkId",
        "synced_at",
        F.lit(None).cast("string").alias("source_row_hash"),
        F.lit(REJECTION_RULE_CODE).alias("rule_code"),
        F.lit(REJECTION_REASON).alias("reason"),
    )


def quarantine_store_rows(validated: DataFrame, contract: Contract, batch_id: str | Column, rejected_at: dt.datetime) -> DataFrame:
    """Rejected rows in the quarantine store's own shape (full record, rejection time)."""
    return validated.where(F.col("rejected")).select(
        F.lit(batch_id).alias("batch_id"),
        "source_row_number",
        F.lit(None).cast("string").alias("source_row_hash"),
        F.lit(rejected_at).alias("rejected_at"),
        F.lit(REJECTION_RULE_CODE).alias("rule_code"),
        F.lit(REJECTION_REASON).alias("reason"),
        source_record(contract).alias("source_record"),
    )


def raw_observation_rows(validated: DataFrame, batch_id: str) -> DataFrame:
    """Loaded rows of the window with batch id, row number, fingerprint and event time."""
    return validated.where(~F.col("rejected")).select(
        F.lit(batch_id).alias("batch_id"), "source_row_number", "pkId", "source_row_hash", F.col(SYNC_TIME).alias("sync_time")
    )


def raw_store_rows(validated: DataFrame, contract: Contract, batch_id: str | Column, observed_at: dt.datetime) -> DataFrame:
    """Loaded rows in the raw store's own shape (event time, observation time, record)."""
    return validated.where(~F.col("rejected")).select(
        F.lit(batch_id).alias("batch_id"),
        "source_row_number",
        "source_row_hash",
        F.col(SYNC_TIME).alias("synced_at"),
        F.lit(observed_at).alias("observed_at"),
        source_record(contract).alias("source_record"),
    )


def source_high_watermark(source: DataFrame, watermark: str = "synced_at") -> DataFrame:
    """One row: the greatest valid event time and how many rows have a valid watermark text."""
    mark = F.col(f"`{watermark}`")
    return source.agg(
        F.max(utc_timestamp_from_text(mark)).alias("high_watermark"),
        F.coalesce(F.sum(F.when(is_valid_datetime_text(mark), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("valid_row_count"),
    )


def require_high_watermark(source: DataFrame, watermark: str = "synced_at") -> dt.datetime:
    """The high watermark as a Python value; an empty source is an error."""
    row = source_high_watermark(source, watermark).select(F.unix_micros("high_watermark").alias("us")).collect()[0]
    if row["us"] is None:
        raise ValueError("the source has no row with a valid watermark")
    return micros_to_utc(row["us"])


def source_high_watermark_checked(source: DataFrame, watermark: str = "synced_at") -> DataFrame:
    """Like :func:`source_high_watermark`, but the job fails when no row has a valid watermark."""
    result = source_high_watermark(source, watermark)
    return result.select(
        F.when(F.col("high_watermark").isNull(), F.raise_error(F.lit("the source has no row with a valid watermark")))
        .otherwise(F.col("high_watermark"))
        .cast("timestamp")
        .alias("high_watermark"),
        "valid_row_count",
    )


def full_range(source: DataFrame, watermark: str = "synced_at") -> tuple[dt.datetime, dt.datetime]:
    """Least and greatest valid event time: the window that covers the whole table."""
    mark = F.unix_micros(utc_timestamp_from_text(F.col(f"`{watermark}`")))
    row = source.agg(F.min(mark).alias("lo"), F.max(mark).alias("hi")).collect()[0]
    if row["lo"] is None:
        raise ValueError("the source has no row with a valid watermark")
    return micros_to_utc(row["lo"]), micros_to_utc(row["hi"])
