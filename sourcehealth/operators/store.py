"""Views over the observation stores: what is committed, the deduplicated staging view, novelty.

A batch's rows are visible only when its run succeeded.  Stores are written
without transactions, so visibility is decided at read time by a semi-join to
the succeeded runs of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import utc_date
from sourcehealth.operators._util import count_if, order_key

SUCCEEDED = "succeeded"
#: What tells order lines apart: masked keys may be shared by several.
LINE_COLUMNS = ("order_sn", "shop_id", "item_id", "model_id", "create_time")

STAGING_COLUMNS = (
    "source_row_hash", "first_seen_batch_id", "last_seen_batch_id", "first_seen_at", "last_seen_at",
    "synced_at", "standardized_record",
)


def succeeded_batches(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == SUCCEEDED).select("batch_id", "extraction_started_at")


def committed_observations(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw observations of batches whose run succeeded, unchanged, repeats kept."""
    return raw.join(succeeded_batches(runs).select("batch_id"), "batch_id", "left_semi")


def staging_rebuild(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per committed fingerprint with its first and last sighting.

    Sightings are ordered by run start, batch id, row number and observation
    time; the record and event time come from the last.  The remaining fields
    of the ordering struct only break exact ties, so the result does not depend
    on how rows are stored.  ``min_by``/``max_by`` combine partially before
    the shuffle, so a fingerprint seen very often costs no more than a rare one.
    """
    committed = raw.join(succeeded_batches(runs), "batch_id")
    sighting = F.struct(
        F.col("extraction_started_at"), F.col("batch_id"), F.col("source_row_number"), F.col("observed_at"),
        F.col("synced_at"), F.to_json(F.col("source_record")),
    )
    payload = F.struct("batch_id", "observed_at", "synced_at", "source_record")
    grouped = committed.groupBy("source_row_hash").agg(
        F.min_by(payload, sighting).alias("first"),
        F.max_by(payload, sighting).alias("last"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    return grouped.select(
        "source_row_hash",
        F.col("first.batch_id").alias("first_seen_batch_id"),
        F.col("last.batch_id").alias("last_seen_batch_id"),
        F.col("first.observed_at").alias("first_seen_at"),
        F.col("last.observed_at").alias("last_seen_at"),
        F.col("last.synced_at").alias("synced_at"),
        F.col("last.source_record").alias("standardized_record"),
        "observation_count",
    )


def batch_novelty(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per committed batch: new content, re-reads of earlier content and repeats within the batch."""
    ordered = runs.where(F.col("status") == SUCCEEDED).select("batch_id", order_key().alias("run_order"))
    committed = raw.select("batch_id", "source_row_hash").join(ordered, "batch_id")
    per_batch = committed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("observed_rows"), F.count_distinct("source_row_hash").alias("distinct_hashes")
    )
    pairs = committed.select("batch_id", "source_row_hash", "run_order").distinct()
    first = pairs.groupBy("source_row_hash").agg(F.min("run_order").alias("first_order"))
    new = (
        pairs.join(first, "source_row_hash")
        .groupBy("batch_id")
        .agg(count_if(F.col("run_order") == F.col("first_order")).alias("new_hashes"))
    )
    return per_batch.join(new, "batch_id").select(
        "batch_id",
        "observed_rows",
        "distinct_hashes",
        "new_hashes",
        (F.col("distinct_hashes") - F.col("new_hashes")).alias("reingested_hashes"),
        (F.col("observed_rows") - F.col("distinct_hashes")).alias("within_batch_repeats"),
    )


def ledger_store_reconciliation(runs: DataFrame, raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per batch of the ledger: its loaded and rejected counts against the rows present in the stores."""
    raw_counts = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    rej_counts = rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    joined = (
        runs.select("batch_id", "loaded_count", "rejected_count")
        .join(raw_counts, "batch_id", "left")
        .join(rej_counts, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
            "loaded_count",
            "rejected_count",
        )
    )
    loaded_diff = F.col("loaded_count") - F.col("raw_rows")
    rejected_diff = F.col("rejected_count") - F.col("quarantined_rows")
    return joined.select(
        "batch_id",
        "raw_rows",
        "quarantined_rows",
        loaded_diff.alias("loaded_difference"),
        rejected_diff.alias("rejected_difference"),
        F.coalesce((loaded_diff == 0) & (rejected_diff == 0), F.lit(False)).alias("matches"),
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Per UTC day and rule code: quarantined rows, batches, and rows that carry a fingerprint."""
    return rejected.groupBy(utc_date("rejected_at").alias("rejection_date"), "rule_code").agg(
        F.count(F.lit(1)).alias("rejected_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count("source_row_hash").alias("hashed_count"),
    )


def collision_key_history(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per masked key, the committed batches at which it gained a fingerprint, to tell re-syncs from collisions.

    A key that gains a second order line collides; one that only gains
    fingerprints was synced again.  What a key gains is counted per batch first,
    so the running sums see at most one row per key and batch.
    """
    ordered = runs.where(F.col("status") == SUCCEEDED).select("batch_id", order_key().alias("run_order"))
    record = F.col("source_record")
    seen = raw.where(record["pkId"].isNotNull()).select(
        "batch_id", record["pkId"].alias("pkId"), "source_row_hash",
        F.struct(*[record[name].alias(name) for name in LINE_COLUMNS]).alias("line")).join(ordered, "batch_id")

    def gained(what: str, name: str) -> DataFrame:
        first = seen.groupBy("pkId", what).agg(F.min("run_order").alias("run_order"))
        return first.groupBy("pkId", "run_order").agg(F.count(F.lit(1)).alias(name))

    gains = gained("source_row_hash", "hashes").join(gained("line", "lines"), ["pkId", "run_order"], "full").na.fill(0, ["hashes", "lines"])
    so_far = Window.partitionBy("pkId").orderBy("run_order").rowsBetween(Window.unboundedPreceding, 0)
    summed = gains.withColumns({"all_hashes": F.sum("hashes").over(so_far), "all_lines": F.sum("lines").over(so_far)})
    return summed.where(F.col("hashes") > 0).select(
        "pkId", F.col("run_order.batch_id").alias("batch_id"), F.col("run_order.extraction_started_at").alias("started_at"),
        F.col("hashes").alias("new_fingerprint_count"), F.col("all_hashes").alias("fingerprint_count"),
        F.col("lines").alias("new_line_count"), F.col("all_lines").alias("line_count"),
        F.when((F.col("lines") > 0) & (F.col("all_lines") > 1), "collision").when(F.col("all_hashes") > 1, "re-sync").otherwise("new").alias("kind"))
