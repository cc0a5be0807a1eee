"""The five batch quality rules, the gate, and the scorecard over the history.

Every rule returns the stored result shape: batch_id, rule_code, severity,
status, observed_value and threshold_value (decimal(38,9)) and
affected_row_count.  Each rule groups by batch, so one call scores every batch
of the ledger at once.  Child tables are reduced to one row per batch before
they meet the ledger, so joins never fan out.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import minutes_between
from sourcehealth.operators._util import count_if, order_key

RESULT_COLUMNS = ("batch_id", "rule_code", "severity", "status", "observed_value", "threshold_value", "affected_row_count")

EXACT_DUPLICATES = "batch_exact_duplicate_count"
IDENTIFIER_COLLISIONS = "masked_pkid_collision_count"
SOURCE_FRESHNESS = "source_freshness_lag_minutes"
WINDOW_VIOLATIONS = "batch_synced_at_window_violation_count"
COUNT_RECONCILIATION = "batch_row_count_reconciliation"

DEFAULT_FRESHNESS_THRESHOLD_MINUTES = 1440

SUCCEEDED = "succeeded"


RESULT_SCHEMA = (
    "batch_id string, rule_code string, severity string, status string, observed_value decimal(38,9), "
    "threshold_value decimal(38,9), affected_row_count bigint"
)


def lag_minutes(started_at, window_end) -> Decimal:
    """Start minus window end in minutes, rounded half up to 9 places (the freshness rule's value)."""
    micros = (started_at - window_end) // dt.timedelta(microseconds=1)
    return (Decimal(micros) / Decimal(60_000_000)).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)


def rule_row(batch_id: str, rule_code: str, severity: str, observed, threshold=0, affected=None) -> tuple:
    """One result row for one batch, in RESULT_SCHEMA order; passes at or below the threshold (zero rules: at 0)."""
    observed = Decimal(observed)
    threshold = Decimal(threshold)
    if rule_code == SOURCE_FRESHNESS:
        passed = observed <= threshold
    else:
        passed = observed == threshold
    if affected is None:
        affected = abs(int(observed))
    return (batch_id, rule_code, severity, "passed" if passed else "failed",
            observed.quantize(Decimal("0.000000001")), threshold.quantize(Decimal("0.000000001")), int(affected))


def _result(df: DataFrame, rule_code: str, severity: str, observed: Column, threshold: Column,
            passed: Column, affected: Column) -> DataFrame:
    return df.select(
        "batch_id",
        F.lit(rule_code).alias("rule_code"),
        F.lit(severity).alias("severity"),
        F.when(passed, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        observed.cast("decimal(38,9)").alias("observed_value"),
        threshold.cast("decimal(38,9)").alias("threshold_value"),
        affected.cast("bigint").alias("affected_row_count"),
    )


def _zero_threshold_rule(runs: DataFrame, per_batch: DataFrame, value: str, rule_code: str, severity: str) -> DataFrame:
    scored = runs.select("batch_id").join(per_batch, "batch_id", "left")
    observed = F.coalesce(F.col(value), F.lit(0)).cast("bigint")
    return _result(scored, rule_code, severity, observed, F.lit(0), observed == 0, observed)


def exact_duplicates(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Warning rule: a batch's observation rows minus its distinct fingerprints; passes at 0."""
    per_batch = raw.groupBy("batch_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("source_row_hash")).alias("duplicates")
    )
    return _zero_threshold_rule(runs, per_batch, "duplicates", EXACT_DUPLICATES, "warning")


def collision_counts(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per batch, how many keys it touches carry more than one fingerprint in staging as of that batch.

    Staging as of batch B is every observation of a succeeded run ordered no
    later than B, plus B's own observations.  Rather than pairing batches with
    their history, each (key, fingerprint) gets the order of the first succeeded
    batch that saw it, and these are counted per key and batch; a running sum
    over one key's counts then gives, at each touching batch, how many
    fingerprints staging holds for the key.  A batch
    that did not succeed adds its own fingerprints not yet in staging.
    """
    ordered_runs = runs.select("batch_id", "status", order_key().alias("run_order"))
    obs = (
        raw.select("batch_id", F.col("source_record.pkId").alias("key"), "source_row_hash")
        .where(F.col("key").isNotNull())
        .join(ordered_runs, "batch_id")
        .distinct()
    )
    first_seen = (
        obs.where(F.col("status") == SUCCEEDED)
        .groupBy("key", "source_row_hash")
        .agg(F.min("run_order").alias("first_order"))
    )
    touches = obs.select("key", "batch_id", "run_order").distinct()
    # Counts sort before touches of the same order: a hash first seen by B counts for B.
    gained = first_seen.groupBy("key", F.col("first_order").alias("run_order")).agg(F.count(F.lit(1)).alias("gained")).select(
        "key", "run_order", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("batch_id"), "gained")
    queries = touches.select("key", "run_order", F.lit(1).alias("kind"), "batch_id", F.lit(0).cast("bigint").alias("gained"))
    staged = running_gains(gained.unionByName(queries)).where(F.col("kind") == 1).select(
        "key", "batch_id", F.col("running").alias("staged")
    )
    own_extra = (
        obs.where(F.col("status") != SUCCEEDED)
        .join(first_seen, ["key", "source_row_hash"], "left")
        .where(F.col("first_order").isNull() | (F.col("first_order") > F.col("run_order")))
        .groupBy("key", "batch_id")
        .agg(F.count(F.lit(1)).alias("extra"))
    )
    per_key = staged.join(own_extra, ["key", "batch_id"], "left").select(
        "batch_id", (F.col("staged") + F.coalesce(F.col("extra"), F.lit(0))).alias("hashes")
    )
    return per_key.groupBy("batch_id").agg(count_if(F.col("hashes") > 1).alias("collisions"))


def running_gains(timeline: DataFrame) -> DataFrame:
    """Per row of ``timeline`` (key, run_order, kind, gained, ...): the sum of ``gained`` over the key's rows up to it.

    A plain window partitioned by key would put a key with very many rows on
    one task.  Instead the timeline is range-partitioned on (key, order, kind),
    so a hot key spans several partitions; each partition counts locally, and
    per-key offsets from earlier partitions (a table of keys times the
    partitions they span) complete the count.  The tagged rows are pinned so
    that the counts and the offsets come from one cut of the data.
    """
    from sourcehealth.operators.extraction import pin

    order = [F.col("key"), F.col("run_order"), F.col("kind")]
    tagged = pin(timeline.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    local = Window.partitionBy("__part", "key").orderBy("run_order", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = tagged.withColumn("__local", F.sum("gained").over(local))
    totals = tagged.groupBy("key", "__part").agg(F.sum("gained").alias("__n"))
    earlier = Window.partitionBy("key").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("key", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    return counted.join(offsets, ["key", "__part"]).withColumn(
        "running", (F.col("__before") + F.col("__local")).cast("bigint")
    ).drop("__part", "__local", "__before")


def identifier_collisions(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Warning rule: keys touched by the batch with more than one fingerprint in staging; passes at 0."""
    return _zero_threshold_rule(runs, collision_counts(raw, runs), "collisions", IDENTIFIER_COLLISIONS, "warning")


def collisions_against_staging(batch_raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Collision count of one new batch, using the staging view (one row per fingerprint) as history.

    Staging after the batch is the committed staging plus the batch's own
    fingerprints.  ``staging`` needs only ``pkId`` and ``source_row_hash``
    (the staging view, or the committed staging deltas); it is semi-joined on
    the touched keys first, so only those keys' pairs are shuffled.
    """
    batch_pairs = (
        batch_raw.select("batch_id", F.col("source_record.pkId").alias("key"), "source_row_hash")
        .where(F.col("key").isNotNull())
        .distinct()
    )
    touched = batch_pairs.select("batch_id", "key").distinct()
    staged = staging.select(F.col("pkId").alias("key"), "source_row_hash").join(touched.select("key"), "key", "left_semi")
    combined = staged.unionByName(batch_pairs.select("key", "source_row_hash")).distinct()
    per_key = combined.groupBy("key").agg(F.count(F.lit(1)).alias("hashes"))
    return touched.join(per_key, "key").groupBy("batch_id").agg(count_if(F.col("hashes") > 1).alias("collisions"))


def source_freshness(runs: DataFrame, threshold_minutes: float = DEFAULT_FRESHNESS_THRESHOLD_MINUTES) -> DataFrame:
    """Warning rule per run: start minus window end in minutes; passes up to the threshold."""
    with_end = runs.where(F.col("extraction_end_synced_at").isNotNull())
    lag = minutes_between("extraction_started_at", "extraction_end_synced_at")
    threshold = F.lit(threshold_minutes).cast("decimal(38,9)")
    return _result(
        with_end.withColumn("lag", lag),
        SOURCE_FRESHNESS,
        "warning",
        F.col("lag"),
        threshold,
        F.col("lag") <= threshold,
        F.when(F.col("lag") <= threshold, 0).otherwise(1),
    )


def window_violations(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Error rule: observations strictly outside their run's window (a null bound imposes no limit)."""
    bounds = runs.select("batch_id", "overlap_start_synced_at", "extraction_end_synced_at")
    outside = (F.col("synced_at") < F.col("overlap_start_synced_at")) | (
        F.col("synced_at") > F.col("extraction_end_synced_at")
    )
    per_batch = (
        raw.select("batch_id", "synced_at")
        .join(bounds, "batch_id")
        .groupBy("batch_id")
        .agg(count_if(F.coalesce(outside, F.lit(False))).alias("violations"))
    )
    return _zero_threshold_rule(runs, per_batch, "violations", WINDOW_VIOLATIONS, "error")


def count_reconciliation(runs: DataFrame) -> DataFrame:
    """Error rule per run with all four counts: extracted minus (loaded + duplicate + rejected)."""
    counts = ["extracted_count", "loaded_count", "duplicate_count", "rejected_count"]
    complete = runs.where(F.col(counts[0]).isNotNull() & F.col(counts[1]).isNotNull()
                          & F.col(counts[2]).isNotNull() & F.col(counts[3]).isNotNull())
    diff = F.col("extracted_count") - (F.col("loaded_count") + F.col("duplicate_count") + F.col("rejected_count"))
    scored = complete.withColumn("diff", diff)
    return _result(scored, COUNT_RECONCILIATION, "error", F.col("diff"), F.lit(0), F.col("diff") == 0, F.abs(F.col("diff")))


def quality_gate(results: DataFrame) -> DataFrame:
    """Per batch: blocked when a stored error rule failed; failed warnings are only counted."""
    failed = F.col("status") == "failed"
    return results.groupBy("batch_id").agg(
        F.coalesce(F.max(failed & (F.col("severity") == "error")), F.lit(False)).alias("blocked"),
        count_if(failed & (F.col("severity") == "warning")).alias("quality_warning_count"),
    )


def batch_quality_scorecard(raw: DataFrame, runs: DataFrame,
                            threshold_minutes: float = DEFAULT_FRESHNESS_THRESHOLD_MINUTES) -> DataFrame:
    """All five rule results of every succeeded batch, scored over the whole history in one plan."""
    succeeded = runs.where(F.col("status") == SUCCEEDED).select("batch_id")
    all_rules = (
        exact_duplicates(raw, runs)
        .unionByName(identifier_collisions(raw, runs))
        .unionByName(source_freshness(runs, threshold_minutes))
        .unionByName(window_violations(raw, runs))
        .unionByName(count_reconciliation(runs))
    )
    return all_rules.join(succeeded, "batch_id", "left_semi").select(*RESULT_COLUMNS)


def stored_results(scored: DataFrame, evaluated_at, details: Column | None = None) -> DataFrame:
    """Rule rows in the result store's shape (adds details JSON and evaluation time)."""
    details_col = details if details is not None else F.to_json(
        F.struct(F.col("rule_code").alias("rule"), F.col("observed_value").cast("string").alias("observed"))
    )
    return scored.select(*RESULT_COLUMNS, details_col.alias("details"), F.lit(evaluated_at).cast("timestamp").alias("evaluated_at"))
