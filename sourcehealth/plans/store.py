"""The monitoring store: an append-only run ledger beside batch-partitioned Parquet tables.

Layout under one root folder (on shared storage)::

    runs/              ledger events: one 'started' and at most one terminal event per batch
    raw/               raw observations, partitioned by batch_id
    rejected/          quarantined rows, partitioned by batch_id
    results/           quality rule results, partitioned by batch_id
    snapshots/         schema snapshots, partitioned by batch_id
    staging_deltas/    per batch, one row per fingerprint it saw, partitioned by batch_id
    staging_snapshots/ compacted staging, one folder per snapshot (written before its manifest)
    staging_manifests/ the batch ids each snapshot folds
    repaired_orders/   records that repairs added to a staging table, partitioned by batch_id

Parquet has no transactions, so visibility is decided at read time: a batch's
rows count only when the ledger says it succeeded, and the success event is
written last.  Each attempt at a batch writes partitions of its own, and the
success event names the attempt that counts: what an earlier attempt left
behind stays invisible, even where the later one writes nothing.  The staging view is a fold of the committed
deltas; nothing is ever rewritten in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sourcehealth.operators import ledger
from sourcehealth.sources.tables import (
    BATCH_RUNS_SCHEMA,
    RAW_OBSERVATIONS_SCHEMA,
    RECORD_SCHEMA,
    REJECTED_ROWS_SCHEMA,
    RULE_RESULTS_SCHEMA,
    SCHEMA_SNAPSHOTS_SCHEMA,
    STAGED_ORDERS_SCHEMA,
)

EVENT_SCHEMA = StructType(
    [StructField("batch_id", StringType()), StructField("event", StringType()), StructField("event_at", TimestampType())]
    + [f for f in BATCH_RUNS_SCHEMA.fields if f.name not in ("batch_id", "status")]
    + [StructField("attempt_id", StringType())]
)

STAGING_DELTA_SCHEMA = StructType(
    [
        StructField("source_row_hash", StringType()),
        StructField("run_started_at", TimestampType()),
        StructField("first_row_number", LongType()),
        StructField("last_row_number", LongType()),
        StructField("first_seen_at", TimestampType()),
        StructField("last_seen_at", TimestampType()),
        StructField("synced_at", TimestampType()),
        StructField("standardized_record", RECORD_SCHEMA),
        StructField("pkId", StringType()),
        StructField("observation_count", LongType()),
        StructField("batch_id", StringType()),
    ]
)

ATTEMPT_FIELD = StructField("attempt_id", StringType())

# One row per batch folded into a staging snapshot.
STAGING_MANIFEST_SCHEMA = StructType(
    [StructField("snapshot_id", StringType()), StructField("batch_id", StringType()),
     StructField("created_at", TimestampType())]
)

TABLES = {
    "raw": RAW_OBSERVATIONS_SCHEMA,
    "rejected": REJECTED_ROWS_SCHEMA,
    "results": RULE_RESULTS_SCHEMA,
    "snapshots": SCHEMA_SNAPSHOTS_SCHEMA,
    "staging_deltas": STAGING_DELTA_SCHEMA,
    "repaired_orders": StructType([*STAGED_ORDERS_SCHEMA.fields, StructField("batch_id", StringType())]),
}


@dataclass(frozen=True)
class MonitoringStore:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    # -- reading ---------------------------------------------------------------------------

    def _read(self, table: str, schema: StructType) -> DataFrame:
        try:
            if any(f.dataType == RECORD_SCHEMA for f in schema.fields):
                # Records have the columns of whatever source the store watches.
                stored = {f.name: f.dataType for f in self.spark.read.parquet(self.path(table)).schema.fields}
                schema = StructType([StructField(f.name, stored[f.name] if f.dataType == RECORD_SCHEMA else f.dataType)
                                     for f in schema.fields])
            df = self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as exc:  # an empty store has no folder or no file yet
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return self.spark.createDataFrame([], schema)
            raise
        return df.select(*[f.name for f in schema.fields])

    def events(self) -> DataFrame:
        return self._read("runs", EVENT_SCHEMA)

    def runs(self, seed: DataFrame | None = None) -> DataFrame:
        """Current state of every run: the folded events, plus a seed ledger of earlier runs if given."""
        folded = ledger.fold_ledger(self.events()).select(*[f.name for f in BATCH_RUNS_SCHEMA.fields])
        if seed is None:
            return folded
        # Runs recorded in this store take precedence over the seed.
        return seed.join(folded.select("batch_id"), "batch_id", "left_anti").unionByName(folded)

    def table(self, name: str) -> DataFrame:
        return self._read(name, TABLES[name])

    def committed(self, name: str, seed: DataFrame | None = None) -> DataFrame:
        """Rows of ``name`` whose batch succeeded: the visible part of a store table."""
        ok = self.runs(seed).where(F.col("status") == "succeeded").select("batch_id")
        attempts = self.events().where(F.col("event") == "succeeded").groupBy("batch_id").agg(
            F.min_by("attempt_id", "event_at").alias("attempt_id"))
        rows = self._read(name, StructType([*TABLES[name].fields, ATTEMPT_FIELD]))
        return rows.join(attempts.join(ok, "batch_id", "left_semi"), ["batch_id", "attempt_id"], "left_semi").select(
            *[f.name for f in TABLES[name].fields])

    # -- writing ---------------------------------------------------------------------------

    def append_event(self, row: dict) -> None:
        values = [row.get(f.name) for f in EVENT_SCHEMA.fields]
        # One small file per event: the ledger is append-only.
        self.spark.createDataFrame([tuple(values)], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("runs"))

    def append_events(self, events: DataFrame) -> None:
        """Append many events at once; fields that they lack are null."""
        known = [F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields]
        events.select(*known).write.mode("append").parquet(self.path("runs"))

    def finish(self, row: dict) -> None:
        """Append the event that ends a run. Only a running batch may finish, and only counts that add up may succeed."""
        batch_id = row["batch_id"]
        state = ledger.fold_ledger(self.events().where(F.col("batch_id") == batch_id)).select("status").first()
        if state is None or state["status"] != "running":
            raise ValueError("only a running batch may finish")
        if row["event"] == "succeeded":
            extracted, *parts = (row.get(f"{kind}_count") for kind in ("extracted", "loaded", "duplicate", "rejected"))
            if None in (extracted, *parts) or min(parts) < 0 or extracted != sum(parts):
                raise ValueError("the counts of a succeeded run must add up")
        self.append_event(row)

    def write_batch(self, table: str, df: DataFrame, few_rows_per_batch: bool = False, attempt_id: str = "first") -> None:
        """Write one attempt's rows, replacing only the partitions of that attempt at the batches present in ``df``.

        ``few_rows_per_batch`` (rule results, snapshots) gathers each batch's
        rows into one task first, so each partition gets one file; large
        observation tables keep their spread instead.
        """
        schema = TABLES[table]
        ordered = df.select(*[F.col(f.name) if f.dataType == RECORD_SCHEMA else F.col(f.name).cast(f.dataType).alias(f.name)
                              for f in schema.fields], F.lit(attempt_id).alias("attempt_id"))
        if few_rows_per_batch:
            ordered = ordered.repartition("batch_id")
        (
            ordered.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "attempt_id")
            .parquet(self.path(table))
        )
