"""Reports that follow runs and schemas through time."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.contract import METADATA_ATTRIBUTES, Contract
from sourcehealth.functions.timetext import utc_date
from sourcehealth.operators._util import running
from sourcehealth.operators.ledger import RUNNING
from sourcehealth.operators.schema import contract_metadata

RUN_TIMEOUT_MINUTES = 120


def concurrent_runs(states: DataFrame, timeout_minutes: int = RUN_TIMEOUT_MINUTES) -> DataFrame:
    """Per source, every unbroken stretch of time in which two or more of its runs were active, with their number and peak.

    ``states`` is one row per opened run.  A run that nothing closed counts as
    active until its timeout.  The starts and ends of all runs are summed in
    order of time, so no pair of runs is ever built.
    """
    stop = F.when(F.col("status") == RUNNING, F.col("started_at") + F.make_dt_interval(mins=F.lit(timeout_minutes))).otherwise(F.col("ended_at"))
    active = states.select("source_name", "started_at", stop.alias("stopped_at")).where("stopped_at > started_at")
    changes = active.select("source_name", F.inline(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stopped_at").alias("at"), F.lit(-1).alias("change")))))
    instants = changes.groupBy("source_name", "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"))
    day, order = utc_date("at"), [F.col("at")]
    counted = running(instants, "active", F.col("change"), ["source_name"], day, order)
    before = F.col("active") - F.col("change")
    crowded = counted.where((F.col("active") > 1) | (before > 1)).withColumn("opens", (F.col("active") > 1) & (before < 2))
    numbered = running(crowded, "stretch", F.col("opens").cast("long"), ["source_name"], day, order)
    return numbered.groupBy("source_name", "stretch").agg(
        F.min("at").alias("overlap_start"), F.max("at").alias("overlap_end"),
        F.sum(F.when(F.col("opens"), F.col("active")).when(F.col("active") > 1, F.col("started")).otherwise(0)).alias("run_count"),
        F.max("active").alias("peak_run_count")).drop("stretch")


def schema_at_run_start(runs: DataFrame, catalog: DataFrame, contract: Contract) -> DataFrame:
    """Per run: the latest capture of its source's schema at its start, ties to the greater capture id, and whether it kept the contract.

    Captures and runs are put in one order of time, and each run takes the last
    capture before it, so neither side is searched for every row of the other.
    """
    expected = F.broadcast(contract_metadata(catalog.sparkSession, contract).select(*[F.col(a).alias(f"e_{a}") for a in METADATA_ATTRIBUTES]))
    same = reduce(and_, [F.col(a).eqNullSafe(F.col(f"e_{a}")) for a in METADATA_ATTRIBUTES])
    width = len(contract.columns)
    # A contract column may match several rows of a capture, but every row matches one column at most.
    captures = catalog.join(expected, same, "left").groupBy("source_name", "capture_id").agg(
        F.max("captured_at").alias("captured_at"),
        ((F.count(F.lit(1)) == width) & (F.count_distinct("e_ordinal_position") == width)).alias("schema_kept"))
    nothing = F.lit(None)
    timeline = captures.select(
        "source_name", F.col("captured_at").alias("at"), F.struct("captured_at", "capture_id", "schema_kept").alias("capture"),
        nothing.cast("string").alias("batch_id"), nothing.cast("string").alias("status"),
    ).unionByName(runs.select("source_name", F.col("extraction_started_at").alias("at"), "batch_id", "status"), allowMissingColumns=True)
    # At the same instant captures come before runs, which alone have a batch id.
    found = running(timeline, "in_force", F.col("capture"), ["source_name"], utc_date("at"), [F.col("at"), F.col("batch_id").asc_nulls_first()],
                    F.max, F.greatest)
    return found.where("batch_id is not null").select(
        "batch_id", "source_name", "status", "in_force.capture_id", "in_force.captured_at", "in_force.schema_kept")
