"""Window coverage: which source rows some committed extraction window has read, and which none has.

Late rows older than the overlap, and gaps between windows, leave rows that no
run ever reads.  This is a range join of rows to windows, done without a
nested-loop join:

1. a source's committed windows are merged into disjoint islands (a running
   maximum over the ledger, which has one row per run);
2. each island is cut into the UTC days it spans;
3. rows join the pieces on their day (an equi-join, so AQE can split a hot
   day), then keep the match only if the row's time lies inside it.

Islands are disjoint, so a row matches at most one piece and nothing fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import utc_date, utc_timestamp_from_text


def committed_islands(runs: DataFrame, source_name: str) -> DataFrame:
    """Disjoint [start, end] intervals covered by the source's succeeded runs' windows."""
    windows = runs.where(
        (F.col("source_name") == source_name) & (F.col("status") == "succeeded")
        & F.col("overlap_start_synced_at").isNotNull() & F.col("extraction_end_synced_at").isNotNull()
    ).select(F.col("overlap_start_synced_at").alias("lo"), F.col("extraction_end_synced_at").alias("hi"), "batch_id")
    by_start = Window.orderBy("lo", "hi", "batch_id")
    reach = F.max("hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = windows.withColumn("new_island", F.coalesce(F.col("lo") > reach, F.lit(True)))
    numbered = starts.withColumn("island", F.sum(F.col("new_island").cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def window_coverage(source: DataFrame, runs: DataFrame, source_name: str, watermark: str = "synced_at") -> DataFrame:
    """Per UTC sync day: rows with a valid event time, rows inside a committed window, rows never read."""
    islands = committed_islands(runs, source_name)
    pieces = islands.select(
        F.col("lo").alias("piece_lo"), F.col("hi").alias("piece_hi"),
        F.explode(F.sequence(utc_date("lo"), utc_date("hi"))).alias("piece_date"),
    )
    rows = (
        source.select(utc_timestamp_from_text(F.col(f"`{watermark}`")).alias("t"))
        .where(F.col("t").isNotNull())
        .withColumn("sync_date", utc_date("t"))
    )
    totals = rows.groupBy("sync_date").agg(F.count(F.lit(1)).alias("row_count"))
    # A semi-join emits each row at most once, however many pieces share its day.
    inside = rows.join(
        pieces,
        (F.col("sync_date") == F.col("piece_date")) & F.col("t").between(F.col("piece_lo"), F.col("piece_hi")),
        "left_semi",
    )
    covered = inside.groupBy("sync_date").agg(F.count(F.lit(1)).alias("covered_rows"))
    joined = totals.join(covered, "sync_date", "left")
    covered_rows = F.coalesce(F.col("covered_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "sync_date", "row_count", covered_rows.alias("covered_rows"),
        (F.col("row_count") - covered_rows).alias("unread_rows"),
    )
