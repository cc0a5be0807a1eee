"""Stored profiles of single days that add up to profiles of any range of days.

Distinct counts and medians of days cannot be added. Each day's profile thus
keeps sketches: HyperLogLog for distinct values and KLL for the distribution of
amounts, some tens of kilobytes a day however many rows it has. Merging the
sketches of a range gives the same estimates as one sketch of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import utc_date_of_text

IDENTIFIERS = {"pkId": "pk_id", "order_sn": "order_sn", "user_id": "user_id"}
#: Standard error of a distinct count: about 0.8 %.
REGISTERS_LOG2 = 14
#: Error of a median's rank: about half a percent of the values.
QUANTILE_ITEMS = 800


def store_day_profiles(source: DataFrame, path: str) -> None:
    """Profile every sync day in ``source`` and store it, in place of an older profile of the same day.

    Rows without a valid sync time belong to no day.  To bring in late rows, pass
    all rows of the days that they touch.
    """
    profiles = source.select(utc_date_of_text("synced_at").alias("sync_date"), *IDENTIFIERS, "buyer_total_amount").where(
        "sync_date is not null").groupBy("sync_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        # The sketch skips empty texts, so each value gets a character in front.
        *[F.hll_sketch_agg(F.concat(F.lit("="), column), REGISTERS_LOG2).alias(name) for column, name in IDENTIFIERS.items()],
        F.kll_sketch_agg_double(F.col("buyer_total_amount").cast("double"), QUANTILE_ITEMS).alias("amount"))
    profiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sync_date").parquet(path)


def range_profile(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One merged profile for each combination of ``keys``: the row count, distinct estimates and the estimated median amount."""
    merged = profiles.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_distinct_{name}") for name in IDENTIFIERS.values()],
        F.kll_merge_agg_double("amount").alias("amount"))
    median = F.when(F.kll_sketch_get_n_double("amount") > 0, F.kll_sketch_get_quantile_double("amount", F.lit(0.5)))
    return merged.withColumn("approx_median_amount", median).drop("amount")


def rolling_profile(profiles: DataFrame, window_days: Sequence[int] = (7, 28)) -> DataFrame:
    """Per stored day and window length: the profile of the calendar days that end with it."""
    ends = profiles.select(F.col("sync_date").alias("last_day"))
    windows = profiles.select("*", F.explode(F.array(*[F.lit(days) for days in window_days])).alias("window_days")).withColumn(
        "last_day", F.explode(F.expr("sequence(sync_date, date_add(sync_date, window_days - 1))")))
    found = range_profile(windows.join(ends, "last_day", "left_semi"), ["last_day", "window_days"])
    return found.withColumnRenamed("last_day", "sync_date")
