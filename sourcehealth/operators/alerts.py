"""Day-over-day alerts and the SKU activity mart, by UTC date of the valid watermark.

Rows are first reduced to one row per day (or per day and status); the
day-to-day comparisons then run over that small daily table, whose size grows
with the number of days, not with the data.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.contract import Contract
from sourcehealth.functions.timetext import utc_date_of_text
from sourcehealth.operators._util import count_if, running

NULL_LABEL = "<NULL>"
COLUMNS_AT_A_TIME = 28
MEASURES = ["quantity", "original_price", "buyer_total_amount", "commission_fee", "escrow_amount"]


def _previous_day(days: DataFrame) -> DataFrame:
    # One row per day with data; the ordering window runs over days only.
    return days.select("sync_date", F.lag("sync_date").over(Window.orderBy("sync_date")).alias("previous_date"))


def status_drift_alerts(source: DataFrame) -> DataFrame:
    """Statuses that appear on a day but not the previous day with data ('new'), or the reverse ('vanished')."""
    day_status = (
        source.select(utc_date_of_text("synced_at").alias("sync_date"),
                      F.coalesce(F.col("order_status"), F.lit(NULL_LABEL)).alias("order_status"))
        .where(F.col("sync_date").isNotNull())
        .distinct()
    )
    pairs = _previous_day(day_status.select("sync_date").distinct()).where(F.col("previous_date").isNotNull())
    today = day_status.join(pairs, "sync_date")
    prev_status = day_status.select(F.col("sync_date").alias("previous_date"), "order_status")
    new = today.join(prev_status, ["previous_date", "order_status"], "left_anti").select(
        "sync_date", "order_status", F.lit("new").alias("change"), "previous_date"
    )
    cur_status = day_status.select("sync_date", F.col("order_status"))
    vanished = (
        pairs.join(prev_status, "previous_date")
        .join(cur_status, ["sync_date", "order_status"], "left_anti")
        .select("sync_date", "order_status", F.lit("vanished").alias("change"), "previous_date")
    )
    return new.unionByName(vanished)


def volume_anomaly_alerts(source: DataFrame, factor: float = 3.0) -> DataFrame:
    """Days whose row volume exceeds ``factor`` times the trailing seven-day mean, or falls below it divided by ``factor``."""
    daily = (
        source.select(utc_date_of_text("synced_at").alias("sync_date"))
        .where(F.col("sync_date").isNotNull())
        .groupBy("sync_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    span = daily.agg(F.min("sync_date").alias("lo"), F.max("sync_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sync_date"))
    filled = calendar.join(daily, "sync_date", "left").select(
        "sync_date", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
    trailing = Window.orderBy("sync_date").rowsBetween(-7, -1)
    scored = filled.select(
        "sync_date",
        "row_count",
        F.avg(F.col("row_count").cast("double")).over(trailing).alias("trailing_mean"),
        F.count(F.lit(1)).over(trailing).alias("history"),
    ).where(F.col("history") == 7)
    spike = F.col("row_count") > F.lit(factor) * F.col("trailing_mean")
    drop = F.col("row_count") < F.col("trailing_mean") / F.lit(factor)
    return scored.where(spike | drop).select(
        "sync_date", "row_count", "trailing_mean", F.when(spike, "spike").otherwise("drop").alias("direction")
    )


def null_rate_drift(source: DataFrame, contract: Contract, threshold: float = 0.05) -> DataFrame:
    """Columns whose share of nulls moves by more than ``threshold`` from the previous day with data."""
    day = utc_date_of_text(F.col(f"`{contract.watermark}`"))
    # A few columns at a time: every aggregate reads its own columns only, and its code stays small enough to be compiled.
    parts = []
    for columns in batched(contract.columns, COLUMNS_AT_A_TIME):
        daily = source.withColumn("sync_date", day).where(F.col("sync_date").isNotNull()).groupBy("sync_date").agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c.name}`")).alias(f"_{c.ordinal_position}") for c in columns])
        parts.append(daily.select("sync_date", F.col("rows").cast("decimal(18,0)").alias("rows"), F.inline(F.array(*[
            F.struct(F.lit(c.name).alias("column_name"), (F.col("rows") - F.col(f"_{c.ordinal_position}")).cast("decimal(18,0)").alias("nulls"))
            for c in columns]))))
    counts = reduce(DataFrame.unionByName, parts)
    prev = Window.partitionBy("column_name").orderBy("sync_date")
    n, rows, last_n, last_rows = F.col("nulls"), F.col("rows"), F.col("last_nulls"), F.col("last_rows")
    # The rates are compared as fractions of whole numbers, so that a move of exactly the threshold is not flagged.
    above, below = Fraction(str(threshold)).as_integer_ratio()
    moved = F.abs(n * last_rows - last_n * rows) * F.lit(below) > rows * last_rows * F.lit(above)
    return counts.withColumns({"last_nulls": F.lag("nulls").over(prev), "last_rows": F.lag("rows").over(prev)}).where(moved).select(
        "sync_date", "column_name", (n.cast("double") / rows.cast("double")).alias("null_rate"),
        (last_n.cast("double") / last_rows.cast("double")).alias("previous_rate"))


def numeric_range_drift(source: DataFrame, factor: float = 1) -> DataFrame:
    """Days on which a measure leaves the range of its seven latest earlier days by more than ``factor`` times that range.

    A measure's days are those with a value; the first seven are not judged.
    """
    daily = (
        source.select(utc_date_of_text("synced_at").alias("sync_date"), *[F.col(m).cast("decimal(18,2)").alias(m) for m in MEASURES])
        .where(F.col("sync_date").isNotNull()).groupBy("sync_date")
        .agg(*[f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("min", F.min), ("max", F.max))])
    )
    ranges = daily.select("sync_date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("column_name"), F.col(f"min_{m}").alias("min_value"), F.col(f"max_{m}").alias("max_value"))
        for m in MEASURES]))).where(F.col("min_value").isNotNull())
    week = Window.partitionBy("column_name").orderBy("sync_date").rowsBetween(-7, -1)
    judged = ranges.withColumns({
        "previous_min": F.min("min_value").over(week), "previous_max": F.max("max_value").over(week),
        "_days": F.count(F.lit(1)).over(week)}).where(F.col("_days") == 7)
    margin = (F.col("previous_max") - F.col("previous_min")) * F.lit(Decimal(str(factor)))
    return judged.withColumns({
        "above_range": F.col("max_value") - F.col("previous_max") > margin,
        "below_range": F.col("previous_min") - F.col("min_value") > margin}).where("above_range or below_range").drop("_days")


def sku_activity_mart(source: DataFrame) -> DataFrame:
    """Per item SKU and UTC sync day: rows, masked orders touched, cancelled rows and quantity."""
    return (
        source.select(utc_date_of_text("synced_at").alias("sync_date"), "item_sku", "order_sn", "order_status", "quantity")
        .where(F.col("sync_date").isNotNull())
        .groupBy("item_sku", "sync_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("order_sn").alias("distinct_order_sn_count"),
            count_if(F.col("order_status") == "CANCELLED").alias("cancelled_row_count"),
            F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("quantity_total"),
        )
    )


def amount_shape_drift(source: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per measure and sync day: how far its values have moved between the tenths of the month before (stability index).

    The nine bounds are exact: the values of a month are counted once each, and
    the counts summed in order of value, in ranges that separate tasks work on.
    Share of a bin, of the day or the month, is at least 0.0001.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("decimal(18,2)").alias("value")) for name in MEASURES])
    daily = source.select(utc_date_of_text("synced_at").alias("sync_date"), F.inline(cells)).where(
        "sync_date is not null and value is not null").groupBy("column_name", "sync_date", "value").agg(F.count(F.lit(1)).alias("n"))
    # A month is named by its first day, and serves the days of the next one.
    serves = F.add_months(F.trunc("sync_date", "month"), 1)
    monthly = daily.groupBy("column_name", serves.alias("month"), "value").agg(F.sum("n").alias("n"))
    month = ["column_name", "month"]
    totals = monthly.groupBy(*month).agg(F.sum("n").alias("total"))
    summed = running(monthly, "below", F.col("n"), month, F.floor(F.col("value") / 10_000), [F.col("value")])
    reached = F.expr("transform(sequence(1, 9), k -> if(below * 10 >= k * total, value, null))")
    bounds = summed.join(totals, month).select("column_name", "month", F.posexplode(reached).alias("k", "bound")).groupBy(
        *month).agg(*[F.min(F.when(F.col("k") == k, F.col("bound"))).alias(f"b{k}") for k in range(9)])

    def shares(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        # Bounds that fall together leave bins without values on both sides, which add nothing.
        bin_ = sum((F.col("value") > F.col(f"b{k}")).cast("int") for k in range(9))
        held = [F.greatest(F.sum(F.when(F.col("bin") == k, F.col("n")).otherwise(0)) / F.sum("n"), F.lit(0.0001)) for k in range(10)]
        return counts.join(bounds, month).withColumn("bin", bin_).groupBy(*keys).agg(
            F.sum("n").alias(f"{name}_count"), F.array(*held).alias(name))

    days = shares(daily.withColumn("month", F.trunc("sync_date", "month")), [*month, "sync_date"], "own")
    compared = days.join(shares(monthly, month, "reference"), month)
    index = F.aggregate(F.zip_with("own", "reference", lambda p, q: (p - q) * F.ln(p / q)), F.lit(0.0), lambda total, term: total + term)
    return compared.select("column_name", "sync_date", F.col("own_count").alias("value_count"), index.alias("stability_index"),
                           (index > threshold).alias("shifted"))
