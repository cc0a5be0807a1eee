"""Source profiles: counts and ranges only, never row values or sums of money.

Profiles that need only per-row predicates share one scan and one aggregate.
The grouped profiles (statuses, identifier groups, watermark density) shuffle
by their own key after a map-side partial count, so a hot key moves one row
per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import text_of_ticks, ticks_of_text, utc_date_of_text, valid_text_or_null
from sourcehealth.operators._util import count_if, merged_row

NULL_LABEL = "<NULL>"
MONEY_FIELDS = ["original_price", "buyer_total_amount", "commission_fee", "escrow_amount"]
LIFECYCLE_COLUMNS = ["create_time", "pay_time", "shipped_time", "completed_time", "update_time"]


def profile_volume(source: DataFrame) -> DataFrame:
    """Volume, exact identifier and time cardinalities, valid time ranges, rows synced before creation.

    Each cardinality is a distinct of one column, so no row is multiplied; times
    are compared as whole numbers, which aggregate without sorting.
    """
    distinct = {"pkId": "distinct_pk_id_count", "order_sn": "distinct_order_sn_count", "update_time": "distinct_update_time_count",
                "synced_at": "distinct_synced_at_count"}
    timed = source.select("update_time", "synced_at", ticks_of_text("create_time").alias("created"), ticks_of_text("synced_at").alias("synced"))
    plain = timed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(F.col("update_time").isNull()).alias("null_update_time_count"),
        count_if(F.col("synced_at").isNull()).alias("null_synced_at_count"),
        *[f(c).alias(f"{name}_{c}") for c in ("created", "synced") for name, f in (("min", F.min), ("max", F.max))],
        count_if(F.col("synced") < F.col("created")).alias("synced_before_create_count"),
    )
    counts = [source.select(c).distinct().agg(F.count(c).alias(name)) for c, name in distinct.items()]
    return merged_row([plain, *counts]).select(
        "total_rows", "distinct_pk_id_count", "distinct_order_sn_count", "null_update_time_count", "distinct_update_time_count",
        "null_synced_at_count", "distinct_synced_at_count",
        text_of_ticks("min_created").alias("min_create_time"), text_of_ticks("max_created").alias("max_create_time"),
        text_of_ticks("min_synced").alias("min_synced_at"), text_of_ticks("max_synced").alias("max_synced_at"),
        "synced_before_create_count",
    )


def completeness_counts() -> list[Column]:
    names = {
        "pkId": "null_pk_id_count", "order_sn": "null_order_sn_count", "order_status": "null_order_status_count",
        "create_time": "null_create_time_count", "quantity": "null_quantity_count",
        "item_sku": "null_item_sku_count", "synced_at": "null_synced_at_count",
    }
    return [F.count(F.lit(1)).alias("total_rows"), *[count_if(F.col(c).isNull()).alias(alias) for c, alias in names.items()]]


def profile_completeness(source: DataFrame) -> DataFrame:
    """Row count and null counts of the seven required fields (empty text is not null)."""
    return source.agg(*completeness_counts())


def numeric_ranges() -> list[Column]:
    short = {"original_price": "original_price", "buyer_total_amount": "buyer_total", "commission_fee": "commission_fee",
             "escrow_amount": "escrow_amount"}
    ranges = [F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity")]
    for c in MONEY_FIELDS:
        ranges += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    counts = [count_if(F.col("quantity") <= 0).alias("nonpositive_quantity_count")]
    counts += [count_if(F.col(c) < 0).alias(f"negative_{short[c]}_count") for c in MONEY_FIELDS]
    return ranges + counts


def profile_numeric_ranges(source: DataFrame) -> DataFrame:
    """Min, max and anomaly counts of quantity and four money measures; money is never summed."""
    return source.agg(*numeric_ranges())


def profile_status_distribution(source: DataFrame) -> DataFrame:
    """Rows per exact status, most frequent first, then by status; null is shown as <NULL>, apart from a stored text <NULL>."""
    counted = source.groupBy("order_status").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.withColumn("order_status", F.coalesce("order_status", F.lit(NULL_LABEL))).orderBy(F.desc("row_count"), "order_status")


def lifecycle_counts() -> list[Column]:
    t = {c: valid_text_or_null(c) for c in LIFECYCLE_COLUMNS}
    return [
        count_if(t["pay_time"] < t["create_time"]).alias("pay_before_create_count"),
        count_if(t["shipped_time"] < t["pay_time"]).alias("shipped_before_pay_count"),
        count_if(t["completed_time"] < t["shipped_time"]).alias("completed_before_shipped_count"),
        count_if(t["update_time"] < t["create_time"]).alias("update_before_create_count"),
    ]


def profile_lifecycle(source: DataFrame) -> DataFrame:
    """Rows whose lifecycle times run backwards; pairs with a null or invalid side are skipped."""
    return source.agg(*lifecycle_counts())


def _identifier_groups(source: DataFrame, column: str) -> DataFrame:
    groups = source.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        count_if(F.col("n") > 1).alias("duplicated_value_count"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_duplicated_groups"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("largest_group_size"),
    ).select(F.lit(column).alias("identifier_name"), "*")


def profile_identifier_groups(source: DataFrame) -> DataFrame:
    """Per identifier: repeated values, rows they cover and the largest group; no value is output."""
    return _identifier_groups(source, "pkId").unionByName(_identifier_groups(source, "order_sn"))


def profile_watermark_density(source: DataFrame) -> DataFrame:
    """Rows per watermark text: distinct values and the least, greatest and mean rows per value."""
    groups = source.where(F.col("synced_at").isNotNull()).groupBy("synced_at").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.count(F.lit(1)).alias("distinct_synced_at_count"),
        F.min("n").alias("min_rows_per_synced_at"),
        F.max("n").alias("max_rows_per_synced_at"),
        # Exact mean as a decimal, rounded half up to 4 places.
        F.round(F.sum(F.col("n").cast("decimal(38,0)")) / F.count(F.lit(1)).cast("decimal(20,0)"), 4)
        .cast("decimal(38,4)")
        .alias("avg_rows_per_synced_at"),
    )


def approx_profile_volume(source: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct identifier and watermark texts.

    Sketches merge map-side, so the cost is one pass and a few kilobytes per
    task whatever the cardinality.  A 1.5% target error (8,192 registers) puts
    the 5% bound beyond four standard errors, at a third of the cost of 1%.
    """
    cols = {"pkId": "approx_distinct_pk_id", "order_sn": "approx_distinct_order_sn",
            "user_id": "approx_distinct_user_id", "synced_at": "approx_distinct_synced_at"}
    return source.select(*cols).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.approx_count_distinct(c, relative_error).cast("bigint").alias(alias) for c, alias in cols.items()],
    )


def daily_profile_history(source: DataFrame) -> DataFrame:
    """A profile per UTC sync day (rows with a null or invalid watermark belong to no day)."""
    day = utc_date_of_text("synced_at")
    shipped, paid = valid_text_or_null("shipped_time"), valid_text_or_null("pay_time")
    return (
        source.select(day.alias("sync_date"), "pkId", "update_time", "escrow_amount", "order_status",
                      shipped.alias("shipped"), paid.alias("paid"))
        .where(F.col("sync_date").isNotNull())
        .groupBy("sync_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("pkId").alias("distinct_pk_id_count"),
            count_if(F.col("update_time").isNull()).alias("null_update_time_count"),
            count_if(F.col("escrow_amount") < 0).alias("negative_escrow_count"),
            count_if(F.col("shipped") < F.col("paid")).alias("shipped_before_pay_count"),
            F.count_distinct("order_status").alias("distinct_status_count"),
        )
    )


def status_drilldown(source: DataFrame) -> DataFrame:
    """Rows and distinct shops by sync day, country and status, at all eight levels from single combinations to the grand total.

    Rows are counted per shop first, so the levels are built from the counts.  A
    null that was found in the source is told from a total by the ``by_`` columns.
    """
    levels = {"sync_date": "by_date", "country": "by_country", "order_status": "by_status"}
    counted = source.select(utc_date_of_text("synced_at").alias("sync_date"), "country", "order_status", "shop_id").groupBy(
        *levels, "shop_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.cube(*levels).agg(
        *[(F.grouping(column) == 0).alias(name) for column, name in levels.items()],
        F.sum("n").alias("row_count"), F.count_distinct("shop_id").alias("distinct_shop_count"))
