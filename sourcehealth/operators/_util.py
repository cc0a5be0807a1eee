"""Small helpers shared by operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_if(predicate: Column) -> Column:
    """Rows where ``predicate`` is true, as bigint; 0 (never null) on empty input."""
    return F.coalesce(F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def rows_from_struct_array(one_row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn a one-row aggregate into one output row per struct (a cheap unpivot)."""
    return one_row.select(F.inline(F.array(*structs)))


def merged_row(one_rows: Sequence[DataFrame]) -> DataFrame:
    """One row with the columns of several one-row aggregates."""
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_rows)
    return union.agg(*[F.max(name).alias(name) for name in union.columns])


def order_key(started_at: str = "extraction_started_at", batch_id: str = "batch_id") -> Column:
    """Run order: start time, then batch id; structs compare field by field."""
    return F.struct(F.col(started_at), F.col(batch_id))


def running(rows: DataFrame, name: str, value: Column, keys: Sequence[str], period: Column, order: Sequence[Column],
            fold: Callable[[Column], Column] = F.sum, join: Callable[[Column, Column], Column] = lambda before, own: before + own) -> DataFrame:
    """``rows`` with column ``name``: ``value`` folded over all rows of the same ``keys`` up to this one in ``order``.

    A window over one busy key would sort its whole history in one task.  So each
    period is folded by itself, and what came before it is added from one row per
    period.  ``period`` must rise with the order, and ``keys`` must not be null.  ``join``
    puts the fold of the periods before and that of the own period together.
    """
    marked = rows.withColumns({"_value": value, "_period": period})
    own = Window.partitionBy(*keys, "_period").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    before = marked.groupBy(*keys, "_period").agg(fold(F.col("_value")).alias("_whole")).select(
        *keys, "_period", fold(F.col("_whole")).over(earlier).alias("_before"))
    folded = marked.withColumn("_own", fold(F.col("_value")).over(own)).join(before, [*keys, "_period"])
    both = F.coalesce(join(F.col("_before"), F.col("_own")), "_own", "_before")
    return folded.withColumn(name, both).select(*rows.columns, name)
