"""Shards of equal row counts in which rows with like metadata lie together, for pruning by several columns at once."""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.llm.common import text_or_empty

#: Each dimension has 2**BITS steps.
BITS = 4
#: Parts of a curve cell, so that a cell that holds much of the table is numbered by many tasks.
PARTS = 256


def hilbert_index(point: tuple[int, ...], bits: int = BITS) -> int:
    """The position of a point on the Hilbert curve that fills a cube of ``2**bits`` steps a side."""
    x = list(point)
    high = 1 << (bits - 1)
    step = high
    while step > 1:
        for i in range(len(x)):
            if x[i] & step:
                x[0] ^= step - 1
            else:
                swap = (x[0] ^ x[i]) & (step - 1)
                x[0] ^= swap
                x[i] ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, step = 0, high
    while step > 1:
        if x[-1] & step:
            turn ^= step - 1
        step >>= 1
    index = 0
    for bit in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | (value ^ turn) >> bit & 1
    return index


def hilbert_position(dimensions: list[Column]) -> Column:
    """The curve position of columns that hold whole numbers from 0 to ``2**BITS - 1``; looked up in a constant table."""
    side, n = 1 << BITS, len(dimensions)
    curve = " ".join(str(hilbert_index(tuple(cell // side**i % side for i in range(n)))) for cell in range(side**n))
    cell = sum((d.cast("int") * side**i for i, d in enumerate(dimensions)), F.lit(0))
    return F.element_at(F.split(F.lit(curve), " ").cast("array<int>"), cell + 1)


def _sort_number(value: Column, shared: int) -> Column:
    """The 7 UTF-8 bytes that follow the first ``shared`` ones, as a number that sorts like the text."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(value, "UTF-8"), shared + 1, 7)), 14, "0"), 16, 10).cast("long")


def quantised(docs: DataFrame, categories: list[str]) -> list[Column]:
    """Text columns as steps from 0 to ``2**BITS - 1`` that keep the order of the values and hold like numbers of rows.

    So the least and greatest value of a run lie close together. A null counts as
    empty. Texts are told apart by the bytes after the beginning that all of them
    share. Only the limits of the steps, estimated over all rows, reach Spark's driver.
    """
    texts = [text_or_empty(name) for name in categories]
    ends = docs.agg(*[bound(text) for text in texts for bound in (F.min, F.max)]).first()
    shared = [len(commonprefix([(low or "").encode(), (high or "").encode()])) for low, high in zip(ends[::2], ends[1::2], strict=True)]
    numbers = [*map(_sort_number, texts, shared)]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    limits = docs.agg(*[F.percentile_approx(number, shares, 10_000) for number in numbers]).first()
    return [sum(((number > limit).cast("int") for limit in own or []), F.lit(0)) for number, own in zip(numbers, limits, strict=True)]


def magnitude(size: Column) -> Column:
    """A step for a size of at least 1: its binary order of magnitude."""
    return F.least(F.floor(F.log2(size)), F.lit((1 << BITS) - 1))


def stored_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text and 16 for the row; a null text has none."""
    return (F.octet_length(text_or_empty(text_col)) + 16).cast("long")


def hilbert_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard); columns of those names are replaced.

    Languages and sources by rank and sizes by magnitude are put along a Hilbert
    curve through the three, which is cut into runs whose row counts differ by
    one at most. The order is made from counts per cell and numbers inside small
    parts of cells; no task sees more than one part, and only the counts of at
    most 4,096 cells are summed in one place. Nulls count as a value, in the id
    too; repeated rows get slots of their own; fewer rows than shards leave some
    shards empty.
    """
    key = F.col(f"`{id_col}`")
    placed = docs.drop("shard", "slot").withColumns({
        "_cell": hilbert_position([*quantised(docs, [lang_col, source_col]), magnitude(stored_size(text_col))]),
        "_part": F.pmod(F.xxhash64(key), F.lit(PARTS)),
    })
    counts = placed.groupBy("_cell", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.groupBy("_cell").agg(F.sum("_n").alias("_n")).select(
        "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_cell_start"),
        F.sum("_n").over(Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_rows"))
    earlier = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_part_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n").join(cells, "_cell")
    numbered = placed.withColumn("_number", F.row_number().over(Window.partitionBy("_cell", "_part").orderBy(key)) - 1)
    position = numbered.join(starts, ["_cell", "_part"]).withColumn("_at", F.col("_cell_start") + F.col("_part_start") + F.col("_number"))
    return position.withColumn("shard", F.expr(f"int(_at * {shards} div _rows)")).withColumn(
        "slot", F.expr(f"_at - (shard * _rows + {shards - 1}) div {shards}")).select(
        *[F.col(f"`{name}`") for name in docs.columns if name not in ("shard", "slot")], "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in slot order over files of even size."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
