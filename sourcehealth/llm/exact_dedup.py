"""Exact deduplication: one row stays of all whose texts are equal apart from white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcehealth.llm.common import SPACES, text_or_empty, without_ids


def leading_128_bits(sha256: Column) -> Column:
    return F.substring(sha256, 1, 32)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = leading_128_bits) -> DataFrame:
    """Per row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are grouped by a 128-bit content hash and, inside it, by their bytes,
    so that two texts with one hash stay apart.  Map tasks fold equal texts
    before the shuffle, hence a text that fills a third of the corpus arrives as
    one row per task.  Rows then look up their group by the full SHA-256, without
    their texts.

    Of equal texts the longest original stays (white space counts), then the
    smallest id.  A null text counts as empty, and all empty texts are equal.
    Rows that repeat an id and its text are judged alike.  A row without an id
    counts in its group and is never the one that stays, unless no row of the
    group has an id; its ``kept`` is then null.  An empty table gives no rows.
    """
    original = text_or_empty(text_col)
    body = F.translate(original, SPACES, "")
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.char_length(original).alias("chars"), body.alias("body"),
                       F.sha2(body, 256).alias("text_sha256"))
    longest_then_smallest = F.struct(F.col("doc_id").isNotNull(), F.col("chars"), -F.col("doc_id"))
    groups = (
        rows.groupBy(content_hash(F.col("text_sha256")).alias("content_hash"), "text_sha256", "body")
        .agg(F.max_by("doc_id", longest_then_smallest).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("text_sha256", "keep_id", "group_size")
    )
    return rows.select("doc_id", "text_sha256").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns unchanged, rows without an id kept.

    Rows go by their id, so ids must be unique; ``common.numbered`` gives such.
    """
    return without_ids(docs, exact_duplicates(docs, id_col, text_col).where("not kept").select("doc_id"), id_col)
