"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcehealth.session import shared_dir

#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def pinned(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later reads neither recompute it nor need its executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs``, all columns unchanged, without the rows whose id stands in the only column of ``ids``."""
    gone = ids.toDF("_gone_id")
    return docs.join(gone, docs[f"`{id_col}`"] == gone["_gone_id"], "left_anti")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``name`` that tells all rows apart, also those that repeat an id or have none.

    A column of that name is replaced; all others stay as they are.
    The numbers rise with the ids, and rows without an id come last.  They hold
    only for what is written from this table, not for a second evaluation.
    """
    text_hash, place = free_name(docs, "_text_hash"), free_name(docs, "_place")
    placed = docs.withColumns({text_hash: F.xxhash64(text_or_empty(text_col)), place: F.monotonically_increasing_id()})
    order = [F.col(f"`{id_col}`").asc_nulls_last(), F.col(text_hash).asc(), F.col(place).asc()]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop(text_hash, place)
    return ordered.withColumn(name, F.monotonically_increasing_id())


def total_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts; a scan that only adds up lengths."""
    return docs.agg(F.sum(F.octet_length(text_or_empty(text_col)))).first()[0] or 0
