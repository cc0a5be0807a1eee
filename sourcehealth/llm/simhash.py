"""Near-duplicate detection by SimHash fingerprints, searched with covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.llm.common import pinned, text_or_empty, without_ids
from sourcehealth.llm.components import connected_components

BITS = 64
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 100_000


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    total = max(len(words) - shingle_words + 1, 1) if words else 0
    ones = np.zeros(BITS, dtype=np.int64)
    for first in range(0, total, BLOCK):
        part = words[first : first + BLOCK + shingle_words - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(word) + 1 for word in part]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        lead = min(shingle_words, len(part)) - 1
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts.tolist(), ends[lead:].tolist(), strict=False)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of every row's whole text; a null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), fingerprint(text_or_empty(text_col)).alias("fingerprint"))


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that any two numbers that differ in at most ``max_bits`` bits are equal under one of them.

    Every bit position gets a non-zero code of ``max_bits + 1`` binary digits,
    and each non-zero code word v gives a mask: the positions whose code has an
    odd overlap with v.  The codes of at most ``max_bits`` positions never span
    the whole space, so some v has an even overlap with them all, and its mask
    leaves them out.
    """
    words = range(1, 2 ** (max_bits + 1))
    return [sum(1 << bit for bit in range(BITS) if (words[bit % len(words)] & v).bit_count() % 2) for v in words]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def fingerprint_links(points: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that join all ``points`` (``fingerprint``, ``first_id``) at up to ``max_bits`` differing bits.

    The covering masks send each fingerprint to one bucket per mask.  Inside the
    buckets with company, every fingerprint also names the numbers within half
    the distance that differ outside the mask: two fingerprints are near enough
    exactly if they name a common number.  So a bucket costs work in proportion
    to its size, never to its pairs, and at most a ball's worth of fingerprints
    can name one number.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    masks = covering_masks(max_bits)
    flips = [[_signed(sum(1 << bit for bit in bits)) for n in range(max_bits // 2 + 1)
              for bits in combinations([bit for bit in range(BITS) if not mask >> bit & 1], n)] for mask in masks]
    tables = F.array(*[F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bucket"))
                       for k, mask in enumerate(masks)])
    placed = points.select("fingerprint", "first_id", F.inline(tables))
    shared = placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    near = F.element_at(F.lit(flips), F.col("table") + 1)
    named = placed.join(shared, ["table", "bucket"], "left_semi").select("fingerprint", "first_id", F.explode(near).alias("flip"))
    return (
        named.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("number"))
        .agg(F.collect_set("first_id").alias("ids")).where(F.size("ids") > 1)
        .select(F.explode("ids").alias("a"), F.array_min("ids").alias("b"))
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, fingerprint`` (signed 64-bit) and ``component_id``, the smallest id reachable over links.

    Fingerprints link at up to ``max_bits`` (0, 2 or 4) differing bits.  Copies
    share a fingerprint and enter the search once.  A text of fewer words than a
    shingle is its own shingle; texts without words have fingerprint zero and
    link like any other.  Rows without an id are left out; repeated ids are
    reported as often as they occur.
    """
    marked = pinned(fingerprints(docs.where(F.col(f"`{id_col}`").isNotNull()), shingle_words, id_col, text_col))
    points = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(fingerprint_links(points, max_bits))
    named = points.join(joined, points["first_id"] == joined["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each group of near-duplicates; columns unchanged, rows without an id kept.

    Rows go by their id, so ids must be unique; ``common.numbered`` gives such.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    return without_ids(docs, found.where("doc_id <> component_id").select("doc_id"), id_col)
