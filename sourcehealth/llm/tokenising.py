"""Byte-level BPE encoding of whole texts, long ones in parallel, and decoding."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.llm.common import pinned, text_or_empty

#: The split pattern of the byte-level vocabularies that this module reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_split = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def _table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder, built once in each Python worker."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_table(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _table(ranks).items()}


def boundaries(text: str) -> list[int]:
    """Where pre-tokens begin. Close to the end of a cut text, the last may differ from those of the whole text."""
    return [match.start() for match in _split.finditer(text)]


class ByteBpe:
    """A byte-level BPE vocabulary from the bytes of a ``.tiktoken`` rank file (a base64 token and its rank a line)."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks

    def encode(self, docs: DataFrame, chunk_chars: int = 65_536, overlap_chars: int = 2_048, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
        """Per row: ``doc_id, ids`` (token ids as little-endian unsigned 32-bit numbers in a binary).

        Texts of up to ``chunk_chars`` are encoded as they are. Longer ones are
        cut into overlapping chunks, which are split into pre-tokens in parallel.
        Where two neighbours first agree on a pre-token's beginning inside their
        overlap, they agree from there on, so the text is cut there and its pieces
        are encoded by themselves. Neighbours that never agree stay in one piece.
        A null text counts as empty and has no tokens; repeated rows, and rows
        without an id, are encoded like any other.
        """
        rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_or_empty(text_col).alias("text"))
        encoded = self._encoder()
        short = rows.where(F.char_length("text") <= chunk_chars).select("doc_id", encoded("text").alias("ids"))
        long = pinned(rows.where(F.char_length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id()))
        pieces = self._pieces(long, chunk_chars, overlap_chars)
        whole = pieces.select("row", "doc_id", "start", encoded("piece").alias("ids")).groupBy("row", "doc_id").agg(
            F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("parts"))
        joined = F.unhex(F.array_join(F.transform("parts", lambda part: F.hex(part["ids"])), ""))
        return short.union(whole.select("doc_id", joined.alias("ids")))

    def _pieces(self, long: DataFrame, chunk: int, overlap: int) -> DataFrame:
        """``row, doc_id, start, piece`` of the long texts, cut where the pre-tokens of neighbouring chunks meet."""

        @F.arrow_udf("array<int>")
        def begins(texts: pa.Array) -> pa.Array:
            return pa.array([[at for at in boundaries(text.as_py()) if at < overlap or at >= chunk] for text in texts], pa.list_(pa.int32()))

        chunks = long.select("row", F.explode(F.sequence(F.lit(0), F.expr(f"int((char_length(text) - 1) div {chunk})"))).alias("k"), "text")
        split = chunks.select("row", "k", F.substring("text", F.col("k") * chunk + 1, F.lit(chunk + overlap)).alias("part")).repartition(
            "row", "k").select("row", "k", begins("part").alias("begins"))
        after = F.lead("begins").over(Window.partitionBy("row").orderBy("k"))
        meets = F.array_min(F.array_intersect(F.transform("begins", lambda at: at - chunk), after))
        cuts = split.select("row", ((F.col("k") + 1) * chunk + meets).alias("cut")).groupBy("row").agg(
            F.sort_array(F.collect_list("cut")).alias("cuts"))
        edges = F.array_distinct(F.concat(F.array(F.lit(0)), "cuts", F.array(F.char_length("text"))))
        cut = long.join(cuts, "row").withColumn("edges", edges)
        spans = cut.select("row", "doc_id", "text", F.explode(F.arrays_zip(
            F.expr("slice(edges, 1, size(edges) - 1)").alias("start"), F.expr("slice(edges, 2, size(edges) - 1)").alias("stop"))).alias("span"))
        return spans.select("row", "doc_id", "span.start", F.expr("substring(text, span.start + 1, span.stop - span.start)").alias("piece"))

    def _encoder(self):
        shared = self.ranks

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _encoding(shared)
            for texts in batches:
                yield pa.array((np.array(vocabulary.encode_ordinary(text.as_py()), dtype="<u4").tobytes() for text in texts), pa.binary())

        return encoded

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for."""
        shared = self.ranks

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = _token_bytes(shared).__getitem__
            for packed in batches:
                yield pa.array((b"".join(map(token, np.frombuffer(own.as_py(), dtype="<u4").tolist())) for own in packed), pa.binary())

        return decoded(ids)
