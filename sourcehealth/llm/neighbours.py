"""Approximate nearest neighbours by cross-polytope hashing with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.llm.common import pinned

#: Vectors of one bucket that one group compares; a fuller bucket is split into blocks.
BLOCK_ROWS = 50_000
ROUNDS = 3


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths; the width is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, width // (2 * half), 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(count, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector after the table's pseudo-rotation, the nearest first."""
    count, size = vectors.shape
    width = 1 << max(0, size - 1).bit_length()
    turned = np.zeros((count, width))
    turned[:, :size] = vectors
    signs = np.random.default_rng(table).choice((-1.0, 1.0), (ROUNDS, width))
    for own in signs:
        turned = hadamard(turned * own)
    return np.argsort(np.concatenate((-turned, turned), axis=1), axis=1, kind="stable")[:, :probes]


def _hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """``id, vector, place``: one row for each table and probe; a place is a table and a signed axis."""

    @F.pandas_udf("array<struct<table: int, axis: int>>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            data = np.array(batch.tolist(), dtype=np.float64)
            data /= np.abs(data).max(axis=1, keepdims=True)
            axes = [nearest_axes(data, table, probes).tolist() for table in range(tables)]
            yield pd.Series([[{"table": t, "axis": axis} for t in range(tables) for axis in axes[t][i]] for i in range(len(data))])

    return vectors.select("id", "vector", F.explode(places("vector")).alias("place")).select("id", "vector", "place.*")


def _reranked(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each of its queries, by distances in double precision."""
    found = []
    if len(rows) and len(queries):
        ids, vectors = rows["id"].to_numpy(), np.array(rows["vector"].tolist(), dtype=np.float64)
        lengths = (vectors * vectors).sum(axis=1)
        for query_id, query in zip(queries["id"].tolist(), queries["vector"], strict=True):
            query = np.asarray(query, dtype=np.float64)
            rough = lengths - 2 * (vectors @ query)
            rough[ids == query_id] = np.inf
            # The quick form is exact to rounding only, so all that may belong to the k nearest are measured properly.
            limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
            near = np.flatnonzero((rough <= limit + 1e-9 * (1 + lengths.max() + query @ query)) & (ids != query_id))
            distances = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distances))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": distances[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _found(vectors: DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    placed = _hashed(vectors, tables, 1)
    # At most one row for each table and signed axis.
    blocks = pinned(placed.groupBy("table", "axis").agg((1 + F.floor(F.count(F.lit(1)) / BLOCK_ROWS)).cast("int").alias("blocks")))
    rows = placed.join(F.broadcast(blocks), ["table", "axis"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    asked = _hashed(queries, tables, probes).join(F.broadcast(blocks), ["table", "axis"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["table", "axis", "block"]
    near = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        lambda left, right: _reranked(left, right, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.distinct().withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10, tables: int = 4, probes: int = 32,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` nearest by Euclidean distance, ties to the smaller id.

    Each table turns the vectors by a pseudo-rotation and stores them under the
    nearest signed axis; a query looks under its ``probes`` nearest axes in every
    table, and what it finds there is measured exactly. The hash goes by
    direction, so it suits vectors of like length. More tables or probes find
    more; a query that finds fewer than ``k`` is compared with every row.

    Vectors that are null, zero, or hold a null or a non-finite component take no
    part, nor do those whose number of components is not the most common one. A
    row is never its own neighbour; repeated rows count once.
    """
    vector = F.col("vector")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector")).where(
            "id is not null and vector is not null").where(usable)

    rows, asked = clean(embeddings), clean(queries)
    widest = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = widest["size"] if widest else 0
    rows, asked = rows.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    found = pinned(_found(rows, asked, k, tables, probes))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = pinned(asked.join(full, "id", "left_anti"))
    if not short.isEmpty():
        every_axis = 2 << max(0, size - 1).bit_length()
        found = found.join(full, found["query_id"] == full["id"], "left_semi").union(_found(rows, short, k, 1, every_axis))
    return found.select("query_id", "rank", "vec_id", "score")
