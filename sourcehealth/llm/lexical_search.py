"""Ranked lexical search of a query set over all documents, with posting lists blocked by document similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.llm.common import pinned, text_or_empty

#: Letters, digits and all non-ASCII bytes stay, A-Z in lower case; every other ASCII character separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Text split at a time, which bounds the memory that a very long document takes.
PIECE_BYTES = 1 << 20
#: Postings that are indexed together, such indexes that a task makes one after another, and documents in a block on average.
SEGMENT_POSTINGS = 500_000
TASK_SEGMENTS = 4
BLOCK_DOCS = 64
#: Cells of the table in which summaries are made.
SUMMARY_CELLS = 4_000_000
#: Directions onto which documents are projected to compare them.
SKETCH_SIZE = 16
#: Query text that one pass over the documents answers; the terms of a pass reach every task.
PASS_CHARS = 4_000_000

SEGMENT = "docs long, terms long, ids binary, sizes binary, firsts binary, postings binary, counts binary"
FOUND = "item int, doc_id long, score long"


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    data = text.encode("utf-8", "replace").translate(TERM_BYTES)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + PIECE_BYTES)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def _segments(batches: Iterator[pd.DataFrame], vocabulary: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Documents as counts of the vocabulary's terms, many in one row; those without any only add to the totals."""
    width = len(vocabulary)
    ids, sizes, postings, counts = [], [], [], []
    own: list[int] = []
    held = docs = total = 0

    def folded() -> None:
        keys, repeats = np.unique(np.array(own, dtype=np.int64), return_counts=True)
        postings.append(keys)
        counts.append(repeats)
        own.clear()

    def sent() -> pd.DataFrame:
        keys, repeats = (np.concatenate([np.empty(0, dtype=np.int64), *parts]) for parts in (postings, counts))
        firsts = np.searchsorted(keys, np.arange(len(ids)) * width)
        row = (docs, total, *(np.array(values, dtype=np.int64).tobytes() for values in (ids, sizes, firsts)),
               (keys % width).astype(np.int32).tobytes(), repeats.astype(np.int64).tobytes())
        return pd.DataFrame([row], columns=["docs", "terms", "ids", "sizes", "firsts", "postings", "counts"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
            size, base, before = 0, len(ids) * width, len(own)
            for terms in terms_of(text):
                size += len(terms)
                own.extend([base + term for term in map(vocabulary.get, terms) if term is not None])
            docs, total = docs + (size > 0), total + size
            if len(own) > before:
                ids.append(doc_id)
                sizes.append(size)
            if len(own) > SEGMENT_POSTINGS // 4:
                folded()
                held += len(postings[-1])
                if held > SEGMENT_POSTINGS:
                    yield sent()
                    held = docs = total = 0
                    for values in (ids, sizes, postings, counts):
                        values.clear()
    folded()
    yield sent()


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges one after another, and where each range begins among them."""
    sizes = stops - starts
    begins = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - begins, sizes), begins


class _Index:
    """Posting lists of one segment. A list is cut into blocks when a query first opens it."""

    def __init__(self, ids: np.ndarray, firsts: np.ndarray, postings: np.ndarray, impacts: np.ndarray, width: int):
        self.ids, self.firsts, self.postings, self.impacts, self.width = ids, firsts, postings, impacts, width
        self.stops = np.append(firsts[1:], len(postings))
        order = np.argsort(postings, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), self.stops - firsts)[order]
        self.lists = np.concatenate(([0], np.cumsum(np.bincount(postings, minlength=width))))
        self.best = np.zeros(width, dtype=np.int64)
        np.maximum.at(self.best, postings, impacts)
        signs = np.random.default_rng(1).choice(np.array([-1.0, 1.0], dtype=np.float32), (SKETCH_SIZE, width))
        sketches = np.stack([np.add.reduceat(impacts * row[postings], firsts) for row in signs], axis=1)
        self.sketches = (sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)).astype(np.float32)
        self.blocks: dict[int, tuple] = {}

    def _summarised(self, docs: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The terms in each block, their greatest impacts, and where each block begins among them."""
        held, most, sizes = [], [], []
        together = max(1, SUMMARY_CELLS // self.width)
        for first in range(0, label[-1] + 1, together):
            a, b = np.searchsorted(label, (first, first + together))
            cells = np.zeros((label[b - 1] + 1 - first, self.width), dtype=np.int64)
            picks, _ = _ranges(self.firsts[docs[a:b]], self.stops[docs[a:b]])
            rows = np.repeat((label[a:b] - first) * self.width, self.stops[docs[a:b]] - self.firsts[docs[a:b]])
            np.maximum.at(cells.ravel(), rows + self.postings[picks], self.impacts[picks])
            blocks, terms = np.nonzero(cells)
            held.append(terms.astype(np.int32))
            most.append(cells[blocks, terms])
            sizes.append(np.bincount(blocks, minlength=len(cells)))
        stops = np.cumsum(np.concatenate(sizes))
        return np.concatenate(held), np.concatenate(most), np.append(0, stops[:-1])

    def blocked(self, term: int) -> tuple:
        """The term's documents by block, the blocks' bounds and smallest ids, and the summaries: each term's greatest impact."""
        if term not in self.blocks:
            docs = self.holders[self.lists[term] : self.lists[term + 1]]
            label = np.zeros(len(docs), dtype=np.int64)
            if len(docs) > BLOCK_DOCS:
                centres = self.sketches[docs[::BLOCK_DOCS]]
                label = np.argmax(self.sketches[docs] @ centres.T, axis=1)
                order = np.argsort(label, kind="stable")
                docs, label = docs[order], np.unique(label[order], return_inverse=True)[1]
            bounds = np.searchsorted(label, np.arange(label[-1] + 2))
            held, most, summaries = self._summarised(docs, label)
            self.blocks[term] = docs, bounds, np.minimum.reduceat(self.ids[docs], bounds[:-1]), held, most, summaries
        return self.blocks[term]

    def improve(self, terms: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` highest scores and their ids among ``best`` and this segment's documents.

        Lists are opened from the most telling term on.  Documents not met by then
        hold only the terms left, so the search ends when these cannot reach the
        last place.  A block is skipped only if its summary proves that it holds
        nothing better: a lower score, or an equal one with no smaller id.
        """
        terms = terms[self.best[terms] > 0]
        terms = terms[np.argsort(-self.best[terms], kind="stable")]
        left = np.cumsum(self.best[terms][::-1])[::-1]
        wanted = np.zeros(self.width, dtype=bool)
        wanted[terms] = True
        met = np.zeros(len(self.ids), dtype=bool)
        scores, ids = best
        for term, reachable in zip(terms.tolist(), left.tolist(), strict=True):
            last, last_id = (scores[-1], ids[-1]) if len(ids) == top else (0, -1)
            if reachable < last:
                break
            docs, bounds, least, held, most, summaries = self.blocked(term)
            bound = np.add.reduceat(np.where(wanted[held], most, 0), summaries)
            opened = np.flatnonzero((bound > last) | (bound == last) & (least < last_id))
            docs = docs[_ranges(bounds[opened], bounds[opened + 1])[0]]
            docs = docs[~met[docs]]
            if not len(docs):
                continue
            met[docs] = True
            picks, begins = _ranges(self.firsts[docs], self.stops[docs])
            own = np.add.reduceat(np.where(wanted[self.postings[picks]], self.impacts[picks], 0), begins)
            scores, ids = np.concatenate((scores, own)), np.concatenate((ids, self.ids[docs]))
            order = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[order], ids[order]
        return scores, ids


def _joined(rows: Iterator) -> Iterator[list[np.ndarray]]:
    """The arrays of several segments made one, up to about ``SEGMENT_POSTINGS``; segments without postings are left out."""
    parts, held = [], 0
    for row in rows:
        ids, sizes, firsts, counts = (np.frombuffer(values, dtype=np.int64) for values in (row.ids, row.sizes, row.firsts, row.counts))
        if len(ids):
            parts.append((ids, sizes, firsts + held, np.frombuffer(row.postings, dtype=np.int32).astype(np.int64), counts))
            held += len(counts)
        if held > SEGMENT_POSTINGS:
            yield [np.concatenate(arrays) for arrays in zip(*parts, strict=True)]
            parts, held = [], 0
    if parts:
        yield [np.concatenate(arrays) for arrays in zip(*parts, strict=True)]


def _found(batches: Iterator[pd.DataFrame], items: list[np.ndarray], weights: np.ndarray, docs: int, terms: int, top: int) -> Iterator[pd.DataFrame]:
    """The best documents of a task for every item; what one segment finds raises the bar for the next."""
    none = np.empty(0, dtype=np.int64)
    best = [(none, none)] * len(items)
    for ids, sizes, firsts, postings, counts in _joined(row for batch in batches for row in batch.itertuples(index=False)):
        lengths = 10 + 90 * sizes * docs // terms
        impacts = weights[postings] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(lengths, np.diff(firsts, append=len(postings)))))
        index = _Index(ids, firsts, postings, impacts, len(weights))
        best = [index.improve(own, known, top) for own, known in zip(items, best, strict=True)]
    for item, (scores, ids) in enumerate(best):
        if len(ids):
            yield pd.DataFrame({"item": item, "doc_id": ids, "score": scores})


def _passes(queries: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, set[bytes]]]]:
    """The items with their terms, in lists that one pass over the documents answers."""
    item, size = F.col(f"`{item_col}`"), 0
    texts = queries.where(item.isNotNull()).groupBy(item.alias("item")).agg(F.array_join(F.collect_set(text_or_empty(text_col)), " ").alias("text"))
    answered = []
    for row in texts.toLocalIterator():
        answered.append((row.item, {term for terms in terms_of(row.text) for term in terms}))
        size += len(row.text)
        if size > PASS_CHARS:
            yield answered
            answered, size = [], 0
    yield answered


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of every query: ``item_id, rank, doc_id, score``, exactly as if all were scored.

    Each term counts once per query; the rarer it is and the more often it stands
    in a short document, the more it gives.  Scores are whole numbers, equal ones
    go by the smaller id, and documents with score 0 are left out.

    Every task indexes its own documents and keeps the best of each query, so
    what is shuffled are the results.  Term vectors hold only terms that some
    query asks for.  A posting list is clustered by the similarity of its
    documents, and each cluster has a summary: the greatest impact of every term
    in it, which bounds the score of all its documents.

    Null texts have no terms.  Documents without an id are left out; rows that
    repeat an id count as documents of their own.  Rows that repeat a query's id
    are one query; a query without terms or id finds nothing.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    results = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for answered in _passes(queries, item_col, query_col):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in answered))))}
        if vocabulary:
            results = results.union(_answers(rows, answered, vocabulary, top))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return results.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _answers(rows: DataFrame, answered: list[tuple[int, set[bytes]]], vocabulary: dict[bytes, int], top: int) -> DataFrame:
    spark = rows.sparkSession
    segments = pinned(rows.mapInPandas(lambda batches: _segments(batches, vocabulary), SEGMENT))
    docs, terms, size = segments.agg(F.sum("docs"), F.sum("terms"), F.sum(F.octet_length("postings")) / 4).first()

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for postings in batch["postings"]:
                counts += np.bincount(np.frombuffer(postings, dtype=np.int32), minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"term": held, "docs": counts[held]})

    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, held in segments.select("postings").mapInPandas(holders, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * held + 1)))
    items = [np.array(sorted(vocabulary[term] for term in own), dtype=np.int64) for _, own in answered]
    # A few full indexes take far less work than many small ones.
    tasks = max(spark.sparkContext.defaultParallelism, int(size or 0) // (TASK_SEGMENTS * SEGMENT_POSTINGS))
    found = segments.coalesce(tasks).mapInPandas(lambda batches: _found(batches, items, weights, docs, terms, top), FOUND)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(answered)], "item int, item_id long")
    return found.where("score > 0").join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
