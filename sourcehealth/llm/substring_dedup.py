"""Removal of word passages that an earlier document already holds, found by exact window comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.llm.common import text_or_empty, total_bytes

WINDOW_WORDS = 13
#: Words whose hash decides where a window is compared.
MINIMISER_WORDS = 3
#: Windows that travel as one string at most, and words of a long text looked at together.
RUN_WINDOWS = 64
BLOCK_WORDS = 100_000
#: Text that a map task folds before it sends it on, and text whose windows one bucket compares.
FOLD_BYTES = 8 << 20
BUCKET_BYTES = 4 << 20

#: Packed text that makes a bucket hot: some minimiser in it is so frequent that its windows are dealt out one by one.
HOT_BYTES = 32 << 20
NONE_HOT = np.empty(0, dtype=np.int64)

_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** 0, 1, 2 ...`` modulo 2**64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(1 << max(16, (size - 1).bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def _span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each byte range of ``data``; equal ranges hash alike wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    mixed = (sums[stops] - sums[starts]) * inverse[starts]
    for shift in (32, 29, 32):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * _ODD
    return mixed ^ (mixed >> np.uint64(32))


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of words that single spaces or line feeds separate, and the positions of the separators."""
    gaps = np.flatnonzero((data == 32) | (data == 10))
    return np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(data)])), gaps


def _runs_of_blocks(text: str, window: int, buckets: int, hot: np.ndarray) -> Iterator[tuple]:
    """Per block of a text: its first word, its bytes, and arrays with each run's first word, stop word, byte range and bucket.

    A run is a series of consecutive windows that share a minimiser, the smallest
    hash among their short word sequences, so equal windows have equal minimisers
    wherever they stand. In a ``hot`` bucket each window is a run of its own,
    and the hash of all its words names the bucket that it goes to instead.
    """
    words = text.encode("utf-8", "replace").split()
    parts = min(MINIMISER_WORDS, window)
    for first in range(0, len(words) - window + 1, BLOCK_WORDS):
        data = np.frombuffer(b" ".join(words[first : first + BLOCK_WORDS + window - 1]), dtype=np.uint8)
        starts, stops, _ = _word_bounds(data)
        hashes = _span_hashes(data, starts[: len(starts) - parts + 1], stops[parts - 1 :])
        count = len(starts) - window + 1
        least = hashes[:count].copy()
        for shift in range(1, window - parts + 1):
            np.minimum(least, hashes[shift : shift + count], out=least)
        places = np.arange(count)
        turn = np.maximum.accumulate(np.where(np.append(True, least[1:] != least[:-1]), places, 0))
        bucket = (least % np.uint64(buckets)).astype(np.int64)
        fresh = (places - turn) % RUN_WINDOWS == 0
        if len(hot):
            single = np.isin(bucket, hot)
            at = np.flatnonzero(single)
            bucket[at] = _span_hashes(data, starts[at], stops[at + window - 1]) % np.uint64(buckets)
            fresh |= single
        heads = np.flatnonzero(fresh)
        lasts = np.append(heads[1:], count) + window - 1
        yield first, data, heads, lasts, starts[heads], stops[lasts - 1], bucket[heads]


def window_runs(text: str, window: int = WINDOW_WORDS, buckets: int = 1,
                hot: np.ndarray = NONE_HOT) -> Iterator[tuple[int, bytes, int, int]]:
    """``bucket, packed words, first word, stop word`` for each run of consecutive windows that travel together."""
    for first, data, heads, lasts, begins, ends, bucket in _runs_of_blocks(text, window, buckets, hot):
        joined = data.tobytes()
        for place, head, last, a, b in zip(bucket.tolist(), heads.tolist(), lasts.tolist(), begins.tolist(), ends.tolist(), strict=True):
            yield place, joined[a:b], first + head, first + last


def _bucket_loads(batches: Iterator[pd.DataFrame], buckets: int, window: int) -> Iterator[pd.DataFrame]:
    """``bucket, bytes`` of the different runs in each fold."""
    runs: list[np.ndarray] = []
    size = 0

    def counted() -> pd.DataFrame:
        hashes, places, sizes = np.concatenate([np.zeros((3, 0), dtype=np.int64), *runs], axis=1)
        once = np.unique(hashes, return_index=True)[1]
        return pd.DataFrame({"bucket": places[once], "bytes": sizes[once]}).groupby("bucket", as_index=False).sum()

    for batch in batches:
        for text in batch["text"]:
            for _, data, _, _, begins, ends, bucket in _runs_of_blocks(text, window, buckets, NONE_HOT):
                runs.append(np.stack((_span_hashes(data, begins, ends).view(np.int64), bucket, ends - begins)))
                size += len(data)
                if size > FOLD_BYTES:
                    yield counted()
                    runs.clear()
                    size = 0
    yield counted()


def _pack(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=np.int64)


def _folded(batches: Iterator[pd.DataFrame], buckets: int, window: int, hot: np.ndarray) -> Iterator[pd.DataFrame]:
    """Runs by bucket. Of equal runs in one fold only the smallest document's travels on; the others are settled here.

    The settled spans of a fold, joined, go to one bucket. Each partition starts
    at another one, and multiples of the golden ratio keep these far apart.
    """
    folded: dict[bytes, tuple[int, int, list[int]]] = {}
    settled: list[tuple[int, int, int]] = []
    size, turn = 0, (TaskContext.get().partitionId() * _BASE % (1 << 64)) * buckets >> 64

    def sent() -> pd.DataFrame:
        by_bucket: dict[int, list[bytes]] = {turn % buckets: []}
        spans = _joined_spans(np.array(settled, dtype=np.int64).reshape(-1, 3)).to_numpy()
        for run, (bucket, _, _) in folded.items():
            by_bucket.setdefault(bucket, []).append(run)
        rows = []
        for bucket, runs in by_bucket.items():
            places = [(folded[run][1], place) for run in runs for place in folded[run][2]]
            text = b"\n".join(run for run in runs for _ in folded[run][2])
            docs, firsts = np.array(places, dtype=np.int64).reshape(-1, 2).T
            own = spans if bucket == turn % buckets else spans[:0]
            rows.append((bucket, zstandard.compress(text, 3), _pack(docs), _pack(firsts), _pack(own)))
        return pd.DataFrame(rows, columns=["bucket", "runs", "docs", "firsts", "settled"])

    for batch in batches:
        for doc, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
            for bucket, run, first, stop in window_runs(text, window, buckets, hot):
                known = folded.get(run)
                if known is None or doc < known[1]:
                    if known is not None:
                        settled.extend((known[1], place, place + stop - first) for place in known[2])
                    folded[run] = (bucket, doc, [first])
                elif doc == known[1]:
                    known[2].append(first)
                else:
                    settled.append((doc, first, stop))
                size += stop - first
                if size * 6 > 3 * FOLD_BYTES:
                    yield sent()
                    folded.clear()
                    settled.clear()
                    size, turn = 0, turn + 1
    yield sent()


def _repeats(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Word spans of the windows in one bucket whose words also stand in a document with a smaller id."""
    settled = [_unpack(data).reshape(-1, 3) for data in rows["settled"]]
    texts, hashes, docs, places, begins, ends, source = [], [], [], [], [], [], []
    for runs, doc, first in zip(rows["runs"], rows["docs"], rows["firsts"], strict=True):
        text = zstandard.decompress(runs)
        if not text:
            continue
        data = np.frombuffer(text, dtype=np.uint8)
        starts, stops, gaps = _word_bounds(data)
        run = np.concatenate(([0], np.cumsum(data[gaps] == 10)))
        heads = np.flatnonzero(run[: len(run) - window + 1] == run[window - 1 :])
        run_start = np.searchsorted(run, np.arange(run[-1] + 1))
        begins.append(starts[heads])
        ends.append(stops[heads + window - 1])
        hashes.append(_span_hashes(data, begins[-1], ends[-1]))
        docs.append(_unpack(doc)[run[heads]])
        places.append(_unpack(first)[run[heads]] + heads - run_start[run[heads]])
        source.append(np.full(len(heads), len(texts)))
        texts.append(text)
    if texts:
        hashes, docs, places, begins, ends, source = map(np.concatenate, (hashes, docs, places, begins, ends, source))
        order = np.lexsort((docs, hashes))
        hashes, docs, places = hashes[order], docs[order], places[order]
        group = np.concatenate(([0], np.cumsum(hashes[1:] != hashes[:-1])))
        head = np.searchsorted(group, np.arange(group[-1] + 1))
        several = docs[np.append(head[1:], len(docs)) - 1] > docs[head]
        found, owner, last = [], {}, -1
        members = np.flatnonzero(several[group])
        at = order[members]
        for i, g, doc, s, a, b in zip(members.tolist(), group[members].tolist(), docs[members].tolist(), source[at].tolist(),
                                      begins[at].tolist(), ends[at].tolist(), strict=True):
            if g != last:
                owner, last = {}, g
            if owner.setdefault(texts[s][a:b], doc) < doc:
                found.append(i)
        settled.append(np.stack((docs[found], places[found], places[found] + window), axis=1))
    return _joined_spans(np.concatenate(settled))


def _joined_spans(spans: np.ndarray) -> pd.DataFrame:
    """Overlapping and touching spans of a document made one."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    if len(spans):
        turn = np.concatenate(([True], spans[1:, 0] != spans[:-1, 0]))
        # Within a document, the furthest stop so far tells whether the next span touches.
        offset = np.cumsum(turn) * (spans[:, 2].max() + 1)
        furthest = np.maximum.accumulate(spans[:, 2] + offset)
        fresh = np.flatnonzero(turn | np.concatenate(([True], spans[1:, 1] + offset[1:] > furthest[:-1])))
        last = np.append(fresh[1:], len(spans)) - 1
        spans = np.stack((spans[fresh, 0], spans[fresh, 1], furthest[last] - offset[last]), axis=1)
    return pd.DataFrame(spans, columns=["doc_id", "start", "stop"])


def repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id",
                      text_col: str = "text", hot_bytes: int = HOT_BYTES) -> DataFrame:
    """``doc_id, start, stop``: word spans (from 0, stop excluded) whose windows also start in a smaller id's document.

    Consecutive windows that share a minimiser travel as one packed string to
    the minimiser's bucket, where sorting brings equal windows together and
    their bytes are compared.  Map tasks fold equal strings first: only the
    smallest document's occurrence must be compared elsewhere, so a passage that
    fills a third of the corpus reaches its bucket once per fold.  A short phrase
    that stands amid ever other words would still fill one bucket.  So a first
    pass adds up what each bucket is to hold, and where that exceeds
    ``hot_bytes``, each window goes by the hash of all its words instead.  The
    driver learns the numbers of these buckets: one per ``hot_bytes`` at most.

    Spans of one document may overlap.  Rows without an id are left out; null,
    empty and short texts have no window; rows that repeat an id count as one
    document.
    """
    buckets = 1 + total_bytes(docs, text_col) // BUCKET_BYTES
    rows = docs.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    loads = rows.select("text").mapInPandas(lambda batches: _bucket_loads(batches, buckets, window_words), "bucket long, bytes long")
    full = loads.groupBy("bucket").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > hot_bytes).select("bucket").collect()
    hot = np.array([row.bucket for row in full], dtype=np.int64)
    runs = rows.mapInPandas(lambda batches: _folded(batches, buckets, window_words, hot),
                            "bucket long, runs binary, docs binary, firsts binary, settled binary")
    return runs.groupBy("bucket").applyInPandas(lambda rows: _repeats(rows, window_words), "doc_id long, start long, stop long")


def cut_words(text: str, spans: np.ndarray | None) -> tuple[str, int, int]:
    """The text without the words in ``spans`` (start, stop, start, stop ...), its words and how many of them went.

    Each word that goes takes the white space behind it along; all else stays as it was.
    """
    raw = text.encode("utf-8", "replace")
    data = np.frombuffer(raw, dtype=np.uint8)
    solid = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    starts = np.flatnonzero(solid[1:-1] & ~solid[:-2])
    if spans is None or not len(spans):
        return text, len(starts), 0
    stays = np.ones(len(starts), dtype=bool)
    for a, b in np.asarray(spans, dtype=np.int64).reshape(-1, 2).tolist():
        stays[a:b] = False
    lengths = np.diff(np.concatenate(([0], starts, [len(data)])))
    kept = data[np.repeat(np.concatenate(([True], stays)), lengths)]
    return kept.tobytes().decode("utf-8"), len(starts), int((~stays).sum())


def remove_passages(docs: DataFrame, passages: DataFrame, words_col: str | None = None, removed_col: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the words in ``passages`` cut from their texts; every row and all other columns stay.

    ``words_col`` and ``removed_col`` name columns to add, or to replace, with the
    words before the cut and the words that went.  A text from which nothing goes
    is unchanged, a null text stays null.
    """

    @F.pandas_udf("text string, words long, removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_words(text, own) for text, own in zip(texts, spans, strict=True)],
                            columns=["text", "words", "removed"])

    gathered = passages.groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("start", "stop"))).alias("_spans"))
    gathered = gathered.withColumnRenamed("doc_id", "_span_id")
    joined = docs.join(gathered, docs[f"`{id_col}`"] == gathered["_span_id"], "left")
    done = joined.withColumn("_cut", cut(text_or_empty(text_col), F.col("_spans")))
    own = {text_col: F.when(F.col(f"`{text_col}`").isNotNull(), F.col("_cut.text")), words_col: F.col("_cut.words"),
           removed_col: F.col("_cut.removed")}
    columns = [own.pop(name).alias(name) if name in own else F.col(f"`{name}`") for name in docs.columns]
    return done.select(*columns, *[value.alias(name) for name, value in own.items() if name])
