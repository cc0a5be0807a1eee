"""Periodic runs: stretches of text that say the same words over and over, found by maximal pairs."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.llm.common import text_or_empty

MIN_WORDS = 6
MIN_PERIODS = 4
#: Text that is searched at a time; a longer document is searched whole.
BLOCK_CHARS = 1_000_000
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def _suffix_order(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes whose first words also stand elsewhere, in lexicographic order, and the group of each.

    Suffixes of a group are alike in at least ``shared`` words, rounded down to a
    power of two.  Every round doubles the words compared and looks only at
    suffixes that are still alike, so ordinary prose is done after two or three.
    """
    counts = np.bincount(words)
    rank = np.append((np.cumsum(counts) - counts)[words], -1)
    alike = np.flatnonzero(counts[words] > 1)
    groups = kept = None
    compared = 1
    while len(alike):
        if compared * 2 > shared and groups is None:
            groups, kept = rank.copy(), alike
        first, second = rank[alike], rank[alike + compared]
        order = np.lexsort((second, first))
        alike, first, second = alike[order], first[order], second[order]
        places = np.arange(len(alike))
        outer = np.append(True, first[1:] != first[:-1])
        inner = outer | np.append(True, second[1:] != second[:-1])
        rank[alike] = first + np.maximum.accumulate(np.where(inner, places, 0)) - np.maximum.accumulate(np.where(outer, places, 0))
        alike = alike[~(inner & np.append(inner[1:], True))]
        compared *= 2
    if groups is None:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    kept = kept[np.argsort(rank[kept])]
    return kept, groups[kept]


def _common_words(words: np.ndarray, a: int, b: int) -> int:
    """How many words the suffixes from ``a`` and ``b`` have in common."""
    done, step = 0, 16
    while True:
        left, right = words[a + done : a + done + step], words[b + done : b + done + step]
        size = min(len(left), len(right))
        differs = np.flatnonzero(left[:size] != right[:size])
        if len(differs):
            return done + int(differs[0])
        if size < step:
            return done + size
        done, step = done + step, step * 2


def _shared_with_previous(words: np.ndarray, order: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Per suffix in order, the words that it shares with the one before; 0 between groups.

    Where two neighbours both move on by one word and stay neighbours, they share
    one word less, so only the first of such a series is compared word by word.
    """
    linked = np.append(False, groups[1:] == groups[:-1])
    pairs = np.stack((order, np.append(0, order[:-1])))[:, linked]
    by_place = np.argsort(pairs[0])
    here, before = pairs[:, by_place]
    fresh = np.append(True, (np.diff(here) != 1) | (np.diff(before) != 1))[: len(here)]
    heads = np.flatnonzero(fresh)
    first = np.array([_common_words(words, a, b) for a, b in zip(here[heads].tolist(), before[heads].tolist(), strict=True)], dtype=np.int64)
    series = np.cumsum(fresh) - 1
    shared = np.zeros(len(order), dtype=np.int64)
    shared[np.flatnonzero(linked)[by_place]] = first[series] - (np.arange(len(here)) - heads[series]) if len(here) else 0
    return shared


def word_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) in a sequence of word numbers (from 0), by start, then period.

    A run of period p is a maximal pair: two equal stretches p words apart that
    neither the word before nor the word behind extends.  The intervals of equal
    beginnings are joined bottom up, from the longest on, each the smaller into
    the larger; what two suffixes from either side share is then known exactly.
    An interval lists its suffixes by place, and the word on a suffix's left is
    its class.  Only places at most a third (for four periods) of the shared
    words apart can form a run.  So near, equal stretches overlap and continue
    one another: of those on the left all but the outermost have the class of
    the suffix itself, and on the right there is one at most.  Two looks per
    suffix thus find every pair of different classes.  Multiples of a period
    give the same stretch again, of which the shortest period counts.
    """
    least = min(max(min_words - p, (min_periods - 1) * p) for p in range(1, min_words + 1))
    order, groups = _suffix_order(words, least)
    if not len(order):
        return []
    shared = _shared_with_previous(words, order, groups)
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    left = [-1, *words.tolist()]
    starts = order.tolist()
    interval = list(range(len(starts)))
    members: dict[int, list[int]] = {}
    periods: dict[tuple[int, int], int] = {}

    def found(node: int) -> int:
        while interval[node] != node:
            interval[node] = node = interval[interval[node]]
        return node

    for link, common in zip(links.tolist(), shared[links].tolist(), strict=True):
        a, b = found(link - 1), found(link)
        large, small = members.pop(a, None) or [starts[a]], members.pop(b, None) or [starts[b]]
        if len(large) < len(small):
            large, small = small, large
        reach = common // (min_periods - 1)
        pairs = []
        for place in small:
            at = bisect_left(large, place - reach)
            if at < len(large) and large[at] < place:
                pairs.append((large[at], place))
                at = bisect_left(large, place, at)
            if at < len(large) and large[at] <= place + reach:
                pairs.append((place, large[at]))
        for one, other in pairs:
            period = other - one
            if left[one] != left[other] and period + common >= min_words:
                stretch = one, other + common
                periods[stretch] = min(period, periods.get(stretch, period))
        for place in small:
            insort(large, place)
        interval[b] = a
        members[a] = large
    return sorted(((start, stop - start, period) for (start, stop), period in periods.items()), key=lambda run: (run[0], run[2]))


def collapsed_texts(texts: list[str], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Iterator[tuple]:
    """Per text: its words, joined by single spaces, with one period of each run; how many words there were; the runs.

    All texts are searched as one sequence.  Their words are numbered apart, so nothing is alike in two of them.
    """
    words: list[bytes] = []
    numbers: list[int] = []
    bounds = [0]
    for text in texts:
        own = text.encode("utf-8", "replace").split()
        known: dict[bytes, int] = {}
        first = len(words)
        numbers.extend([known.setdefault(word, first + len(known)) for word in own])
        words.extend(own)
        bounds.append(len(words))
    runs = word_runs(np.array(numbers, dtype=np.int64), min_words, min_periods)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, [start + period for start, _, period in runs], 1)
    np.add.at(edges, [start + length for start, length, _ in runs], -1)
    dropped = np.cumsum(edges) > 0
    at = 0
    for first, stop in pairwise(bounds):
        own = []
        while at < len(runs) and runs[at][0] < stop:
            own.append((runs[at][0] - first, *runs[at][1:]))
            at += 1
        kept = compress(words[first:stop], (~dropped[first:stop]).tolist()) if own else words[first:stop]
        yield b" ".join(kept).decode("utf-8"), stop - first, own


def _blocks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in lists of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, n_words, runs, collapsed``.

    ``runs`` holds ``start`` (word number from 0), ``length`` and smallest
    ``period`` in words of every stretch of at least ``min_words`` words and
    ``min_periods`` periods that no neighbouring word extends; ``collapsed`` is
    the text without the words that any run holds behind its first period, the
    rest joined by single spaces.  Words are what ASCII white space separates,
    compared exactly; ``min_periods`` is 2 at least.  A null or empty text has no words and collapses to an
    empty one; every row is judged by itself, also if it repeats an id or has none.
    """

    @F.pandas_udf(f"collapsed string, n_words long, runs {RUNS_TYPE}")
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [row for block in _blocks(texts) for row in collapsed_texts(block, min_words, min_periods)]
            yield pd.DataFrame({
                "collapsed": [text for text, _, _ in rows], "n_words": [size for _, size, _ in rows],
                "runs": [[{"start": a, "length": size, "period": p} for a, size, p in runs] for _, _, runs in rows]})

    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), collapse(text_or_empty(text_col)).alias("done")).select(
        "doc_id", "done.n_words", "done.runs", "done.collapsed")
