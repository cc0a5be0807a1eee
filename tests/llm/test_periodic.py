import random

import numpy as np

from sourcehealth.llm.periodic import collapse_runs, collapsed_texts, word_runs
from tests.llm.helpers import documents, odd_documents


def plain_runs(words, min_words=6, min_periods=4):
    """Every period tried at every place."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop + period - start >= max(min_words, min_periods * period):
                found.setdefault((start, stop + period), period)
            start = max(stop, start + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def plain_collapse(words):
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_finds_every_run_of_random_sequences():
    rng = random.Random(7)
    for _ in range(4000):
        words = [rng.randrange(rng.choice((1, 2, 3, 5))) for _ in range(rng.randrange(50))]
        if len(words) > 8:
            first, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [w if i < first else words[first + (i - first) % period] if first + period < len(words) else w for i, w in enumerate(words)]
        for limits in ((6, 4), (4, 2), (9, 3)):
            assert word_runs(np.array(words, dtype=np.int64), *limits) == plain_runs(words, *limits)


def test_texts_searched_together_stay_apart():
    texts = ["a b a b", "a b a b a b a b", "", "b b b", "b b b b b b c"]
    assert [(n, runs) for _, n, runs in collapsed_texts(texts)] == [(4, []), (8, [(0, 8, 2)]), (0, []), (3, []), (7, [(0, 6, 1)])]


def test_matches_plain_python(spark):
    rows = odd_documents() + [(500, "so " * 9 + "on and " * 5 + "so", None, None, 0, None, None),
                              (501, "x y z " * 20000 + "end", None, None, 0, None, None), (None, "la la la la la la", None, None, 0, None, None)]
    found = {r.doc_id: r for r in collapse_runs(documents(spark, rows)).collect()}
    assert len(found) == len({row[0] for row in rows})
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        words = [word.decode() for word in words]
        got = found[doc_id]
        assert got.n_words == len(words)
        if len(words) < 20000:
            assert [tuple(run) for run in got.runs] == plain_runs(words) and got.collapsed == plain_collapse(words)
    assert [tuple(run) for run in found[501].runs] == [(0, 60000, 3)] and found[501].collapsed == "x y z end"


def test_empty_table(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
