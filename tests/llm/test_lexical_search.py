import math
import re
from collections import Counter

import pandas as pd

from sourcehealth.llm import lexical_search
from sourcehealth.llm.lexical_search import search
from tests.llm.helpers import documents, made_up_words, odd_documents

QUERIES = "item_id long, text string, score string"


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, queries, top):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    held = Counter(term for _, own in counts for term in own)
    n, length = sum(bool(own) for _, own in counts), sum(own.total() for _, own in counts)
    found = []
    for item, text in queries:
        scores = []
        for doc_id, own in counts:
            m = 10 + 90 * own.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in set(plain_terms(text)) if own[t])
            scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return found


def check(spark, docs, queries, top=10):
    table = documents(spark, docs).repartition(3)
    found = search(table, spark.createDataFrame([(*query, None) for query in queries], QUERIES), top)
    assert sorted(tuple(row) for row in found.collect()) == sorted(plain_search([row[:2] for row in docs], queries, top))


def test_equals_scoring_every_document(spark):
    docs = odd_documents() + [(1000 + i, " ".join(made_up_words(i // 3, 5 + i % 90, 60)), None, None, 0, None, None) for i in range(600)]
    # Many equal rows, so that places are given by id alone.
    docs += [(5000 - i, "w1 w2 w3, W4-w5", None, None, 0, None, None) for i in range(200)]
    queries = [(i, " ".join(made_up_words(i, 3 + i, 70))) for i in range(12)] + [
        (90, "w1 w2 w3 w4 w5"), (91, "É é 漢字 one"), (92, ""), (93, None), (94, "nowhere"), (95, "W1?w1;w1")]
    check(spark, docs, queries)
    check(spark, docs, queries, top=1)


def test_several_passes_give_the_same(spark, monkeypatch):
    docs = [(i, " ".join(made_up_words(i, 40, 50)), None, None, 0, None, None) for i in range(60)]
    queries = [(i, " ".join(made_up_words(100 + i, 6, 60))) for i in range(5)]
    monkeypatch.setattr(lexical_search, "PASS_CHARS", 30)
    check(spark, docs, queries)


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 7)
    text = "Aé b-cc ddd,eeeeeeeeeeee f  " * 5
    assert [term.decode() for terms in lexical_search.terms_of(text) for term in terms] == plain_terms(text)


def test_small_segments(monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", 8)
    batches = [pd.DataFrame({"doc_id": range(i, i + 5), "text": ["a b a", "", "c", "a b c a b c", "zz"]}) for i in (0, 5)]
    rows = pd.concat(lexical_search._segments(iter(batches), {b"a": 0, b"b": 1, b"c": 2}))
    assert rows["docs"].sum() == 8 and rows["terms"].sum() == 22 and len(rows) > 1
    assert sum(len(ids) for ids in rows["ids"]) == 8 * 6


def test_empty_tables(spark):
    query = spark.createDataFrame([(1, "w1", None)], QUERIES)
    assert search(documents(spark, []), query).collect() == []
    assert search(documents(spark), query.limit(0)).collect() == []
