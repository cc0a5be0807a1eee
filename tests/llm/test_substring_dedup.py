import re
from collections import Counter

import pandas as pd
import pytest

from sourcehealth.llm import substring_dedup
from sourcehealth.llm.substring_dedup import remove_passages, repeated_passages
from tests.llm.helpers import documents, from_texts, made_up_words, odd_documents


def plain_cut(rows, window):
    """Kept words and removed words of each document, by a table of every window."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < i for j in range(window)}
        out[i] = ([w for k, w in enumerate(own) if k not in gone], len(own), len(gone))
    return out


def cut(docs, window=13):
    done = remove_passages(docs, repeated_passages(docs, window), "words", "removed")
    return {r.doc_id: ((r.text or "").split(), r.words, r.removed) for r in done.collect()}


@pytest.mark.parametrize("window", [2, 13])
def test_matches_plain_python(spark, window):
    rows = [row for row in odd_documents() if row[1] is None or " " not in row[1]]
    assert cut(documents(spark, rows), window) == plain_cut([row[:2] for row in rows], window)


def test_shared_passages_across_folds_and_blocks(spark, monkeypatch):
    # Forked workers read these sizes from the function they are sent, so the plain generator is tested here.
    text = " ".join(made_up_words(8, 500, 40))
    whole = {(words, first + k) for _, run, first, _ in substring_dedup.window_runs(text) for k, words in windows(run)}
    monkeypatch.setattr(substring_dedup, "BLOCK_WORDS", 50)
    assert whole == {(words, first + k) for _, run, first, _ in substring_dedup.window_runs(text) for k, words in windows(run)}
    assert len(whole) == 488


def windows(run, size=13):
    words = run.split()
    return [(k, tuple(words[k : k + size])) for k in range(len(words) - size + 1)]


def test_repeats_over_many_partitions(spark):
    shared = [made_up_words(100 + k, 40) for k in range(5)]
    texts = [" ".join(made_up_words(k, 50) + shared[k % 5][k % 9 :] + made_up_words(1000 + k, 20, 6)) for k in range(120)]
    docs = from_texts(spark, texts).repartition(7)
    assert cut(docs) == plain_cut(list(enumerate(texts)), 13)


def test_phrase_amid_ever_other_words_is_dealt_out(spark):
    phrase = ["this", "phrase", "is", "everywhere"]
    texts = [" ".join(made_up_words(k % 50, 30) + phrase + made_up_words(2000 + k % 60, 30)) for k in range(150)]
    docs = from_texts(spark, texts).repartition(5)
    done = remove_passages(docs, repeated_passages(docs, hot_bytes=2000), "words", "removed")
    assert {r.doc_id: (r.text.split(), r.words, r.removed) for r in done.collect()} == plain_cut(list(enumerate(texts)), 13)


def test_windows_of_a_hot_bucket_spread():
    phrase = ["this", "phrase", "is", "everywhere"]
    texts = [" ".join(made_up_words(k, 12) + phrase + made_up_words(2000 + k, 12)) for k in range(400)]
    loads = next(substring_dedup._bucket_loads(iter([pd.DataFrame({"text": texts})]), 100, 13)).set_index("bucket")["bytes"]
    hot = loads[loads > 5 * loads.median()].index.to_numpy()
    dealt = Counter(bucket for text in texts for bucket, *_ in substring_dedup.window_runs(text, 13, 100, hot))
    assert 0 < len(hot) < 10 and max(dealt.values()) < 3 * sum(dealt.values()) / 100


def test_copies_settled_in_each_partition_spread_over_the_buckets(spark):
    texts = [" ".join(made_up_words(k // 3, 40)) for k in range(240)]
    rows = from_texts(spark, texts).select("doc_id", "text").repartitionByRange(8, "doc_id")
    folded = rows.mapInPandas(lambda batches: substring_dedup._folded(batches, 1000, 13, substring_dedup.NONE_HOT),
                              "bucket long, runs binary, docs binary, firsts binary, settled binary").collect()
    settled = {r.bucket: len(substring_dedup._unpack(r.settled)) // 3 for r in folded if len(substring_dedup._unpack(r.settled))}
    assert len(settled) == 8
    assert 150 < sum(settled.values()) <= 160  # One span for each whole copy.


def test_untouched_text_is_unchanged_and_columns_stay(spark):
    docs = documents(spark)
    done = remove_passages(docs, repeated_passages(docs))
    assert done.columns == docs.columns
    kept = {r.doc_id: r.text for r in done.collect()}
    assert len(kept) == len(odd_documents())
    assert all(kept[i] == text for i, text, *_ in odd_documents() if text is None or len(text.split()) < 13)


def test_empty_table(spark):
    assert cut(documents(spark, [])) == {}
