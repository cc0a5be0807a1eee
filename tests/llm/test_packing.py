from collections import defaultdict

from sourcehealth.llm.packing import pack_documents, pack_pieces
from tests.llm.helpers import documents, from_texts, made_up_words, odd_documents


def test_packs_every_text_whole_and_apart(spark):
    rows = [*odd_documents(), odd_documents()[0], (None, "no id", None, None, None, None, None)]
    source = defaultdict(set)
    for row in rows:
        source[row[0]].add(row[3])
    bins = pack_documents(documents(spark, rows), capacity=1000).collect()
    pieces = defaultdict(list)
    for packed in bins:
        assert packed.n_chars == sum(map(len, packed.texts)) <= 1000
        assert len(set(packed.texts)) == len(packed.texts)
        own = [next(iter(source[i])) for i in packed.doc_ids if len(source[i]) == 1]
        assert len(set(own)) == len(own)
        for doc_id, piece, text in zip(packed.doc_ids, packed.pieces, packed.texts, strict=True):
            pieces[doc_id].append((piece, text))
    assert len({packed.bin_id for packed in bins}) == len(bins)
    for doc_id in source:
        texts = [row[1] for row in rows if row[0] == doc_id and row[1]]
        assert sum(len(t) for _, t in pieces[doc_id]) == sum(map(len, texts))
        if len(texts) == 1:
            assert "".join(t for _, t in sorted(pieces[doc_id])) == texts[0]


def test_takes_the_tightest_bin_without_a_conflict():
    # Bins of room 4 (source a), 5 (b) and 6 (c): a piece of 4 from source a must pass the tightest and take the next.
    bins = pack_pieces([6, 5, 4, 4], ["a", "b", "c", "a"], ["k", "l", "m", "n"], 10)
    assert bins[:3] == [0, 1, 0] and bins[3] == 1
    assert pack_pieces([6, 4], ["a", "b"], ["k", "k"], 10) == [0, 1]
    assert pack_pieces([], [], [], 10) == []


def test_near_copies_stay_apart(spark):
    text = " ".join(made_up_words(1, 50))
    docs = from_texts(spark, [text, "x" + text, text + " y"])
    groups = spark.createDataFrame([(0, 0), (1, 0), (1, 0)], "doc_id long, component_id long")
    bins = [set(r.doc_ids) for r in pack_documents(docs, clusters=groups).collect()]
    assert sorted(i for ids in bins for i in ids) == [0, 1, 2]
    assert not any({0, 1} <= ids for ids in bins) and any(2 in ids and len(ids) == 2 for ids in bins)


def test_fills_bins_well(spark):
    docs = from_texts(spark, [" ".join(made_up_words(k, 20 + 37 * k % 200)) for k in range(400)])
    bins = pack_documents(docs, capacity=2000).collect()
    assert sum(b.n_chars for b in bins) / (2000 * len(bins)) > 0.85


def test_fills_bins_where_one_source_dominates(spark):
    texts = [" ".join(made_up_words(k, 20 + 37 * k % 200)) for k in range(1200)]
    docs = documents(spark, [(i, text, "en", "large" if i % 2 else f"s{i % 40}", 0, None, None) for i, text in enumerate(texts)])
    bins = pack_documents(docs, capacity=8192, fill=True).collect()
    assert sum(b.n_chars for b in bins) / (8192 * len(bins)) > 0.9
    assert sorted(text for b in bins for text in b.texts) == sorted(texts)
    # Small sources still stand in a bin once.
    assert all(len({i % 40 for i in b.doc_ids if i % 2 == 0}) == sum(i % 2 == 0 for i in b.doc_ids) for b in bins)


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []
