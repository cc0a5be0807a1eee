import random

import pytest

from sourcehealth.llm.toxicity import drop_toxic, fit_toxicity, maximal_segments, score_toxicity
from tests.llm.helpers import documents, from_texts, made_up_words


def plain_segments(scores):
    """Maximal segments by their definition: the best segment, then the same to its left and right."""
    if not scores:
        return []
    best = max(((sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)))
    total, _, a, b = best[0], best[1], -best[2], best[3]
    if total <= 0:
        return []
    return [*plain_segments(scores[:a]), (a, b, total), *[(a2 + b, b2 + b, s) for a2, b2, s in plain_segments(scores[b:])]]


def test_segments_match_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.choice((-7, -3, -2, -1, 1, 2, 4, 9)) + rng.randrange(997) / 1000 for _ in range(rng.randrange(25))]
        found = maximal_segments(scores)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in plain_segments(scores)]
        assert [s for *_, s in found] == pytest.approx([s for *_, s in plain_segments(scores)])


@pytest.fixture(scope="module")
def taught(spark):
    """Made-up documents: every eighth holds a few invented insults that begin alike."""
    rng = random.Random(1)
    texts = []
    for i in range(800):
        words = made_up_letters(rng, 150)
        if i % 8 == 0:
            for _ in range(4):
                words[rng.randrange(150)] = "grumpf" + rng.choice("abcdefghijklmnop")
        texts.append(" ".join(words))
    docs = from_texts(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 800, 2)] + [(4000, 1), (2, None), (None, 1)],
                                   "doc_id long, toxic int")
    return docs, fit_toxicity(docs, labels)


def made_up_letters(rng, count):
    return ["".join(rng.choice("aeioutrns") for _ in range(rng.randrange(3, 8))) for _ in range(count)]


def test_unlabelled_documents_are_told_apart(taught):
    docs, model = taught
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 800 and all(0 <= s <= 1 for s in scores.values())
    right = sum((score >= 0.7) == (i % 8 == 0) for i, score in scores.items())
    assert right >= 790
    assert drop_toxic(docs, model).count() == sum(s < 0.7 for s in scores.values())


def test_passages_hold_the_insults(taught):
    docs, model = taught
    row = score_toxicity(docs.where("doc_id = 8"), model).first()
    words = docs.where("doc_id = 8").first().text.split()
    assert any("grumpf" in word for p in row.passages for word in words[p.start : p.stop])


def test_odd_rows_and_tables(spark, taught):
    _, model = taught
    assert score_toxicity(documents(spark), model).where("score between 0 and 1").count() == documents(spark).count()
    nothing = fit_toxicity(documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(documents(spark, []), nothing).collect() == []
    only_clean = fit_toxicity(documents(spark), spark.createDataFrame([(r.doc_id, 0) for r in documents(spark).collect()], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in score_toxicity(documents(spark), only_clean).collect())
