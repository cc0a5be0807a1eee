import re

import corpus_pipeline
from sourcehealth.llm.common import numbered
from tests.llm.helpers import documents, from_texts, made_up_words, odd_documents


def test_rows_that_share_an_id_are_told_apart(spark, tmp_path):
    # Made-up documents; every eighth of the last hundred holds an invented insult, for the toxicity model to learn.
    first, second, third, fourth = (" ".join(made_up_words(k, 200)) for k in range(4))
    passage = " ".join(first.split()[:40])
    rows = [(1, first), (1, first), (2, second), (2, first), (3, third), (3, passage + " " + fourth), (None, second), (None, passage)]
    filler = [" ".join(made_up_words(100 + k, 60) + ["grumpf"] * (4 * (k % 8 == 0))) for k in range(100)]
    shared = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "'en' lang", "'s' source", "0L n_chars", "'' kept", "'' component_id")
    others = from_texts(spark, filler).selectExpr("doc_id + 100 doc_id", "* except (doc_id)")
    shared.union(others).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(100 + k, int(k % 8 == 0)) for k in range(100)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = [(i, text) for r in packed for i, text in zip(r.doc_ids, r.texts, strict=True) if i is None or i < 100]
    assert sorted(left, key=str) == sorted([(1, first), (2, second), (3, third), (3, fourth)], key=str)


def _packed(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_empty_tables(spark, tmp_path):
    assert _packed(spark, tmp_path, documents(spark, []), []) == []


def test_odd_rows_and_clashing_columns(spark, tmp_path):
    docs = documents(spark).withColumnRenamed("n_chars", "row_number").withColumnRenamed("kept", "_place")
    packed = _packed(spark, tmp_path, docs, [(row[0], 0) for row in odd_documents()])
    # Without toxic labels only copies and repeated passages may go, so no word of the corpus is lost.
    words = {word.lower() for row in odd_documents() for word in re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")}
    left = {word.lower() for r in packed for text in r.texts for word in re.findall(r"[^\x20\x09-\x0D]+", text)}
    long_word = "x" * 50000
    assert words - left <= {long_word}
    assert sum(text.count("x") for r in packed for text in r.texts) >= len(long_word)


def test_numbering_keeps_other_columns(spark):
    docs = documents(spark).withColumnRenamed("kept", "_place").withColumnRenamed("component_id", "_text_hash")
    rows = numbered(docs, "place").collect()
    assert [r.place for r in rows] == sorted({r.place for r in rows}) and len(rows) == len(odd_documents())
    assert {(r["_place"], r["_text_hash"]) for r in rows} == {("own", None)}
