import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from sourcehealth.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.helpers import documents, odd_documents


def expected():
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_documents():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {(doc_id, min(rows)[1], len(rows), doc_id == min(rows)[1], hashlib.sha256(body.encode()).hexdigest())
            for body, rows in groups.items() for _, doc_id in rows}


def test_matches_plain_python(spark):
    assert {tuple(r) for r in exact_duplicates(documents(spark)).collect()} == expected()


def test_texts_with_one_hash_stay_apart(spark):
    found = exact_duplicates(documents(spark), content_hash=lambda sha: F.lit("always the same"))
    assert {tuple(r) for r in found.collect()} == expected()


def test_dropping_keeps_columns_and_rows_without_an_id(spark):
    rows = [*odd_documents(), (None, "one", None, None, None, None, None)]
    left = drop_exact_duplicates(documents(spark, rows))
    assert left.columns == documents(spark).columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(e[0] for e in expected() if e[3])
    assert left.where("doc_id is null").count() == 1


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
