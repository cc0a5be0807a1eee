import base64
import os

import numpy as np
import pytest
import tiktoken

from sourcehealth.llm.tokenising import PATTERN, ByteBpe
from tests.llm.helpers import documents, made_up_words, odd_documents


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.mark.parametrize(("chunk", "overlap"), [(65536, 2048), (100, 20), (37, 9)])
def test_matches_the_library_and_decodes(spark, ranks, chunk, overlap):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    mixed = "it's 12,345   words\n\n  don't 'llama' x's \u00a0\u2003 \x1c\x85 漢字かな123abc!?  \t" * 9
    texts = [row[1] for row in odd_documents()] + [mixed, mixed.replace(" ", ""), " " * 500 + "x", "a" * 700 + " b", "!" * 300 + "'s" * 200]
    texts += [" ".join(made_up_words(9, 12000))]
    docs = documents(spark, [(i, text, None, None, None, None, None) for i, text in enumerate(texts)])
    vocabulary = ByteBpe(ranks)
    encoded = vocabulary.encode(docs, chunk, overlap)
    rows = encoded.select("doc_id", "ids", vocabulary.decode(encoded["ids"]).alias("text")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(r.text).decode() == text


def test_repeated_rows_and_empty_table(spark, ranks):
    rows = [(None, "a b " * 100, *[None] * 5), (1, "a b " * 100, *[None] * 5), (1, "a b " * 100, *[None] * 5)]
    assert ByteBpe(ranks).encode(documents(spark, rows), 50, 10).count() == 3
    assert ByteBpe(ranks).encode(documents(spark, [])).collect() == []
