"""The ready-to-run corpus jobs over tables of odd rows, column by column against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash

from sourcehealth.llm import queries
from sourcehealth.llm.tokenising import PATTERN
from tests.llm.helpers import documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = {row[0]: row[1] or "" for row in odd_documents()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in TEXTS], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(spark, tables):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups["".join(WORD.findall(text))].append(i)
    expected = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(TEXTS[i]), i))
        expected |= {i: (keep, len(ids), i == keep, sha256(text)) for i in ids}
    found = by_id(queries.exact_duplicates(spark, tables))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in found.items()} == expected


def test_near_duplicates(spark, tables):
    prints = {}
    for i, text in TEXTS.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = by_id(queries.near_duplicates(spark, tables))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_repeated_passages(spark, tables):
    words = {i: WORD.findall(text) for i, text in TEXTS.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    found = by_id(queries.repeated_passages(spark, tables))
    assert found.keys() == words.keys()
    for i, own in words.items():
        gone = {k + n for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for n in range(13)}
        kept = " ".join(word for k, word in enumerate(own) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(own), len(gone), sha256(kept)), i


def test_toxic_documents(spark, tables):
    found = by_id(queries.toxic_documents(spark, tables))
    assert found.keys() == TEXTS.keys()
    for i, row in found.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)


def test_document_shards(spark, tables):
    found = by_id(queries.document_shards(spark, tables))
    assert {i: (r["size"], r.text_crc32) for i, r in found.items()} == {
        i: (len(text.encode()) + 16, zlib.crc32(text.encode())) for i, text in TEXTS.items()}
    assert {(r.law, r.grown_shard) for r in found.values()} == {("rows", None)}
    slots = Counter(r.shard for r in found.values())
    assert max(slots.values()) == 1 and set(slots) <= set(range(40)) and all(r.slot == 0 for r in found.values())


def test_tokenised_documents(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(queries.tokenised_documents(spark, tables))
    assert found.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        ids = library.encode_ordinary(text)
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids), digest, sha256(text)), i


def test_archived_pages(spark, tmp_path):
    pages = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "é\r\n\r\nWARC/1.1", 5: "", 6: "<p>a</p>", 7: "long " * 40_000}
    spark.createDataFrame([(i, f"http://site.example/{i}", html) for i, html in pages.items()], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    found = by_id(queries.archived_pages(spark, str(tmp_path)), "page_id")
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        payload = (html or "").encode()
        last = max(j for j, other in pages.items() if (other or "") == (html or ""))
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == last else ("revisit", last))
