import random
import re
from itertools import combinations

import pytest
import xxhash

from sourcehealth.llm.components import connected_components
from sourcehealth.llm.simhash import covering_masks, drop_near_duplicates, fingerprint_links, near_duplicates
from tests.llm.helpers import documents, odd_documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(points, max_bits):
    """Smallest reachable id per id; ``points`` maps ids to fingerprints."""
    name = {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(points, 2):
            if (points[a] ^ points[b]).bit_count() <= max_bits and name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return name


def test_matches_plain_python(spark):
    points = {row[0]: plain_fingerprint(row[1]) for row in odd_documents()}
    found = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicates(documents(spark)).collect()}
    assert found == {i: (points[i], component) for i, component in plain_components(points, 2).items()}


def test_masks_cover_every_pair_within_the_radius():
    for radius in (0, 1, 2, 4):
        masks = covering_masks(radius)
        for bits in combinations(range(0, 64, 1 if radius < 3 else 5), radius):
            assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_links_join_exactly_the_near_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(12)}
    points = dict(enumerate(sorted(values)))
    signed = [(value - (1 << 64) if value >> 63 else value, i) for i, value in points.items()]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long, first_id long"), max_bits)
    assert all((points[r.a] ^ points[r.b]).bit_count() <= 2 * max_bits for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in points} == plain_components(points, max_bits)


def test_long_chains_and_rings(spark):
    order = random.Random(5).sample(range(1, 400), 300)
    links = [*zip(order[:200], order[1:200], strict=False), *zip(order[200:], [*order[201:], order[200]], strict=True), (900, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    chain, ring = min(order[:200]), min(order[200:])
    assert found == {i: chain for i in order[:200] if i != chain} | {i: ring for i in order[200:] if i != ring}


def test_dropping_keeps_one_of_each_group(spark):
    names = plain_components({row[0]: plain_fingerprint(row[1]) for row in odd_documents()}, 2)
    left = drop_near_duplicates(documents(spark))
    assert left.columns == documents(spark).columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(names.values()))


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
