import random
from itertools import pairwise, product

from pyspark.sql import functions as F

from sourcehealth.llm.sharding import hilbert_index, hilbert_shards, quantised, write_shards
from tests.llm.helpers import documents, from_texts, made_up_words, odd_documents


def test_curve_visits_every_cell_by_single_steps():
    for bits, size in ((2, 2), (3, 2), (2, 3), (4, 3)):
        cells = sorted(product(range(1 << bits), repeat=size), key=lambda cell: hilbert_index(cell, bits))
        assert [hilbert_index(cell, bits) for cell in cells] == list(range(1 << bits * size))
        assert all(sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1 for a, b in pairwise(cells))


def check_law(rows, shards):
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(shards)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sum(map(len, sizes)) == len(rows)


def test_equal_counts_and_gapless_slots(spark):
    docs = from_texts(spark, [" ".join(made_up_words(k, k % 50)) for k in range(613)])
    for shards in (1, 7, 40):
        check_law(hilbert_shards(docs, shards).collect(), shards)


def test_odd_rows_and_clashing_columns(spark):
    rows = [*odd_documents(), odd_documents()[3], (None,) * 7]
    docs = documents(spark, rows).withColumnRenamed("kept", "shard").withColumnRenamed("component_id", "slot")
    found = hilbert_shards(docs, 40)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    check_law(found.collect(), 40)
    assert hilbert_shards(documents(spark, []), 40).collect() == []


def test_a_shard_spans_few_sources_and_files_hold_all_rows(spark, tmp_path):
    docs = from_texts(spark, [" ".join(made_up_words(k, 40)) for k in range(400)])
    sharded = hilbert_shards(docs, 8)
    spread = [len({r.source for r in sharded.collect() if r.shard == s}) for s in range(8)]
    assert sum(spread) <= 12
    write_shards(sharded, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 400


def test_steps_keep_the_order_of_values(spark):
    rng = random.Random(6)
    names = ["", "https://a.example/", "https://a.example/é", *(f"https://{rng.randrange(10**6)}.example" for _ in range(200))]
    docs = documents(spark, [(i, "", "en", rng.choice(names[1:] if i else names), 0, None, None) for i in range(2000)])
    found = docs.select("source", quantised(docs, ["source"])[0].alias("step")).collect()
    steps = [r.step for r in sorted(found, key=lambda r: r.source.encode())]
    assert steps == sorted(steps) and set(steps) == set(range(16))
    assert max(steps.count(s) for s in range(16)) <= 160


def test_a_filter_on_two_columns_skips_most_shards(spark):
    """By the least and greatest value of each column, as a reader of file statistics would."""
    rng = random.Random(7)
    docs = documents(spark, [(i, "x" * int(10 ** rng.uniform(1, 4)), "en", f"site{rng.randrange(30):02}", 0, None, None) for i in range(4000)])
    size = F.octet_length("text")
    ranges = hilbert_shards(docs, 40).groupBy("shard").agg(F.min("source"), F.max("source"), F.min(size), F.max(size)).collect()
    opened = [sum(low <= f"site{s:02}" <= high and small <= 2000 and large >= 1500 for _, low, high, small, large in ranges) for s in range(30)]
    assert sum(opened) / len(opened) <= 8
