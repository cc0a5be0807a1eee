"""Quoted values are found however they are written, and only where all of their words stand together."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

from sourcehealth import jobs
from sourcehealth.operators.privacy import IDENTIFYING_COLUMNS, quoted_values


def plain_words(text):
    return tuple(word for word in re.split(r"""[\s"',:;=()\[\]{}]+""", unicodedata.normalize("NFC", text)) if word)


def plain_audit(lines, values):
    """Every value tried at every word of every line; ``values`` holds column names and texts."""
    sought = {(name, plain_words(value)) for name, value in values if value is not None and plain_words(value)}
    found = Counter()
    for line_id, message in lines:
        said = plain_words(message)
        for name, words in sought:
            if any(said[i : i + len(words)] == words for i in range(len(said) - len(words) + 1)):
                found[line_id, name] += 1
    return {(*key, count) for key, count in found.items()}


def test_matches_a_search_for_every_value(spark):
    # Made-up people and log lines.
    people = [("Nguyễn Văn An", "12 Lê Lợi, Huế"), (unicodedata.normalize("NFD", "Nguyễn Văn An"), None), ("An", "Huế"), ("", " ,; "), ("Ann Lee", "7 Hill Road")]
    lines = [(1, '{"name":"Nguyễn Văn An"}'), (2, unicodedata.normalize("NFD", "to Nguyễn\n Văn An (Huế)")), (3, "ann lee"), (4, "Ann said Lee"), (5, "Ann=Lee, 7 Hill Road"),
             (6, "7 Hill"), (7, ""), (8, "12 Lê Lợi: Huế; An An"), (9, "Annex")]
    source = spark.createDataFrame(people, "recipient_name string, full_address string")
    found = quoted_values(spark.createDataFrame(lines, "line_id long, message string"), source, source.columns)
    assert {tuple(row) for row in found.collect()} == plain_audit(lines, [(name, value) for row in people for name, value in zip(source.columns, row, strict=True)])
    assert found.where("line_id = 8").count() == 2


def test_no_table_is_held_whole_in_memory(spark):
    # Neither side may be broadcast, however small it is taken to be before its texts are split.
    source = spark.createDataFrame([("Ann Lee",)], "recipient_name string")
    found = quoted_values(spark.createDataFrame([(1, "to Ann Lee")], "line_id long, message string"), source, source.columns)
    assert [tuple(row) for row in found.collect()] == [(1, "recipient_name", 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_whole_tables(spark, sf_small):
    source = spark.read.parquet(os.path.join(sf_small, "marketplace_orders.parquet")).select(*IDENTIFYING_COLUMNS).collect()
    lines = [tuple(row) for row in spark.read.parquet(os.path.join(sf_small, "log_lines.parquet")).select("line_id", "message").collect()]
    expected = plain_audit(lines, {(name, row[name]) for row in source for name in IDENTIFYING_COLUMNS})
    assert {tuple(row) for row in jobs.log_privacy_audit(spark, sf_small).collect()} == expected
