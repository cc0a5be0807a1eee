"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string"


def made_up_words(seed: int, count: int, vocabulary: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def odd_documents() -> list[tuple]:
    """Made-up rows: copies, white-space variants, near copies, nulls, empty and very long texts, clashing column names."""
    base = " ".join(made_up_words(1, 300))
    passage = " ".join(made_up_words(2, 60))
    texts = [base, base, base.replace(" ", "\n", 40), base + " ", " " + base.replace(" ", "  "), base + " tail", None, None, "", " \t\r\n\x0b\x0c",
             "one", "one two", "One two", "é ü ß 漢字 \U0001f600   x", "same " * 400, "same " * 90,
             " ".join(made_up_words(3, 100)) + "\n" + passage, passage, passage + " " + " ".join(made_up_words(4, 120)),
             " ".join(made_up_words(5, 30000)), "x" * 50000, " ".join(made_up_words(5, 12)), " ".join(made_up_words(5, 13))]
    rows = [(7 * i % 101, text, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", i, "own", None)
            for i, text in enumerate(texts)]
    return rows


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)


def from_texts(spark, texts):
    return documents(spark, [(i, text, "en", f"s{i % 4}", 0, None, None) for i, text in enumerate(texts)])
