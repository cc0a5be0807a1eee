"""Toxicity scores from the significant toxic passages of a text, learnt from labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.llm.common import text_or_empty

TOKEN = re.compile(r"[^\W\d_]+")
# The next constants gave the least log loss in a five-fold cross-validation within labelled documents.
#: Letters that stand for a word's family: a word never seen is judged by the words that begin like it.
STEM = 4
#: Weight, in documents, of the prior behind a family's and a word's own counts.
FAMILY_PRIOR, WORD_PRIOR = 10.0, 8.0
#: What every token takes from a passage's score: only log-odds above it speak for toxicity, so rare words do not.
NEUTRAL = -1.5
#: A segment below this score tells nothing of the tail that the calibration fits.
TAIL_FROM = 0.5


@dataclass
class ToxicityModel:
    """Log-odds of words and word families, the tail of chance passages, and the map from evidence to probability."""

    words: dict[str, float] = field(default_factory=dict)
    families: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = -2.0

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Tokens of the text, and its maximum-scoring segments (first token, stop token, score) in order."""
        tokens = TOKEN.findall(text.lower())
        words, families = self.words, self.families
        scores = [words[t] if t in words else families.get(t[:STEM], NEUTRAL) for t in tokens]
        return len(tokens), maximal_segments(scores)

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The probability of a toxic label, and the passages that chance hardly explains in a text of this length."""
        size, found = self.segments(text)
        chance = math.log(self.rate * size) if size else 0.0
        significant = [(a, b, self.decay * s - chance) for a, b, s in found if self.decay * s > chance]
        evidence = sum(s for _, _, s in significant)
        return 1 / (1 + math.exp(-(self.slope * evidence + self.offset))), significant


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, stop, score): none can be made better by growing or shrinking it.

    One pass: each segment remembers the nearest earlier one that starts from a
    lower running total, so that merging never looks at a segment twice.
    """
    starts: list[int] = []
    lows: list[float] = []
    highs: list[float] = []
    stops: list[int] = []
    lower: list[int] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low = i, before
        while True:
            j = len(lows) - 1
            while j >= 0 and lows[j] >= low:
                j = lower[j]
            if j < 0 or highs[j] >= total:
                break
            start, low = starts[j], lows[j]
            del starts[j:], lows[j:], highs[j:], stops[j:], lower[j:]
        starts.append(start)
        lows.append(low)
        highs.append(total)
        stops.append(i + 1)
        lower.append(j)
    return [(a, b, high - low) for a, b, high, low in zip(starts, stops, highs, lows, strict=True)]


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents and toxic documents per word and, marked with a trailing hyphen, per word family."""
    for batch in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            words = set(TOKEN.findall(text.lower()))
            own = [*words, *{word[:STEM] + "-" for word in words}]
            seen.update(own)
            if label:
                toxic.update(own)
        yield pd.DataFrame({"token": list(seen), "docs": list(seen.values()), "toxic": [toxic[token] for token in seen]})


def _log_odds(toxic: F.Column, docs: F.Column, prior_share: F.Column, weight: float, share: float) -> F.Column:
    posterior = (toxic + weight * prior_share) / (docs + F.lit(weight))
    return F.log(posterior / (1 - posterior)) - math.log(share / (1 - share))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learns from ``labels`` (``doc_id, toxic`` 0 or 1) on at most ``max_documents`` labelled documents.

    The sample goes by a hash of the id. Three quarters of it count in how many
    toxic and other documents a word occurs. A word's log-odds have a Dirichlet
    prior centred on its family's share of toxic documents, and that in turn one
    centred on the overall share; all words and families with evidence enter the
    model, so the sample bounds its size. The last quarter fits the extreme-value tail of
    segments in clean documents and the final map to a probability. With only one
    class of labels, every text gets about that class's probability.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents).toDF("_label_id", "toxic"))
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_or_empty(text_col).alias("text")).join(
        sample, F.col("doc_id") == F.col("_label_id"))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4))
    taught, held = texts.where(fold != 0).select("text", "toxic"), texts.where(fold == 0).select("text", "toxic")
    total, toxic = taught.agg(F.count("toxic"), F.sum("toxic")).first()
    share = ((toxic or 0) + 0.5) / (total + 1)

    counts = taught.mapInPandas(_count_tokens, "token string, docs long, toxic long").groupBy("token").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    is_family = F.col("token").endswith("-")
    families = counts.where(is_family).select(
        F.col("token").alias("family"),
        ((F.col("toxic") + FAMILY_PRIOR * share) / (F.col("docs") + FAMILY_PRIOR)).alias("family_share"))
    words = counts.where(~is_family).withColumn("family", F.concat(F.substring("token", 1, STEM), F.lit("-"))).join(families, "family")
    scored = words.select("token", _log_odds(F.col("toxic"), F.col("docs"), F.col("family_share"), WORD_PRIOR, share)
                          .alias("score"), (F.col("family_share") > 2 * share).alias("family_counts"))
    scored = scored.where("score > 0.5 or family_counts").drop("family_counts").union(
        families.select("family", (F.log(F.col("family_share") / (1 - F.col("family_share"))) - math.log(share / (1 - share)))
                        .alias("score")).where("score > 0.5"))
    best = scored.select("token", "score").collect()
    model = ToxicityModel({r.token: r.score + NEUTRAL for r in best if not r.token.endswith("-")},
                          {r.token[:-1]: r.score + NEUTRAL for r in best if r.token.endswith("-")})
    _calibrate(model, held, share)
    return model


def _calibrate(model: ToxicityModel, held: DataFrame, share: float) -> None:
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*model.segments(text), label) for text, label in zip(batch["text"], batch["toxic"], strict=True)]
            yield pd.DataFrame([(n, [s for _, _, s in found], label) for n, found, label in rows], columns=["n", "scores", "toxic"])

    rows = held.mapInPandas(measured, "n long, scores array<double>, toxic int").collect()
    clean = [r for r in rows if not r.toxic]
    tail = [s - TAIL_FROM for r in clean for s in r.scores if s > TAIL_FROM]
    # One made-up excess keeps the fit defined where clean documents hold no passage at all.
    model.decay = (len(tail) + 1) / (sum(tail) + 1)
    model.rate = (len(tail) + 1) / (sum(r.n for r in clean) + 1) * math.exp(model.decay * TAIL_FROM)
    evidence = np.array([sum(max(0.0, model.decay * s - math.log(model.rate * r.n)) for s in r.scores) for r in rows], dtype=float)
    model.slope, model.offset = _logistic(evidence, np.array([r.toxic for r in rows], dtype=float), share)


def _logistic(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope (not negative) and offset of a logistic regression with one input, held near a weak prior."""
    prior = np.array([1.0, math.log(share / (1 - share))])
    inputs, weights = np.stack((x, np.ones_like(x)), axis=1), prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - y) + 0.1 * (weights - prior)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(float(weights[0]), 0.0), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``score`` (0 to 1) and ``passages``, the significant ones as ``start, stop, evidence`` in tokens.

    Whole texts are read. A null or empty text has no passage and gets the score
    that goes with none. The model is bounded by its number of tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start: int, stop: int, evidence: double>>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [shared.value.judge(text) for text in texts]
            yield pd.DataFrame({"score": [score for score, _ in rows],
                                "passages": [[{"start": a, "stop": b, "evidence": s} for a, b, s in found] for _, found in rows]})

    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), judged(text_or_empty(text_col)).alias("found")).select("doc_id", "found.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score at or above ``threshold``; columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def fine(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.judge(text)[0] < threshold for text in texts], dtype=bool)

    return docs.where(fine(text_or_empty(text_col)))
