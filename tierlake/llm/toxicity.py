"""Toxicity by two Kneser-Ney models of text, one of toxic and one of ordinary documents.

Both models predict each byte from the four before it. What a class has not seen there falls back to shorter
contexts, and in the end to continuation counts that both classes share, so a rare expression speaks for neither. A document is
as toxic as its worst passage: the highest mean difference of log-likelihoods over a dozen bytes, which a long
ordinary text around an insult cannot dilute. A logistic curve turns that into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm import grams
from tierlake.llm.words import text_bytes

PASSAGE_BYTES = 12
DISCOUNT = 0.75
#: Grams of up to this length have counts that both classes share.
SHARED_LENGTHS = 2


def _kneser_ney(counts: np.ndarray, totals: np.ndarray, kinds: np.ndarray):
    every = np.maximum(totals, 1)
    return np.maximum(counts - DISCOUNT, 0) / every, DISCOUNT * kinds / every, True


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a slight pull towards 0, by Newton's method."""
    at, rows = np.array([0.0, 0.0]), np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (p - y) + 1e-2 * at
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        at = at - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


class ToxicityModel:
    """Fitted models. ``fit`` makes one; ``score`` applies it."""

    def __init__(self, contexts: grams.ContextModel | None, intercept: float, slope: float):
        self.contexts, self.intercept, self.slope = contexts, intercept, slope

    @classmethod
    def fit(cls, texts: DataFrame, text: str = "text", toxic: str = "toxic",
            calibration_documents: int = 20_000) -> ToxicityModel:
        """Learn from labelled texts (1 toxic, 0 ordinary; rows with a null or another label teach nothing).

        Three quarters of the texts are counted; the other quarter, or about ``calibration_documents`` of it, sets
        the logistic curve. Without both classes among the counted
        texts nothing can be told apart, and every text scores the share of toxic labels.
        """
        labelled = texts.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("class")).where(
            "text is not null and class in (0, 1)").withColumn("part", F.pmod(F.xxhash64("text"), F.lit(1 << 30)))
        quarter = 1 << 28
        kinds, codes, counts = grams.count_grams(labelled.where(F.col("part") >= quarter))
        sizes = labelled.where(F.col("part") < quarter).agg(F.count("*"), F.sum("class")).first()
        if len(np.unique(kinds)) < 2 or not sizes[0] or sizes[1] in (0, sizes[0]):
            share = labelled.agg(F.coalesce(F.avg("class"), F.lit(0.0))).first()[0]
            return cls(None, float(np.log((share + 1e-3) / (1 - share + 1e-3))), 0.0)
        full = grams.by_class(kinds, codes, counts, 2)
        shared = (full[0], full[1].sum(axis=1, keepdims=True).repeat(2, axis=1))
        own, both = [full], [shared]
        for length in range(grams.ORDER - 1, 0, -1):
            for levels in (own, both):
                levels.insert(0, grams.shorter(*levels[0], length, distinct=True))
        levels = both[:SHARED_LENGTHS] + own[SHARED_LENGTHS:]
        model = cls(grams.ContextModel(levels, _kneser_ney), 0.0, 1.0)
        most = int(quarter * min(1.0, calibration_documents / sizes[0]))
        rest = labelled.where(F.col("part") < most)
        seen = rest.select(model._passages(rest.sparkSession, F.col("text")).alias("x"), "class").toArrow()
        model.intercept, model.slope = _logistic(seen["x"].to_numpy(), seen["class"].to_numpy())
        return model

    def worst_passages(self, texts: pa.Array) -> np.ndarray:
        """Each text's highest mean of log P(toxic) - log P(ordinary) over ``PASSAGE_BYTES`` bytes; 0 at least."""
        data, offsets = text_bytes(texts)
        worst = np.zeros(len(texts))
        for begin, skip, codes in grams.segments(data, offsets, PASSAGE_BYTES):
            logs = self.contexts.log_probabilities(codes)
            sums = np.concatenate(([0.0], np.cumsum(logs[:, 1] - logs[:, 0], dtype=np.float64)))
            first = np.searchsorted(offsets, begin + skip, "right") - 1
            last = np.searchsorted(offsets, begin + len(codes))
            rows = np.arange(first, last)[np.diff(offsets[first : last + 1]) > 0]
            starts = np.maximum(offsets[rows] - begin, 0)
            ends = np.minimum(offsets[rows + 1] - begin, len(codes))
            at = np.arange(skip, len(codes)) + 1
            low = np.repeat(starts, ends - np.maximum(starts, skip))
            passages = sums[at] - sums[np.maximum(at - PASSAGE_BYTES, low)]
            top = np.maximum.reduceat(passages, np.maximum(starts - skip, 0))
            worst[rows] = np.maximum(worst[rows], top / PASSAGE_BYTES)
        return worst

    def _passages(self, spark, text: Column) -> Column:
        sent = spark.sparkContext.broadcast(self)
        return F.arrow_udf(lambda texts: pa.array(sent.value.worst_passages(texts)), "double")(text)

    def score(self, spark, text: Column | str) -> Column:
        """Probability that the label is toxic, from 0 to 1. Null and empty texts score as harmless as can be."""
        text = F.col(text) if isinstance(text, str) else text
        passages = self._passages(spark, text) if self.contexts else F.lit(0.0)
        return 1 / (1 + F.exp(-(F.lit(self.intercept) + F.lit(self.slope) * passages)))
