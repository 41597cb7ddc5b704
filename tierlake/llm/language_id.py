"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts of up to four bytes. A byte costs what its longest known context
says; a byte that never followed that context costs the context's escape code and is then looked up in the
next shorter one. The statistics are frozen after fitting, so a text's code length is exact and the same
everywhere. The language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm import grams
from tierlake.llm.words import text_bytes

UNDETERMINED = "und"


def _escape(counts: np.ndarray, totals: np.ndarray, kinds: np.ndarray):
    # Method C: the escape counts as often as there are kinds of bytes after the context.
    every = np.maximum(totals + kinds, 1)
    return counts / every, kinds / every, False


class LanguageModel:
    """Fitted statistics. ``fit`` makes one; ``detect`` applies it."""

    def __init__(self, languages: list[str], contexts: grams.ContextModel | None):
        self.languages, self.contexts = languages, contexts

    @classmethod
    def fit(cls, texts: DataFrame, text: str = "text", language: str = "lang",
            documents_per_language: int = 2000) -> LanguageModel:
        """Learn from labelled texts. Rows with a null text or language teach nothing.

        Of a language with more than ``documents_per_language`` texts, about that many are used, picked by the
        hash of the text.
        """
        labelled = texts.select(F.col(text).alias("text"), F.col(language).alias("name")).dropna()
        sizes = {r["name"]: r["count"] for r in labelled.groupBy("name").count().collect()}
        names = sorted(sizes)
        if not names:
            return cls([], None)
        kept = F.lit(False)
        kind = F.lit(None).cast("int")
        for i, name in enumerate(names):
            share = min(1.0, documents_per_language / sizes[name])
            own = F.col("name") == name
            kept = kept | (own & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))))
            kind = F.when(own, i).otherwise(kind)
        found = grams.count_grams(labelled.where(kept).select(kind.alias("class"), "text"))
        full = grams.by_class(*found, len(names))
        levels = [grams.shorter(*full, length) for length in range(1, grams.ORDER)] + [full]
        return cls(names, grams.ContextModel(levels, _escape))

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Code length of each text in bits, per language, and its bytes."""
        data, offsets = text_bytes(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for begin, _, codes in grams.segments(data, offsets):
            costs = self.contexts.log_probabilities(codes)
            first = np.searchsorted(offsets, begin, "right") - 1
            last = np.searchsorted(offsets, begin + len(codes))
            rows = np.arange(first, last)[np.diff(offsets[first : last + 1]) > 0]
            starts = np.maximum(offsets[rows] - begin, 0)
            total[rows] -= np.add.reduceat(costs, starts, axis=0, dtype=np.float64)
        return total / np.log(2), np.diff(offsets)

    def detect(self, spark, text: Column | str) -> Column:
        """Struct of ``lang``, ``score`` and ``bits_per_byte`` for each text.

        ``score`` is the language's posterior probability, each being as likely beforehand. A text that is null or
        has no letter gets ``und`` and 0; so does every text if the model was fitted on nothing.
        """
        text = F.col(text) if isinstance(text, str) else text
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("bits_per_byte"))
        if not self.languages:
            return nothing
        sent = spark.sparkContext.broadcast(self)

        def detect(texts: pa.Array) -> pa.Array:
            model = sent.value
            bits, sizes = model.bits(texts)
            best = bits.argmin(axis=1) if len(texts) else np.zeros(0, int)
            least = bits[np.arange(len(best)), best]
            score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(score),
                 pa.array(least / np.maximum(sizes, 1))], ["lang", "score", "bits_per_byte"])

        found = F.arrow_udf(detect, "lang string, score double, bits_per_byte double")(text)
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)
