"""Draw the documents of a large corpus that resemble a small target corpus.

Words and short runs of words are counted in a fixed number of buckets, once over all documents and once over the
target. A bucket's gain says how much more common it is in the target. A document's weight is the sum of the gains of
its features, and a draw without replacement picks documents in proportion to those weights: each weight gets a
random number from a Gumbel distribution added, and the highest sums win (importance resampling).

The words come from an untrained pre-tokeniser of the tokenizers library, as offsets into the lower-cased text. A
feature is the stretch between the start of one word and the end of another.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.words import slices
from tierlake.operators.ordering import global_row_number
from tierlake.session import new_path, remove_path

#: Runs of lower-case letters and digits; every character beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Longer texts are split up in stretches of about so many characters, between words.
STRETCH = 1 << 18
#: A task remembers the buckets of so many features.
REMEMBERED = 1 << 19


@functools.cache
def _splitter():
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text with A-Z lower-cased, in order, one list for each stretch of the text."""
    from tokenizers import PreTokenizedString

    text, begin = text.encode().lower().decode(), 0
    while begin < len(text):
        gap = _GAP.search(text, begin + STRETCH)
        end = gap.start() if gap else len(text)
        split, data = PreTokenizedString(text[begin:end]), text[begin:end].encode()
        _splitter().pre_tokenize(split)
        yield [data[a:b] for _, (a, b), _ in split.get_splits("original", "byte")]
        begin = end


class FeatureBuckets(dict):
    """Maps a feature's bytes to its bucket, ``crc32 % buckets``."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[feature] = zlib.crc32(feature) % self.buckets
        return found

    def of(self, text: str, longest: int) -> tuple[int, np.ndarray]:
        """How many words a text has, and the buckets of all its runs of 1 to ``longest`` words."""
        n_words, found, before = 0, [], []
        for words in words_of(text):
            n_words += len(words)
            found.append(np.fromiter(map(self.__getitem__, words), np.uint32, len(words)))
            if longest > 1:
                # Runs may begin in the stretch before this one. Offsets are those in the words joined by spaces.
                words = before + words
                joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
                starts = ends - [len(w) for w in words]
                for size in range(2, longest + 1):
                    first = max(0, len(before) - size + 1)
                    spans = zip(starts[first : len(words) - size + 1].tolist(), ends[first + size - 1 :].tolist())
                    found.append(np.array([self[joined[a:b]] for a, b in spans], np.uint32))
                before = words[1 - longest :]
        return n_words, np.concatenate(found) if found else np.zeros(0, np.uint32)


def _bucketed(docs: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Per document of (doc_id, text): ``n_words``, and ``features``, its features' buckets as 32-bit integers."""

    def read(batches):
        known = FeatureBuckets(buckets)
        for part in (part for batch in batches for part in slices(batch, "text")):
            rows = [known.of(text.as_py() or "", longest) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([found.tobytes() for _, found in rows], pa.binary())], ["doc_id", "n_words", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(read, f"doc_id {id_type}, n_words long, features binary")


def _histogram(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds. Every task sends one row for each bucket at most."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column("features"):
                total += np.bincount(np.frombuffer(features.as_py(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = bucketed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():  # as many rows as there are buckets
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share in the target over its share in the corpus, rounded
    down. Every bucket counts as holding one feature more than it does."""
    many, few = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * many / ((s + 1) * few)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def rank_by_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                   buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Weigh every document of ``docs`` (doc_id, text) by its likeness to the texts of ``target`` and draw some.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down. The result has a row for
    each document: ``doc_id``, ``n_features``, ``weight``, ``score`` (the weight and the document's random number) and
    ``rank`` (1 for the highest score; null if not drawn). Equal scores go by the smaller id. The random number depends
    on ``seed`` and the id alone, so a rerun draws the same documents.

    Null and empty texts have no words. Repeated rows count each. Other columns are ignored. Without documents the
    result is empty, and an empty target favours documents with rare words.

    Texts are split once; their features are kept as Parquet in the session's shared folder until documents are ranked.
    The gains are a table of ``buckets`` integers, whatever the size of the corpus.
    """
    spark = docs.sparkSession
    path = new_path(spark, "features")
    _bucketed(docs.select("doc_id", "text"), buckets, longest).write.parquet(path)
    bucketed = spark.read.parquet(path)
    wanted = _bucketed(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest)
    gains = bucket_gains(_histogram(bucketed, buckets), _histogram(wanted, buckets))

    def weigh(features: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(f.as_py(), np.uint32)].sum()) for f in features], pa.int64())

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    scored = bucketed.select(
        "doc_id", "n_words", (F.length("features") / 4).cast("long").alias("n_features"),
        F.arrow_udf(weigh, "long")("features").alias("weight"),
    ).withColumn("score", F.col("weight") + gumbel)
    enough = F.col("n_words") >= least_words
    places = bucketed.where(enough).count() * percent // 100
    ordered = global_row_number(scored, [enough.desc(), F.col("score").desc(), F.col("doc_id").asc()], "place")
    remove_path(spark, path)
    return ordered.select("doc_id", "n_features", "weight", "score",
                          F.when(enough & (F.col("place") <= places), F.col("place")).alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The documents that :func:`rank_by_target` draws, with all their columns. Those without an id never are."""
    drawn = rank_by_target(docs, target, **settings).where("rank IS NOT NULL").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")
