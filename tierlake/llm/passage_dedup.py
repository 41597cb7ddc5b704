"""Passages that several documents share, by content-defined chunks.

A gear hash rolls over the bytes. A chunk ends at the word whose hash is less than those of its neighbours on
either side, so an insertion moves the chunks around it and no others. Chunks with the same digest are the same
words; a run of chunks that an earlier document has too is a repeated passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.words import find_words, mix, slices, text_bytes

NEIGHBOURS = 3
MOST_WORDS = 64
_GEAR = (mix(np.arange(256, dtype=np.uint64), 9) >> np.uint64(32)).astype(np.uint32)
_GEAR[0x41:0x5B] = _GEAR[0x61:0x7B]


def gear(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the 16 bytes up to it: every byte's number, shifted once for each byte since."""
    out = _GEAR[data]
    for step in (1, 2, 4, 8):
        out[step:] += out[:-step] << np.uint32(step)
    return out


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words, begin, digest) of every chunk; ``begin`` is a byte of the text."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    total = len(words.hashes)
    if not total:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.int64),)
    # The hash may look into the text before only within 16 bytes of a text's start.
    at = mix(gear(data)[words.ends - 1].astype(np.uint64))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    least = np.ones(total, bool)
    for step in range(1, NEIGHBOURS + 1):
        near = text[step:] == text[:-step]
        least[step:] &= ~near | (at[step:] < at[:-step])
        least[:-step] &= ~near | (at[:-step] < at[step:])
    starts = np.zeros(total, bool)
    starts[1:] = least[:-1]
    starts[words.first[:-1][np.diff(words.first) > 0]] = True
    # Where one word repeats for long no hash is less than its neighbours: cut by length.
    order = np.arange(total)
    starts |= (order - np.maximum.accumulate(np.where(starts, order, 0))) % MOST_WORDS == 0
    first = np.flatnonzero(starts)
    nth = order - np.repeat(first, np.diff(np.append(first, total)))
    digest = np.add.reduceat(mix(words.hashes ^ mix(nth.astype(np.uint64), 7)), first)
    return (text[first], first - words.first[text[first]], np.diff(np.append(first, total)),
            words.starts[first] - offsets[text[first]], digest.view(np.int64))


def _chunk_rows(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            text, word, words, begin, digest = chunks(part.column("text"))
            number = np.arange(len(text)) - np.searchsorted(text, text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(text)), pa.array(digest), pa.array(number.astype(np.int32)),
                 pa.array(word.astype(np.int32)), pa.array(words.astype(np.int32))],
                ["doc", "digest", "chunk", "word", "words"])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 20) -> DataFrame:
    """Passages of ``min_words`` words or more that a document with a smaller id has too.

    Returns ``doc``, ``first_doc`` (the smallest id for most of the words), ``begin_word`` and ``end_word`` (the
    passage is those words of the document, the last excluded). Words are compared without regard to A-Z or a-z and to
    what stands between them. A passage is found by its whole chunks, so up to about ten words at either end may be left
    out. Rows with the same id are one document; rows without an id, and null or empty texts, repeat nothing.
    """
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    rows = texts.mapInArrow(_chunk_rows, "doc long, digest long, chunk int, word int, words int")
    shared = rows.groupBy("digest").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last")).where(
        "first_doc < last").select("digest", "first_doc")
    again = rows.join(shared, "digest").where("doc > first_doc").groupBy("doc", "chunk", "word", "words").agg(
        F.min("first_doc").alias("first_doc"))
    by_doc = Window.partitionBy("doc").orderBy("chunk", "word", "words")
    runs = again.withColumn("run", F.col("chunk") - F.dense_rank().over(by_doc))
    owners = runs.groupBy("doc", "run", "first_doc").agg(
        F.sum("words").alias("words"), F.min("word").alias("begin_word"), F.max(F.col("word") + F.col("words")).alias("end_word"))
    return owners.groupBy("doc", "run").agg(
        F.max_by("first_doc", F.struct("words", -F.col("first_doc"))).alias("first_doc"),
        F.min("begin_word").alias("begin_word"), F.max("end_word").alias("end_word"), F.sum("words").alias("n_words"),
        F.max("words").alias("most"),
    ).where((F.col("n_words") >= min_words) & (F.col("most") * 2 >= min_words)).select(
        "doc", "first_doc", "begin_word", "end_word")
