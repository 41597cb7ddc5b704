"""Byte context models: which byte follows the bytes before it, for several classes of text at once.

A gram is a run of ``order`` bytes packed into one integer: a context and the byte that followed it.
Spark counts grams per class; the counts become a frozen table of log-probabilities that tasks look up
in NumPy, a segment of 128 KB at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.words import slices, text_bytes

ORDER = 5
SEGMENT_BYTES = 1 << 17
_START = 0x20  # what a text's first bytes have before them
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _suffix(codes: np.ndarray, length: int) -> np.ndarray:
    return codes & np.uint64((1 << (8 * length)) - 1)


def segments(data: np.ndarray, offsets: np.ndarray, before: int = 0) -> Iterator[tuple[int, int, np.ndarray]]:
    """(begin, skip, grams): the grams that end at each byte from begin on. The first ``skip`` of them (up to
    ``before``) repeat the end of the previous segment. Letters A-Z read as a-z."""
    for begin in range(0, len(data), SEGMENT_BYTES):
        end = min(begin + SEGMENT_BYTES, len(data))
        low = max(0, begin - before - ORDER)
        part = _LOWER[data[low:end]]
        codes = part.astype(np.uint64)
        for back in range(1, ORDER):
            codes[back:] |= part[:-back].astype(np.uint64) << np.uint64(8 * back)
        texts = slice(np.searchsorted(offsets, low), np.searchsorted(offsets, end))
        starts, ends = offsets[:-1][texts] - low, np.minimum(offsets[1:][texts] - low, end - low)
        fill = np.uint64(int.from_bytes(bytes([_START]) * ORDER))
        for at in range(ORDER - 1):
            here = (starts + at)[starts + at < ends]
            held = codes[here - 1] if at else fill
            codes[here] = _suffix((held << np.uint64(8)) | part[here].astype(np.uint64), ORDER)
        skip = min(before, begin)
        yield begin - skip, skip, codes[begin - skip - low :]


def count_grams(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class, gram, documents) for ``texts`` (columns ``class`` int and ``text``): in how many texts of the class
    the gram occurs. Counted on the cluster. All grams are kept, also those seen once, which may be all that a small
    class has; so the table grows with the texts, and callers bound it by how many texts they give."""

    def count(batches):
        for part in (part for batch in batches for part in slices(batch, "text")):
            kinds = part.column("class").to_numpy(zero_copy_only=False)
            for kind in np.unique(kinds):
                found = [np.zeros(0, np.uint64)]
                for row in part.column("text").filter(pa.array(kinds == kind)):
                    data, offsets = text_bytes(pa.array([row.as_py()], pa.large_string()))
                    own = [np.unique(codes) for _, _, codes in segments(data, offsets)]
                    found += [np.unique(np.concatenate(own))] if len(own) > 1 else own
                grams, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(grams), kind, np.int32)), pa.array(grams.astype(np.int64)), pa.array(times)],
                    ["class", "gram", "documents"])

    counted = (
        texts.select("class", "text").mapInArrow(count, "class int, gram long, documents long")
        .groupBy("class", "gram").agg(F.sum("documents").alias("documents"))
    )
    found = counted.toArrow()
    kinds, grams, times = (found.column(c).to_numpy() for c in ("class", "gram", "documents"))
    return kinds, grams.astype(np.uint64), times.astype(np.float64)


class Index:
    """Positions of 64-bit keys in a sorted array: a hash table answers most, a binary search the rest."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(4, int(len(keys)).bit_length() + 2))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self.slots[self._slot(keys)]
        rest = np.flatnonzero(self.keys[at] != keys)
        near = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
        at[rest] = np.where(self.keys[near] == keys[rest], near, -1)
        return at


@dataclass
class Level:
    """Grams of one length: log-probability per class of those seen, and what a context adds for others."""

    grams: Index
    logs: np.ndarray
    contexts: Index
    backoff: np.ndarray


#: (counts of grams, total of each one's context, kinds of bytes after that context) -> (share of the gram, share
#: left to shorter contexts, whether both add up for a gram that was seen)
Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, bool]]


class ContextModel:
    """Frozen log-probabilities of the next byte for each class, from the longest context that was seen."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], rule: Rule):
        """levels: for gram lengths 1, 2, ...: sorted grams and their counts (grams x classes)."""
        self.levels: list[Level] = []
        self.classes = levels[0][1].shape[1]
        for grams, counts in levels:
            contexts, of = np.unique(grams >> np.uint64(8), return_inverse=True)
            totals, kinds = np.zeros((2, len(contexts), self.classes))
            np.add.at(totals, of, counts)
            np.add.at(kinds, of, counts > 0)
            share, left, both = rule(counts, totals[of], kinds[of])
            seen = totals[of] > 0
            lower = np.exp(self.log_probabilities(grams).astype(np.float64))
            shorter = np.where(seen, left, 1) * lower
            chance = np.where(seen & (counts > 0), share + (shorter if both else 0), shorter)
            rest = np.ones((len(contexts), self.classes))
            rest[of] = np.where(seen, left, 1)
            self.levels.append(Level(Index(grams), np.log(chance).astype(np.float32),
                                     Index(contexts), np.log(rest).astype(np.float32)))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithms, grams x classes."""
        logs = np.zeros((len(grams), self.classes), np.float32)
        left = np.arange(len(grams))
        for length in range(len(self.levels), 0, -1):
            level, codes = self.levels[length - 1], _suffix(grams[left], length)
            at = level.grams.find(codes)
            hit = at >= 0
            logs[left[hit]] += level.logs[at[hit]]
            left, codes = left[~hit], codes[~hit]
            if not len(left):
                return logs
            at = level.contexts.find(codes >> np.uint64(8))
            logs[left[at >= 0]] += level.backoff[at[at >= 0]]
        logs[left] -= np.float32(np.log(256))
        return logs


def by_class(kinds: np.ndarray, grams: np.ndarray, counts: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams and a column of counts for each class."""
    keys, at = np.unique(grams, return_inverse=True)
    table = np.zeros((len(keys), classes))
    np.add.at(table, (at, kinds), counts)
    return keys, table


def shorter(grams: np.ndarray, table: np.ndarray, length: int, distinct: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the grams' last ``length`` bytes: summed, or if ``distinct`` the number of grams that end so."""
    keys, at = np.unique(_suffix(grams, length), return_inverse=True)
    out = np.zeros((len(keys), table.shape[1]))
    np.add.at(out, at, table > 0 if distinct else table)
    return keys, out
