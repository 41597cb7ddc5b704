"""Find licence notices in documents, also reworded ones.

Runs of three words are hashed, and of every three neighbouring hashes the least is kept (winnowing; Schleimer,
Wilkerson and Aiken, 2003), so a text and a notice that share five words in a row share a fingerprint. An
inverted index of the notices' fingerprints gives candidates; aligning the notice with the words around the hit
tells how much of it is there, and where.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.license_texts import NOTICES
from tierlake.llm.words import find_words, mix, slices, text_bytes

RUN_WORDS = 3
WINDOW = 3


def fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of runs of words, and the word at which each begins."""
    runs = hashes[: max(0, len(hashes) - RUN_WORDS + 1)].copy()
    for i in range(1, RUN_WORDS):
        runs = mix(runs) ^ hashes[i : i + len(runs)]
    if len(runs) > WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
        at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    else:
        at = np.arange(len(runs))  # a short notice keeps all
    return runs[at], at


def align(notice: np.ndarray, words: np.ndarray, shift: int, band: int) -> list[tuple[int, int]]:
    """Longest common subsequence of a notice and a text, as (word of the notice, word of the text).

    Only words of the text within ``band`` of ``shift`` plus their place in the notice are looked at.
    """
    width = 2 * band + 1
    best = np.zeros((len(notice) + 1, width + 1), np.int32)
    at = np.arange(width) - band + shift
    for i, word in enumerate(notice):
        place = at + i
        inside = (place >= 0) & (place < len(words))
        same = inside & (words[np.clip(place, 0, len(words) - 1)] == word)
        # One row on, the band lies one word further: straight down is one column to the right.
        best[i + 1, :width] = np.maximum.accumulate(np.maximum(best[i, :width] + same, best[i, 1:]))
    pairs, i, j = [], len(notice), width - 1
    while i > 0 and j >= 0 and best[i, j]:
        if j and best[i, j - 1] == best[i, j]:
            j -= 1
        elif best[i - 1, j + 1] == best[i, j]:
            i, j = i - 1, j + 1
        else:
            pairs.append((i - 1, int(at[j]) + i - 1))
            i -= 1
    return pairs[::-1]


def contains(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of a phrase stand side by side in a text."""
    return len(words) >= len(phrase) and bool(
        (np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


class LicenseScanner:
    """An index of notices. Its size depends on them alone; a scan needs no shuffle. Of a notice's words, those in square
    brackets must all be there for it to be found."""

    def __init__(self, notices=NOTICES, least_coverage: float = 0.8, band: int = 8):
        self.names, self.least, self.band = [name for name, _ in notices], least_coverage, band
        words = find_words(*text_bytes(pa.array([text for _, text in notices])))
        self.notices = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.needed = [[find_words(*text_bytes(pa.array([phrase]))).hashes for phrase in re.findall(r"\[(.*?)\]", text)]
                       for _, text in notices]
        found = [(*pair, n) for n, notice in enumerate(self.notices) for pair in zip(*fingerprints(notice))]
        found.sort()
        self.keys, self.places, self.owners = (np.array(c, t) for c, t in zip(zip(*found), (np.uint64, int, int)))

    def scan_words(self, hashes: np.ndarray) -> list[tuple[int, float, int, int]]:
        """(notice, coverage, first word, last word) of every notice found; of overlapping ones the longest match."""
        # Whatever begins or ends a text may be outside its winnowed hashes, so notices are looked up in all runs.
        runs = hashes[: max(0, len(hashes) - RUN_WORDS + 1)].copy()
        for i in range(1, RUN_WORDS):
            runs = mix(runs) ^ hashes[i : i + len(runs)]
        low, high = np.searchsorted(self.keys, runs, "left"), np.searchsorted(self.keys, runs, "right")
        shifts: dict[int, list[int]] = {}
        for at in np.flatnonzero(high > low):
            for k in range(low[at], high[at]):
                shifts.setdefault(int(self.owners[k]), []).append(int(at - self.places[k]))
        found = []
        for n, own in shifts.items():
            last = None
            for shift in sorted(own):
                if last is None or shift > last + self.band // 2:
                    last = shift
                    pairs = align(self.notices[n], hashes, shift, self.band)
                    if len(pairs) >= self.least * len(self.notices[n]) and all(
                            contains(hashes[pairs[0][1] : pairs[-1][1] + 1], phrase) for phrase in self.needed[n]):
                        found.append((len(pairs), n, pairs[0][1], pairs[-1][1]))
        kept: list[tuple[int, float, int, int]] = []
        for matched, n, begin, end in sorted(found, key=lambda x: (-x[0], x[1], x[2])):
            if all(end < b or begin > e for _, _, b, e in kept):
                kept.append((n, matched / len(self.notices[n]), begin, end))
        return sorted(kept, key=lambda x: x[2])

    def scan(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """A row for each notice found: ``doc``, ``license``, ``coverage`` (share of the notice's words, in order),
        ``begin`` and ``end`` (characters of the text) and the ``passage``. Null and empty texts have none."""
        scanner = docs.sparkSession.sparkContext.broadcast(self)

        def scan(batches):
            for batch in batches:
                for part in slices(batch, "text"):
                    yield scanner.value._scan_batch(part)

        return docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where("text is not null").mapInArrow(
            scan, f"doc {docs.schema[doc_id].dataType.simpleString()}, license string, coverage double, begin long, "
                  "end long, passage string")

    def _scan_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets)
        rows, out = [], []
        for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            for n, coverage, first, last in self.scan_words(words.hashes[a:b]):
                begin, end = words.starts[a + first], words.ends[a + last]
                before = len(data[offsets[row] : begin].tobytes().decode())
                passage = data[begin:end].tobytes().decode()
                rows.append(row)
                out.append((self.names[n], coverage, before, before + len(passage), passage))
        columns = list(zip(*out)) if out else [()] * 5
        types = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["doc", "license", "coverage", "begin", "end", "passage"])
