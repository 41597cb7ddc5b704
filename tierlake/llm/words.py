"""Words of many texts at once: their byte spans and 64-bit hashes, computed in NumPy.

A word is a run of letters, digits and non-ASCII bytes. Hashes fold A-Z to a-z. The work goes in
segments of 256 KB, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = 1 << 64

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLDED = np.arange(1, 257, dtype=np.uint64)
_FOLDED[0x41:0x5B] += np.uint64(0x20)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit (SplitMix64's finaliser)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % _U64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offset at which each text begins, plus the end. Null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, _U64))):
            steps = np.full(SEGMENT_BYTES + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Spans (byte offsets into all texts), hashes, and each text's first word; ``first`` ends with the total."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of all texts. One of over ``SEGMENT_BYTES`` bytes counts as several, cut from its own start."""
    up, down = _power_tables()
    starts, ends, hashes = [], [], []
    begin, size = 0, len(data)
    while begin < size:
        end = min(begin + SEGMENT_BYTES, size)
        inside = _IN_WORD[data[begin:end]]
        if end < size and inside[-1]:
            # Not within a word, if it can be helped: end after the last byte outside words or before a text.
            gaps = np.flatnonzero(~inside[-4096:])
            gaps = gaps + max(0, len(inside) - 4096) if len(gaps) else np.flatnonzero(~inside)
            text = offsets[np.searchsorted(offsets, end, "right") - 1] - begin
            stop = max(int(gaps[-1]) + 1 if len(gaps) else 0, int(text))
            if stop > 0:
                end, inside = begin + stop, inside[:stop]
        fresh = np.zeros(len(inside) + 1, bool)
        fresh[[0, -1]] = True
        fresh[offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin] = True
        padded = np.concatenate(([False], inside, [False]))
        first = np.flatnonzero(inside & (~padded[:-2] | fresh[:-1]))
        last = np.flatnonzero(inside & (~padded[2:] | fresh[1:])) + 1
        sums = np.zeros(len(inside) + 1, np.uint64)
        np.cumsum(_FOLDED[data[begin:end]] * up[: len(inside)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + begin)
        ends.append(last + begin)
        begin = end
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    where = np.concatenate(starts)
    return Words(where, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(where, offsets))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 18, most_rows: int = 250):
    """Cut a batch into runs of up to ``most_rows`` rows and ``most_bytes`` of text (a longer text stands alone)."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, "right")) - 1
        end = min(max(end, begin + 1), begin + most_rows, batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
