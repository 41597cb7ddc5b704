"""Byte-level BPE encoding and decoding with a fixed vocabulary.

Short texts are encoded whole. A long text is halved again and again, the pieces are encoded in
parallel, and neighbours are joined by encoding a window of tokens around the seam anew. The window
grows until its first token is the left side's own and its last token the right side's own. Two
neighbouring tokens depend on each other only, so that agreement makes the joined ids those of the
whole text. Text without any split point, such as a run of a million letters, is handled the same way.
"""

from __future__ import annotations

import functools
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tierlake.llm.words import slices

#: Texts of more bytes are encoded in pieces.
PIECE_BYTES = 1 << 16
#: How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that \s matches there.
WHITE_SPACE = frozenset(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                  0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def _byte_letters() -> dict[str, int]:
    """The characters by which vocabulary files spell bytes: printable Latin-1 ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The tokens and the added tokens in the JSON text of a tokenizer file of byte-level BPE, with their ids."""
    file = json.loads(definition)
    model, split = file["model"], file.get("pre_tokenizer") or {}
    if (model.get("type"), split.get("type"), split.get("add_prefix_space")) != ("BPE", "ByteLevel", False) \
            or file.get("normalizer"):
        raise ValueError("only byte-level BPE without normalising is supported")
    added = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
    letters = _byte_letters()
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("merges must be numbered in the order in which they apply")
    return {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if token not in added}, added


class BytePairEncoder:
    """Encoder and decoder for the tokens that :func:`read_vocabulary` finds in a file."""

    def __init__(self, tokens: tuple[dict[bytes, int], dict[str, int]], piece_bytes: int = PIECE_BYTES, threads: int = 2):
        import tiktoken

        ranks, added = tokens
        self.core = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
        self.piece_bytes, self.threads = piece_bytes, threads
        self.added = [t.encode() for t in added]
        self.lengths = np.zeros(max([*ranks.values(), *added.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.lengths[i] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        return self.core.encode_to_numpy(text, allowed_special="all")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without special tokens around it."""
        if len(text) <= self.piece_bytes // 4 or len(data := text.encode()) <= self.piece_bytes:
            return self._ids(text)
        pieces: list[str] = []
        tree = self._halve(data, 0, len(data), pieces)
        with ThreadPoolExecutor(self.threads) as pool:
            ids = list(pool.map(self._ids, pieces))

        def joined(node, begin: int, end: int) -> np.ndarray:
            if isinstance(node, int):
                return ids[node]
            cut, left, right = node
            return self._seam(data, cut, joined(left, begin, cut), joined(right, cut, end))

        return joined(tree, 0, len(data))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; special tokens keep their spelling."""
        return self.core.decode(ids, errors="replace")

    def _halve(self, data: bytes, begin: int, end: int, pieces: list[str]):
        if end - begin > self.piece_bytes:
            middle = (begin + end) // 2
            for cut in range(middle, end):
                if self._can_cut(data, cut):
                    return cut, self._halve(data, begin, cut, pieces), self._halve(data, cut, end, pieces)
        pieces.append(data[begin:end].decode())
        return len(pieces) - 1

    def _can_cut(self, data: bytes, cut: int) -> bool:
        """Whether both sides of the cut fall into the words that the split pattern finds in the whole text.

        One word may continue across the cut. White space before a word, contractions and added tokens
        are read together with their neighbours, so no cut goes there.
        """
        if data[cut] & 0xC0 == 0x80 or b"'" in data[max(0, cut - 2) : cut + 1]:
            return False
        before = data[max(0, cut - 4) : cut].decode(errors="ignore")[-1:]
        after = data[cut : cut + 4].decode(errors="ignore")[:1]
        if before in WHITE_SPACE and after not in WHITE_SPACE:
            return False
        return all(data.find(t, max(0, cut - len(t) + 1), cut + len(t) - 1) < 0 for t in self.added)

    def _seam(self, data: bytes, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of both sides of a cut together, given those of each."""
        tokens = 8
        while True:
            i, p = max(0, len(left) - tokens), cut - int(self.lengths[left[-tokens:]].sum())
            while i > 0 and not self._can_cut(data, p):
                i -= 1
                p -= int(self.lengths[left[i]])
            j, q = min(tokens, len(right)), cut + int(self.lengths[right[:tokens]].sum())
            while j < len(right) and not self._can_cut(data, q):
                q += int(self.lengths[right[j]])
                j += 1
            window = self._ids(data[p:q].decode())
            if (i == 0 or window[0] == left[i]) and (j == len(right) or window[-1] == right[j - 1]):
                return np.concatenate((left[:i], window, right[j:]))
            tokens *= 4


class _Vocabulary:
    """Sent to the tasks as tokens and their ids. A Python worker builds the encoder once, from those alone, and lets go of
    it with the broadcast."""

    def __init__(self, definition: str, piece_bytes: int):
        self.tokens, self.piece_bytes = read_vocabulary(definition), piece_bytes

    @functools.cached_property
    def encoder(self) -> BytePairEncoder:
        return BytePairEncoder(self.tokens, self.piece_bytes)


class BytePairColumns:
    """Column expressions that encode and decode with one tokenizer file.

    The file is read where the job starts and sent to the tasks once; it is a vocabulary of a few
    megabytes, and one of over 64 MB is refused.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, piece_bytes: int = PIECE_BYTES):
        with open(tokenizer_file, encoding="utf-8") as f:
            definition = f.read(64 << 20)
            if f.read(1):
                raise ValueError(f"{tokenizer_file} is too large for a vocabulary")
        sent = spark.sparkContext.broadcast(_Vocabulary(definition, piece_bytes))

        def encode(texts: pa.Array) -> pa.Array:
            encoder = sent.value.encoder
            return _lists([encoder.encode(text.as_py() or "") for text in texts])

        def decode(ids: pa.Array) -> pa.Array:
            encoder = sent.value.encoder
            return pa.array([encoder.decode(row) for row in _rows(ids)], pa.string())

        self.vocabulary = sent
        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "string")

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text, ``array<int>``. Null and empty texts have no tokens."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of token ids; special tokens keep their spelling. Null reads as no tokens."""
        return self._decode(ids)


    def round_trip(self, docs: DataFrame, text: str = "text", ids: str = "token_ids",
                   decoded: str = "decoded_text") -> DataFrame:
        """``docs`` with two more columns: each text's ids, and the text that they decode to.

        Columns of these names are replaced, so ``decoded`` may be ``text`` itself. Every text is encoded once, and
        about 256 KB of texts are held at a time.
        """
        new = {ids.lower(), decoded.lower()}
        kept = [f for f in docs.schema.fields if f.name.lower() not in new]
        schema = StructType([*kept, StructField(ids, ArrayType(IntegerType())), StructField(decoded, StringType())])
        sent = self.vocabulary

        def convert(batches):
            for part in (part for batch in batches for part in slices(batch, text)):
                rows = [sent.value.encoder.encode(t.as_py() or "") for t in part.column(text)]
                texts = pa.array([sent.value.encoder.decode(row) for row in rows], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), _lists(rows), texts],
                                                 [*(f.name for f in kept), ids, decoded])

        return docs.mapInArrow(convert, schema)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.empty(ends[-1], np.int32)
    for begin, row in zip(ends, rows):
        values[begin : begin + len(row)] = row
    return pa.ListArray.from_arrays(ends, values)


def _rows(ids: pa.Array) -> list[np.ndarray]:
    values = ids.flatten().cast(pa.int32()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.split(values, ends[:-1]) if len(ids) else []


def ids_digest(ids: Column | str) -> Column:
    """SHA-256 (hex) of token ids written as little-endian unsigned 32-bit integers."""

    def digest(ids: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in _rows(ids)], pa.string())

    return F.arrow_udf(digest, "string")(ids)
