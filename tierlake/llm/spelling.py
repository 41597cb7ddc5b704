"""Group the spelling variants of words: misspellings point to the frequent word that they resemble.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Near words are found in a trie
of letter counts. Its levels stand for groups of letters; a word goes down by how many letters it has of the first
group, of the second, and so on. A near word can have one letter more in one group (a surplus), one fewer in another
(a deficit), or both, so a search goes down the trie with a budget of one each. Few words lie where it ends, and their
letters are compared.

The trie is never in one place. Each task has the words of one subtree, and the words of others whose searches lead there.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.session import new_path, remove_path

#: Letters that have a level of the trie to themselves. All others share the levels after them, by code point.
LETTERS = "enitaorhsulcdgbfmwzqxyvpkj"
LEVELS = len(LETTERS) + 6
#: Subtrees begin at the first level where none has more words, or at this level at the latest.
SUBTREE_WORDS, DEEPEST = 1 << 15, 12
#: A search ends at nodes of up to so many words.
LEAF_WORDS = 48
#: Code points that are compared for all pairs at once; the rest of longer words is compared one by one.
WIDTH = 24
#: Texts are split up in pieces of about so many characters, between words.
PIECE = 1 << 16


def text_words(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """A row (doc_id, word) for every run of ``letters`` in the texts of ``docs``, with A-Z lower-cased. Null texts have none."""
    upper = "".join(map(chr, range(0x41, 0x5B)))
    text = F.translate("text", upper, upper.lower())
    pieces = F.when(F.length("text") <= PIECE, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}[{letters}]*+"), F.lit(0)))
    pieces = docs.select("doc_id", F.explode(pieces).alias("piece"))
    return pieces.select("doc_id", F.explode(F.regexp_extract_all("piece", F.lit(f"[{letters}]+"), F.lit(0))).alias("word"))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each level every word has, 255 at most."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    level = len(LETTERS) + points % (LEVELS - len(LETTERS))
    for i, letter in enumerate(LETTERS):
        level[points == ord(letter)] = i
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * LEVELS + level, minlength=len(words) * LEVELS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(len(words), LEVELS)


def one_edit(longer: str, other: str) -> bool:
    """Whether one letter deleted from the first word or replaced in it gives the second."""
    cut = next((i for i, (a, b) in enumerate(zip(longer, other)) if a != b), len(other))
    return longer != other and longer[cut + 1 :] == other[cut + (len(longer) == len(other)) :]


class Subtree:
    """The words whose first ``level`` counts are alike, and visitors: words that have spent a surplus, or both, on the way.

    ``spent`` is 0 for the subtree's own words, 1 after a surplus and 2 after both.
    """

    def __init__(self, words: list[str], spent: np.ndarray, level: int):
        self.words, self.level = words, level
        self.counts = letter_counts(words)
        own = np.flatnonzero(spent == 0)
        self.own = own[np.lexsort(self.counts[own].T[::-1])]
        self.visitors = np.flatnonzero(spent == 1), np.flatnonzero(spent == 2)
        # One edit leaves one half of a word alone. The halves are those of the shorter word.
        self.lengths = np.array([len(w) for w in words])
        self.letters = np.array(words, f"U{WIDTH}").view(np.uint32).reshape(-1, WIDTH)
        keys = [(hash((n, w[: n // 2])), hash((-n, w[n // 2 :])), hash((n - 1, w[: (n - 1) // 2])),
                 hash((1 - n, w[len(w) - (n - 1 - (n - 1) // 2) :]))) for n, w in zip(self.lengths.tolist(), words)]
        self.first, self.second, self.first_less, self.second_less = np.array(keys, np.int64).reshape(-1, 4).T

    def _alike(self, some: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word of ``some`` and one of ``leaf`` that is as long or one shorter, with a half in common."""
        found = (self.first[some][:, None] == self.first[leaf]) | (self.second[some][:, None] == self.second[leaf])
        found |= self.first_less[some][:, None] == self.first[leaf]
        found |= self.second_less[some][:, None] == self.second[leaf]
        a, b = np.nonzero(found)
        return some[a], leaf[b]

    def _candidates(self):
        """Walk down the subtree with all searches at once; yield the pairs to compare where they end."""
        stack = [(self.own, self.level, *self.visitors)]
        while stack:
            node, level, surplus, both = stack.pop()
            if len(node) <= LEAF_WORDS or level == LEVELS:
                rows = max(1, (1 << 20) // len(node))
                for i in range(0, len(node), rows):
                    a, b = self._alike(node[i : i + rows], node)
                    # Words of equal length meet here in both orders.
                    once = (self.lengths[a] > self.lengths[b]) | (a > b)
                    yield a[once], b[once]
                for visitors in (surplus, both):
                    for i in range(0, len(visitors), rows):
                        yield self._alike(visitors[i : i + rows], node)
                continue
            column = self.counts[node, level]
            of_surplus, of_both = self.counts[surplus, level], self.counts[both, level]
            cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), len(node)]
            children = {int(column[a]): node[a:b] for a, b in zip(cuts, cuts[1:])}
            for count, child in children.items():
                stack.append((child, level + 1,
                              np.concatenate((surplus[of_surplus == count], children.get(count + 1, node[:0]))),
                              np.concatenate((both[of_both == count], surplus[of_surplus == count - 1]))))

    def _near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Of pairs of words, the second as long as the first or one shorter, those with one letter deleted or replaced."""
        long, short = self.letters[a], self.letters[b]
        same = long == short
        cut = np.where(same.all(axis=1), WIDTH, same.argmin(axis=1))
        after = np.arange(WIDTH - 1) >= cut[:, None]
        replaced = (same[:, 1:] | ~after).all(axis=1)
        deleted = ((long[:, 1:] == short[:, :-1]) | ~after).all(axis=1)
        near = np.where(self.lengths[a] == self.lengths[b], replaced, deleted)
        for i in np.flatnonzero(near & (self.lengths[a] > WIDTH)):
            near[i] = one_edit(self.words[a[i]], self.words[b[i]])
        return near

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a word of the subtree and another near it, each pair once."""
        found, waiting, n = [np.zeros((2, 0), np.int64)], [], 0
        for pair in chain(self._candidates(), [None]):
            if pair:
                waiting.append(pair)
                n += len(pair[0])
            if waiting and (n > 1 << 16 or not pair):
                pairs = np.concatenate(waiting, axis=1)
                found.append(pairs[:, self._near(*pairs)])
                waiting, n = [], 0
        return tuple(np.concatenate(found, axis=1))


def _with_counts(words: DataFrame) -> DataFrame:
    """``words`` (word, n) with ``place``, their letter counts as bytes."""

    def read(batches):
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in counts], pa.binary())],
                                             ["word", "n", "place"])

    return words.mapInArrow(read, "word string, n long, place binary")


def _depth(words: DataFrame) -> int:
    """The level of the trie at which subtrees begin."""
    begins = words.groupBy(F.substring("place", 1, DEEPEST).alias("begin")).count()
    sizes = begins.select(F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("level"), "begin", "count").groupBy(
        "level", F.expr("substring(begin, 1, level)")).agg(F.sum("count").alias("words"))
    largest = {level: words for level, words in sizes.groupBy("level").agg(F.max("words")).collect()}
    return next((level for level in range(DEEPEST) if largest.get(level, 0) <= SUBTREE_WORDS), DEEPEST)


def _routes(words: DataFrame, depth: int) -> DataFrame:
    """Every word in its own subtree and in those that its search can reach, with what it has ``spent`` by then."""

    def send(batches):
        for batch in batches:
            counts = np.frombuffer(b"".join(batch.column("place").to_pylist()), np.uint8).reshape(-1, LEVELS)[:, :depth]
            every = np.arange(len(counts))
            routes = [(every, counts, 0)]
            for i in range(depth):
                rows = every[counts[:, i] > 0]
                fewer = counts[rows].copy()
                fewer[:, i] -= 1
                routes.append((rows, fewer, 1))
                for j in range(i + 1, depth):
                    more = fewer.copy()
                    more[:, j] += more[:, j] < 255
                    routes.append((rows, more, 2))
            for rows, begins, spent in routes:
                subtree = pa.array([begin.tobytes() for begin in begins], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [subtree, pa.array(np.full(len(rows), spent, np.int32)), *(batch.column(c).take(pa.array(rows)) for c in ("word", "n"))],
                    ["subtree", "spent", "word", "n"])

    return words.mapInArrow(send, "subtree binary, spent int, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """For every word of (word, n) that has near words: how many (``n_near``), and the most frequent one and its count
    (``near``, ``most``; the lowest by code point, if several are)."""
    depth = _depth(words)

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")  # numbers then rank words by code point
        spent = table.column("spent").to_numpy()
        names, n = table.column("word"), table.column("n").to_numpy()
        a, b = Subtree(names.to_pylist(), spent, depth).near() if (spent == 0).any() else np.zeros((2, 0), np.int64)
        word, near = np.concatenate((a, b)), np.concatenate((b, a))
        order = np.lexsort((near, -n[near], word))
        word, first, count = np.unique(word[order], return_index=True, return_counts=True)
        best = near[order][first]
        return pa.table({"word": names.take(pa.array(word)), "n_near": pa.array(count.astype(np.int64)),
                         "fewer": pa.array(-n[best]), "near": names.take(pa.array(best))})

    found = _routes(words, depth).groupBy("subtree").applyInArrow(
        search, "word string, n_near long, fewer long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("fewer", "near")).alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.fewer")).alias("most"))


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Find the usual spelling of every word in ``words`` (word), which has a row for each occurrence.

    Words of fewer than ``least_letters`` letters or ``least_count`` occurrences are left out. The result has a row for
    each other word: ``word``; ``form``, its most frequent near word, if that occurs at least ``ratio`` times as often
    (else null); ``root``, found by following forms to the last (the word itself, if it has none); ``n``, its
    occurrences; ``n_near``, how many words are near it; and ``form_n``, the occurrences of its form.

    Null words are left out, other columns ignored, and no words give no rows. Every form is ``ratio`` times as frequent
    as what it stands for, so chains of forms are short and never close; each step doubles how far roots are followed.
    Words and forms are kept as Parquet in the session's shared folder.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    spark = words.sparkSession
    counted, formed = new_path(spark, "words"), new_path(spark, "forms")
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    _with_counts(counts.where(F.col("n") >= least_count)).write.parquet(counted)
    counts = spark.read.parquet(counted)
    usual = F.col("most") >= ratio * F.col("n")
    counts.select("word", "n").join(near_words(counts), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("most")).alias("form_n")).write.parquet(formed)
    remove_path(spark, counted)
    forms = spark.read.parquet(formed)
    roots, written = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), None
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = new_path(spark, "roots")
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                   F.col("next").isNotNull().alias("moved")).write.parquet(path)
        if written:
            remove_path(spark, written)
        written, step = path, spark.read.parquet(path)
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
