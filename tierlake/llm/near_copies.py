"""Near copies by weighted MinHash signatures over shingles of five words.

Signatures follow DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020). Each element
of a set owns a region as wide as its weight, at which hashed darts are thrown; a dart has a rank and a
coordinate. A set keeps the darts in its own regions, and its signature holds the earliest for each coordinate.
Two sets agree at a coordinate with the probability of their weighted Jaccard similarity. Only about
k log k darts are looked at, however large the set is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.vectors import sorted_groups
from tierlake.llm.words import find_words, mix, slices, text_bytes
from tierlake.operators.components import connected_components
from tierlake.session import work_root

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
COORDINATES = BANDS * BAND_ROWS
#: Signatures travel with the low byte of each hash. Two bytes are equal by chance once in 256 times, which raises an
#: estimate by less than 0.001 where it matters; five in a row make a band.
SIGNATURE_TYPE = np.uint8
#: Keys of 16 bytes that may be sent to every task.
BROADCAST_KEYS = 500_000
#: Texts of a band that meet those of another part at a time.
PART_TEXTS = 256
#: A group in which two parts of a band meet.
_MEETING = ["band", "p", "q"]
#: Chance that a region of one weight by one rank holds at most 0, 1, 2, ... darts: Poisson with mean 1.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weighted shingle sets, and where each text's begins (plus the end).

    A shingle that occurs n times gives n different hashes, so its weight is n. A text of under five words has
    one shingle, one without words none.
    """
    words = find_words(*text_bytes(texts))
    counts = np.diff(words.first)
    sizes = np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes)
    ends = np.repeat(words.first[1:], sizes)
    out = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = at + i < ends
        out[inside] = mix(out[inside] ^ words.hashes[at[inside] + i], i)
    for begin, end in zip(first[:-1], first[1:]):
        out[begin:end].sort()
    # The n-th of equal neighbours is salted with n.
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[first[:-1][sizes > 0]] = True
    at = np.arange(len(out))
    nth = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return mix(out + mix(nth.astype(np.uint64))), first


def signatures(cells: np.ndarray, first: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Texts x coordinates, 32-bit. Rows of texts without shingles are 0."""
    sizes = np.diff(first)
    out = np.zeros((len(sizes), coordinates), np.uint32)
    todo, darts = np.flatnonzero(sizes), coordinates * (math.log(coordinates) + 2)
    while len(todo):
        n = sizes[todo]
        latest = darts / n  # the rank up to which about ``darts`` darts hit the set
        row = np.repeat(np.arange(len(todo)), n)
        cell = cells[np.arange(len(row)) + np.repeat(first[todo] - np.concatenate(([0], np.cumsum(n)[:-1])), n)]
        # Regions of one rank each, then the darts in each region.
        ranks = np.ceil(latest).astype(np.int64)[row]
        which = np.repeat(np.arange(len(row)), ranks)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(ranks) - ranks, ranks)
        region = mix(cell[which] ^ mix(rank.astype(np.uint64), 1))
        hits = np.searchsorted(_AT_MOST, _uniform(region), "right")
        dart = np.repeat(np.arange(len(region)), hits)
        number = np.arange(len(dart)) - np.repeat(np.cumsum(hits) - hits, hits)
        hashed = mix(region[dart] + number.astype(np.uint64), 2)
        time = rank[dart] + _uniform(hashed)
        own = row[which[dart]]
        early = time < latest[own]
        own, time, hashed = own[early], time[early], hashed[early]
        slot = own * coordinates + (mix(hashed, 3) % np.uint64(coordinates)).astype(np.int64)
        earliest = np.full(len(todo) * coordinates, np.inf)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        found = np.zeros(len(earliest), np.uint32)
        found[slot[won]] = (mix(hashed[won], 4) >> np.uint64(32)).astype(np.uint32)
        full = np.isfinite(earliest).reshape(-1, coordinates).all(axis=1)
        out[todo[full]] = found.reshape(-1, coordinates)[full]
        todo, darts = todo[~full], darts * 2
    return out


def _sign(batches):
    """(doc, version, set digest in two halves, signature) for each text that has words."""
    for batch in batches:
        for part in slices(batch, "text"):
            cells, first = shingles(part.column("text"))
            some = np.flatnonzero(np.diff(first))
            rows = signatures(cells, first)[some]
            sums = [np.add.reduceat(mix(cells, salt), first[some]).view(np.int64) if len(some) else np.zeros(0, np.int64)
                    for salt in (5, 6)]
            some = pa.array(some)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(some), part.column("version").take(some), *map(pa.array, sums),
                 pa.array([row.tobytes() for row in rows.astype(SIGNATURE_TYPE)], pa.binary())],
                ["doc", "version", "set1", "set2", "signature"])


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), SIGNATURE_TYPE).reshape(-1, COORDINATES) for x in (left, right))
    return pa.array((a == b).mean(axis=1))


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact weighted Jaccard similarity of the shingles of two columns of texts."""
    out = []
    for a, b in zip(left, right):
        cells, first = shingles(pa.array([a.as_py(), b.as_py()], pa.large_string()))
        both = len(np.intersect1d(cells[: first[1]], cells[first[1] :], assume_unique=True))
        out.append(both / max(1, len(cells) - both))
    return pa.array(out, pa.float64())


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places in a group of the texts of its first part and of its second."""
    part = group["part"].to_numpy()
    return np.flatnonzero(part == group["p"][0].as_py()), np.flatnonzero(part == group["q"][0].as_py())


def _merge(labels: np.ndarray, members: np.ndarray) -> None:
    """Give the classes of ``members`` one label."""
    met = np.unique(labels[members])
    if len(met) > 1:
        labels[np.isin(labels, met)] = met[0]


def _agreements(a: np.ndarray, b: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures a x signatures b: at how many coordinates they agree, and whether on a band before ``number``."""
    same, met = np.zeros((len(a), len(b)), np.uint8), np.zeros((len(a), len(b)), bool)
    for band in range(BANDS):
        every = np.zeros(same.shape, np.uint8)
        for i in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            every += a[:, i][:, None] == b[:, i][None, :]
        same += every
        if band < number:
            met |= every == BAND_ROWS
    return same, met


def _meet(least: float):
    """The texts of each group whose signature has a share of ``least`` in common with one of another class."""

    def meet(batches):
        for group in sorted_groups(batches, _MEETING):
            classes = group["class_id"].to_numpy()
            if (classes == classes[0]).all():
                continue
            a, b = _sides(group)
            rows = np.frombuffer(b"".join(group["signature"].to_pylist()), SIGNATURE_TYPE).reshape(-1, COORDINATES)
            same, met = _agreements(rows[a], rows[b], group["number"][0].as_py())
            # A pair is looked at in the first band that it shares.
            near = (same >= least * COORDINATES) & ~met & (classes[a][:, None] != classes[b][None, :])
            some = np.union1d(a[near.any(axis=1)], b[near.any(axis=0)])
            yield from group.select([*_MEETING, "part", "doc", "version", "class_id"]).take(pa.array(some)).to_batches()

    return meet


def _meet_exactly(similarity: float):
    """Compare the shingles of all texts of different classes in each group."""

    def meet(batches):
        for group in sorted_groups(batches, _MEETING):
            labels = group["class_id"].to_numpy().copy()
            a, b = _sides(group)
            cells, first = shingles(group["text"].combine_chunks())
            codes, sizes = np.unique(cells, return_inverse=True)[1], np.diff(first)
            held = np.zeros(len(cells), bool)
            others = np.concatenate([codes[first[j] : first[j + 1]] for j in b]) if len(b) else codes[:0]
            begins = np.concatenate(([0], np.cumsum(sizes[b])[:-1])).astype(np.int64)
            for i in a if len(b) else ():
                if (labels[b] == labels[i]).all():
                    continue
                own = codes[first[i] : first[i + 1]]
                held[own] = True
                both = np.add.reduceat(held[others], begins, dtype=np.int64)
                held[own] = False
                _merge(labels, np.append(b[both / (sizes[i] + sizes[b] - both) >= similarity], i))
            changed = labels != group["class_id"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [group["class_id"].combine_chunks().filter(pa.array(changed)), pa.array(labels[changed])], ["class_id", "label"])

    return meet


def near_copy_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      similarity: float = 0.8) -> DataFrame:
    """For each row with an id: ``doc``, ``version`` (a hash of its text) and ``class_id``, the smallest id among the
    texts that links reach from it. Linked are texts whose shingles are ``similarity`` alike or more.

    Texts with equal shingles are one text from the start, so large groups of copies cost no more than their
    number. Different texts that share a band are compared with that band's first and last text, and then with the
    one that was most like such texts. That joins most copies; then all texts that share a band and are still in
    different classes are compared, in groups of at most about two times ``PART_TEXTS``. Signatures settle the clear
    cases; within four standard errors of the threshold, and before such classes are joined, the texts themselves are
    compared. Texts without words are near copies of nothing. Rows without an id are left out.
    """
    work_root(docs.sparkSession)
    texts = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("version"),
        F.coalesce(text, F.lit("")).alias("text"))
    signed = texts.mapInArrow(_sign, "doc long, version long, set1 long, set2 long, signature binary").checkpoint()
    sets = signed.groupBy("set1", "set2").agg(
        F.min(F.struct("doc", "version")).alias("first"), F.first("signature").alias("signature")
    ).select("set1", "set2", "first.doc", "first.version", "signature").checkpoint()

    width = BAND_ROWS * np.dtype(SIGNATURE_TYPE).itemsize
    text_key = F.struct("doc", "version")

    def banded(frame: DataFrame, *columns: str) -> DataFrame:
        return frame.select(text_key.alias("text"), *columns, F.posexplode(F.array(*[
            F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)])).alias("number", "band"))

    side = lambda frame, name, *columns: frame.select(text_key.alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    def shares(met: DataFrame) -> DataFrame:
        """How much of their signatures agrees, for all different pairs among ``met`` (a, b)."""
        pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
        return (
            pairs.join(side(sets, "a", "signature"), "a").join(side(sets, "b", "signature"), "b")
            .select("a", "b", F.arrow_udf(_agreement, "double")("signature_a", "signature_b").alias("share"))
        )

    bands = banded(sets)
    ends = bands.groupBy("band").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high")
    with_ends = shares(bands.join(ends, "band").select(
        F.col("text").alias("a"), F.explode(F.array("low", "high")).alias("b"))).checkpoint()
    # The text that others were made from is the most like the ends, which may be unlike each other.
    central = with_ends.select(F.explode(F.array("a", "b")).alias("text"), "share").groupBy("text").agg(
        F.avg("share").alias("central")).select("text.*", "central")
    ranked = banded(sets.join(central, ["doc", "version"]), "central")
    hubs = ranked.groupBy("band").agg(
        F.max(F.struct("central", "text")).alias("hub"), F.min("text").alias("low"), F.max("text").alias("high"),
        F.count("*").alias("texts")).where("texts > 3 and hub.text != low and hub.text != high")
    # Written before it is filtered: a filter moves below the comparison and makes each task run it twice, in two workers.
    with_hubs = shares(ranked.join(hubs, "band").select(
        F.col("text").alias("a"), F.col("hub.text").alias("b"))).checkpoint()
    margin = 4 * math.sqrt(similarity * (1 - similarity) / COORDINATES)
    judged = with_ends.unionByName(with_hubs).where(F.col("share") >= similarity - margin).distinct().checkpoint()
    unsure = judged.where(F.col("share") < similarity + margin)

    def bodies_of(keys: DataFrame) -> DataFrame:
        needed = keys.select("doc", "version").distinct()
        # Few texts are wanted as a rule; then their keys go to all texts, and not all texts to the keys.
        met = F.broadcast(needed) if needed.count() <= BROADCAST_KEYS else needed
        return texts.join(met, ["doc", "version"]).dropDuplicates(["doc", "version"])

    bodies = bodies_of(unsure.select(F.explode(F.array("a", "b")).alias("k")).select("k.*"))
    compared = (
        unsure.join(side(bodies, "a", "text"), "a").join(side(bodies, "b", "text"), "b")
        .where(F.arrow_udf(_similarity, "double")("text_a", "text_b") >= similarity)
    )
    links = judged.where(F.col("share") >= similarity + margin).select("a", "b").unionByName(compared.select("a", "b"))
    # Links are read in both directions and for their nodes; written once, they cost one comparison of the texts.
    links = links.select(F.col("a.doc").alias("src"), F.col("b.doc").alias("dst")).checkpoint()
    classes = connected_components(links)
    named = sets.withColumnRenamed("doc", "node").join(classes, "node", "left").select(
        "set1", "set2", F.col("node").alias("doc"), "version", "signature",
        F.coalesce("component", "node").alias("class_id")).checkpoint()

    # In each band the texts of the largest class meet the others, and the others meet each other. The parts of the
    # others come first.
    places = banded(named, "class_id")
    parts = lambda n: F.ceil(n / PART_TEXTS).cast("int")
    mixed = places.groupBy("band", "class_id").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "class_id")).alias("main"), F.sum("n").alias("n")).where("n > main.n").select(
        "band", F.col("main.class_id").alias("main"), parts(F.col("n") - F.col("main.n")).alias("few"),
        parts(F.col("main.n")).alias("many"))
    chosen = F.xxhash64("text")
    own = F.when(F.col("class_id") == F.col("main"), F.col("few") + F.pmod(chosen, "many")).otherwise(F.pmod(chosen, "few"))
    last = F.when(F.col("class_id") == F.col("main"), F.col("few")).otherwise(F.col("few") + F.col("many")) - 1
    groups = places.join(mixed, "band").withColumn("part", own.cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), last))).select(
        "text.*", "class_id", "number", "band", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    asked = (
        groups.join(named.select("doc", "version", "signature"), ["doc", "version"])
        .repartition(*_MEETING).sortWithinPartitions(*_MEETING)
        .mapInArrow(_meet(similarity - margin), "band long, p int, q int, part int, doc long, version long, class_id long")
        .checkpoint()
    )
    joined = (
        asked.join(bodies_of(asked), ["doc", "version"]).repartition(*_MEETING).sortWithinPartitions(*_MEETING)
        .mapInArrow(_meet_exactly(similarity), "class_id long, label long").checkpoint()
    )
    joined = connected_components(joined.select(F.col("class_id").alias("src"), F.col("label").alias("dst"))).withColumnRenamed(
        "node", "class_id")
    named = named.join(joined, "class_id", "left").select(
        "set1", "set2", F.coalesce("component", "class_id").alias("class_id"))
    worded = signed.select("doc", "version", "set1", "set2").join(named, ["set1", "set2"]).select(
        "doc", "version", "class_id")
    wordless = texts.where(~F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")).select(
        "doc", "version", F.col("doc").alias("class_id"))
    return worded.unionByName(wordless)


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class the row with the smallest id stays.

    A row that occurs several times stays once. Rows without an id all stay.
    """
    classes = near_copy_classes(docs, doc_id, text, similarity).checkpoint()
    gone = classes.where("doc != class_id").select("doc", "version").distinct()
    again = classes.where("doc = class_id").groupBy("doc", "version").count().where("count > 1").select("doc", "version")
    version = F.xxhash64(F.coalesce(docs[text], F.lit("")))

    def met(keys: DataFrame, how: str) -> DataFrame:
        keys = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
        return docs.join(keys, (docs[doc_id].cast("long") == keys["doc"]) & (version == keys["version"]), how)

    return met(gone.union(again), "left_anti").unionByName(met(again, "left_semi").dropDuplicates([doc_id, text]))
