"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's documents are laid end to end and cut into blocks. The mix is a row of output shards, each with
a multinomial number of slots for every source. A source's slots run through a pseudorandom permutation of its
blocks, and then through another, so that no block comes up a second time before all have come up once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.words import mix
from tierlake.session import work_root

#: A word, here and where sizes are counted: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def permuted(index: np.ndarray, size: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size) puts each index; every salt has its own.

    Four Feistel rounds permute the next power of four; what lands beyond ``size`` goes round again.
    """
    half = np.uint64(0) + ((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) >> np.uint64(1))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, size = index.astype(np.uint64), size.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, s = half[todo], low[todo], salt[todo]
        left, right = out[todo] >> h, out[todo] & m
        for i in range(4):
            left, right = right, left ^ (mix(right ^ s, i) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight; none gets over ``most`` times its size, and what it can't take goes to the others."""
    out, open_ = np.zeros(len(sizes)), sizes > 0
    room = np.asarray(sizes, float) * most
    while open_.any():
        share = (total - out[~open_].sum()) * weights / weights[open_].sum()
        full = open_ & (share >= room)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = room[full]
        open_ &= ~full
    return out


class Mix:
    """A mix of ``docs``: what each document gives to it, and the mixed documents themselves.

    Sources are ordered by name, null last, and weigh ``weights`` in turn. Together they give ``share`` times all
    words, and each at most ``most`` times its own. Per source, a row with its size passes through the driver.
    """

    def __init__(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2, block_words: int = 64,
                 shards: int = 64, seed: int = 0, bin_words: int = 1 << 20):
        spark = docs.sparkSession
        work_root(spark)
        self.docs, self.text, self.doc_id, self.source, self.block_words = docs, text, doc_id, source, block_words
        sized = docs.select(
            F.col(doc_id).alias("doc"), F.col(source).alias("source"), self._version(F.col(text)).alias("version"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
        found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
        found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        sizes = np.array([r["size"] for r in found], np.int64)
        goals = targets(sizes, np.resize(np.array(weights, float), len(sizes)), share * sizes.sum(), most)
        # Bins of about ``bin_words`` keep any task's share of a large source small.
        bins = {r["source"]: max(1, -(-int(r["size"]) // bin_words)) for r in found}
        plan = _small_table(
            spark, [(i, r["source"], int(r["size"]), float(goals[i]), bins[r["source"]]) for i, r in enumerate(found)],
            number=pa.int32(), source=pa.string(), source_size=pa.int64(), target=pa.float64(), bins=pa.int64())
        binned = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).select(
            "number", "doc", "version", "size", "source_size", "target",
            F.pmod(F.xxhash64("doc", "version"), "bins").alias("bin"))
        order = Window.partitionBy("number", "bin").orderBy("doc", "version")
        placed = binned.withColumn("row", F.row_number().over(order)).withColumn(
            "begin", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        # Blocks are numbered through the bins of a source.
        ends = binned.groupBy("number", "bin").agg(F.sum("size").alias("words")).withColumn(
            "blocks", F.ceil(F.col("words") / block_words))
        before = Window.partitionBy("number").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        ends = ends.withColumn("before", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
        blocks = {r["number"]: r["blocks"] for r in ends.groupBy("number").agg(F.sum("blocks").alias("blocks")).collect()}
        self.placed = placed.join(ends.select("number", "bin", "before"), ["number", "bin"]).withColumn(
            "begin", F.coalesce("begin", F.lit(0)))
        self.slots = self._slots(spark, sizes, goals, blocks, shards, seed)

    @staticmethod
    def _version(text: Column) -> Column:
        return F.xxhash64(F.coalesce(text, F.lit("")))

    def _slots(self, spark, sizes, goals, blocks: dict[int, int], shards: int, seed: int) -> DataFrame:
        """(number, block, turn, shard) for every slot of the mix. ``turn``: how often the block came up before."""
        rows, draw = [], np.random.default_rng(seed)
        for i in np.flatnonzero(sizes):
            slots = round(goals[i] / sizes[i] * blocks[i])
            counts = draw.multinomial(slots, np.full(shards, 1 / shards))
            rows += [(int(i), int(blocks[i]), shard, int(end - n), int(n))
                     for shard, (n, end) in enumerate(zip(counts, np.cumsum(counts))) if n]
        counts = _small_table(spark, rows, number=pa.int32(), blocks=pa.int64(), shard=pa.int32(), first=pa.int64(),
                              slots=pa.int64())

        def map_slots(batches):
            for batch in batches:
                number, blocks, slot = (batch.column(c).to_numpy() for c in ("number", "blocks", "slot"))
                turn = slot // blocks
                salt = mix(number.astype(np.uint64) * np.uint64(1 << 20) + turn.astype(np.uint64), seed)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("number"), pa.array(permuted(slot % blocks, blocks, salt)),
                     pa.array(turn.astype(np.int32)), batch.column("shard")], ["number", "block", "turn", "shard"])

        # Long runs of slots are cut first, so that no task makes more than its part of them.
        step = 1 << 16
        runs = counts.select("number", "blocks", "shard", F.col("first").alias("low"), (F.col("first") + F.col("slots")).alias("high"),
                             F.explode(F.sequence(F.col("first"), F.col("first") + F.col("slots") - 1, F.lit(step))).alias("at"))
        spread = runs.repartition("number", "at") if rows else runs
        slots = spread.select("number", "blocks", "shard", F.explode(
            F.sequence("at", F.least(F.col("at") + step, "high") - 1)).alias("slot"))
        # Spark takes the slots for as few as the rows they come from, and would send them to every task.
        return slots.mapInArrow(map_slots, "number int, block long, turn int, shard int").hint("merge")

    def _pieces(self) -> DataFrame:
        """Every document's part in each of its blocks: words [low, high) of the document."""
        size = self.block_words
        last = F.floor((F.col("begin") + F.col("size") - 1) / size)
        return self.placed.where("size > 0").withColumn(
            "piece", F.explode(F.sequence(F.floor(F.col("begin") / size), last))
        ).select("*", (F.col("before") + F.col("piece")).alias("block"),
                 F.greatest(F.col("piece") * size - F.col("begin"), F.lit(0)).alias("low"),
                 F.least((F.col("piece") + 1) * size - F.col("begin"), F.col("size")).alias("high"))

    def report(self) -> DataFrame:
        """For each row of the documents: its id as ``doc``, ``size``, ``source_size``, ``target`` and ``taken`` words."""
        times = self.slots.groupBy("number", "block").agg(F.count("*").alias("times")).hint("merge")
        key = ["number", "bin", "row", "doc", "size", "source_size", "target"]
        full = self._pieces().join(times, ["number", "block"], "left").groupBy(*key).agg(
            F.sum((F.col("high") - F.col("low")) * F.coalesce("times", F.lit(0))).alias("taken"))
        empty = self.placed.where("size = 0").select(*key, F.lit(0).cast("long").alias("taken"))
        return full.unionByName(empty).select("doc", "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """The mix as rows of documents, with all their columns: a document comes as often as it has turns, each time
        with the words of its blocks that came up. Rows that repeat a document in full are taken alike."""
        docs, text = self.docs, self.text
        turns = self._pieces().join(self.slots, ["number", "block"]).groupBy(
            "number", "bin", "row", "doc", "version", "turn").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans"))
        turns = turns.groupBy("number", "doc", "version", "turn").agg(F.min_by("spans", "row").alias("spans"))
        words = F.arrow_udf(_cut, "string")
        joined = docs.join(turns, docs[self.doc_id].eqNullSafe(turns["doc"]) & (self._version(docs[text]) == turns["version"]))
        cut = words(docs[text], turns["spans"])
        return joined.select(*[cut.alias(c) if c.lower() == text.lower() else docs[c] for c in docs.columns])


def _small_table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """Rows made here, as part of the plan. Given as tuples, they would need Python workers of their own on every
    executor, which stay there beside those that work on texts."""
    values = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(columns.values())]
    return spark.createDataFrame(pa.table(values, names=[*columns]))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words in the spans, with the white space between them; a line feed where words are left out."""
    out = []
    for text, ranges in zip(texts, spans):
        text, words = text.as_py(), [m.span() for m in re.finditer(WORD, text.as_py())]
        merged: list[list[int]] = []
        for span in ranges.as_py():
            if merged and merged[-1][1] == span["low"]:
                merged[-1][1] = span["high"]
            else:
                merged.append([span["low"], span["high"]])
        whole = merged == [[0, len(words)]]
        out.append(text if whole else "\n".join(text[words[a][0] : words[b - 1][1]] for a, b in merged))
    return pa.array(out, pa.string())
