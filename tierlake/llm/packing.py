"""Pack tokenised documents into training sequences of a fixed length, with as little padding as possible.

A document longer than a sequence is cut into pieces that fill one each; only its first piece may be shorter. Those
shorter pieces are packed by a grouping genetic algorithm. An individual is a way to pack one lot of pieces, and its
genes are whole sequences. A child takes well-filled sequences from one parent and all sequences of the other that
need no piece twice; the displaced pieces go where they fit best, longer ones first but for some disorder.

Every lot is packed by several islands, each with a population of its own. After each epoch an island's best
individual also moves to the next island. Pieces of equal length are interchangeable, so islands deal in lengths only,
and documents take their places once the best packing of a lot is known.
"""

from __future__ import annotations

import random
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.bpe import BytePairColumns
from tierlake.llm.words import slices
from tierlake.session import new_path

#: About so many pieces are packed together. A lot wastes less than one sequence beyond what its pieces need.
LOT = 1 << 14
ISLANDS, EPOCHS = 2, 3
POPULATION, CHILDREN = 5, 12

Packing = list[tuple[int, ...]]


def best_fit(packing: Packing, lengths, room: int) -> Packing:
    """Put each length into the fullest sequence that has room for it, or into a new one."""
    by_gap: dict[int, list[int]] = {}
    gaps = 0  # bit g is set if a sequence has g places left
    for i, pieces in enumerate(packing):
        gap = room - sum(pieces)
        by_gap.setdefault(gap, []).append(i)
        gaps |= 1 << gap
    for length in lengths:
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            i = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
            packing[i] = (*packing[i], length)
        else:
            gap, i = room, len(packing)
            packing.append((length,))
        gap -= length
        by_gap.setdefault(gap, []).append(i)
        gaps |= 1 << gap
    return packing


def fewest(lengths: np.ndarray, room: int) -> int:
    """A number of sequences that no packing can go below.

    Lengths over half the room need a sequence each. Leaving out the shortest lengths in turn, and with them what may
    lie beside the longest, the others must fit into the room that remains.
    """
    count = np.bincount(lengths, minlength=room + 1)[: room + 1]
    total = count * np.arange(room + 1)
    half, most = room // 2, 0
    for short in range(half + 1):
        large = count[half + 1 : room - short + 1].sum()
        spare = large * room - total[half + 1 : room - short + 1].sum()
        rest = total[short : half + 1].sum() - spare
        most = max(most, int(count[half + 1 :].sum() + max(0, -(-rest // room))))
    return most


def quality(packing: Packing, room: int) -> tuple[int, int]:
    """Lower is better: the number of sequences, then how evenly the padding is spread."""
    return len(packing), -sum(sum(pieces) ** 2 for pieces in packing)


def cross(giver: Packing, taker: Packing, counts: list[int], room: int, draw: random.Random) -> Packing:
    """A child of two packings of the same lengths, ``counts[length]`` of each."""
    ranked = sorted(giver, key=sum, reverse=True)
    child = [pieces for pieces in ranked[: len(ranked) // 2 + 1] if draw.random() < 0.5]
    left = counts.copy()
    for length in chain.from_iterable(child):
        left[length] -= 1
    ranked = sorted(taker, key=sum, reverse=True)
    dissolved = draw.randint(1, 2 + len(ranked) // 10)
    for pieces in ranked[:-dissolved]:
        taken = 0
        for length in pieces:
            if not left[length]:
                break
            left[length] -= 1
            taken += 1
        if taken == len(pieces):
            child.append(pieces)
        else:  # a piece that the child has already: the others are displaced
            for length in pieces[:taken]:
                left[length] += 1
    displaced, disorder = [n for n in range(room, 0, -1) for _ in range(left[n])], draw.choice((0, 0.1, 0.3, 0.5))
    if disorder:
        displaced.sort(key=lambda n: -n * draw.uniform(1 - disorder, 1))
    return best_fit(child, displaced, room)


def evolve(lengths: np.ndarray, population: list[Packing], room: int, seed: int) -> list[Packing]:
    """One epoch of an island; the result is sorted, best first. An empty population is founded anew.

    Founders fit pieces in a roughly falling order, each with other disorder. Evolution ends early when a packing
    needs no more sequences than any must.
    """
    draw, least = random.Random(seed), fewest(lengths, room)
    if not population:
        noise = np.random.default_rng(seed)
        for i in range(POPULATION):
            order = np.argsort(-lengths * noise.uniform(1 - 0.1 * i, 1, len(lengths)), kind="stable")
            population.append(best_fit([], lengths[order].tolist(), room))
    counts = np.bincount(lengths, minlength=room + 1).tolist()
    population.sort(key=lambda p: quality(p, room))
    for _ in range(CHILDREN):
        if len(population[0]) <= least:
            break
        giver, taker = draw.sample(population, 2)
        population.append(cross(giver, taker, counts, room, draw))
        population.sort(key=lambda p: quality(p, room))
        population = population[:POPULATION]
    return population


def _written(packing: Packing) -> bytes:
    """Lengths sequence by sequence, a 0 after each."""
    return np.fromiter(chain.from_iterable((*pieces, 0) for pieces in packing), np.int32).tobytes()


def _read(data: bytes) -> Packing:
    packing, pieces = [], []
    for length in np.frombuffer(data, np.int32).tolist():
        if length:
            pieces.append(length)
        else:
            packing.append(tuple(pieces))
            pieces = []
    return packing


def cut_documents(docs: DataFrame, tokenizer_file: str, room: int, end_id: int) -> DataFrame:
    """The pieces of every document of (doc_id, text): ``piece``, ``start`` and ``length`` in tokens, ``ids_crc32``.

    ``end_id`` follows each document's ids, so null and empty texts have one token.
    """
    vocabulary = BytePairColumns(docs.sparkSession, tokenizer_file).vocabulary

    def cut(batches):
        for part in (part for batch in batches for part in slices(batch, "text")):
            rows, found = [], []
            for row, text in enumerate(part.column("text")):
                ids = np.append(vocabulary.value.encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                starts = [0, *range((len(ids) - 1) % room + 1, len(ids), room)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append(row)
                    found.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            numbers = np.array(found, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers[:, 0].astype(np.int32)),
                 *(pa.array(numbers[:, i]) for i in (1, 2, 3))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_lots(lots: DataFrame, room: int) -> DataFrame:
    """The best packing found for each row of (lot, lengths): ``lot`` and ``packing``."""
    tasks = int(lots.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def epoch(number: int):
        def run(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                population = [_read(p) for p in row["population"]]
                seed = zlib.crc32(f"{row['lot']}:{row['island']}:{number}".encode())
                found = evolve(np.array(row["lengths"], np.int64), population, room, seed)
                row["population"] = [_written(p) for p in found]
                row["n_sequences"] = len(found[0])
                yield pa.RecordBatch.from_pylist([row], schema)
        return run

    schema = pa.schema([("lot", pa.int64()), ("lengths", pa.list_(pa.int32())), ("island", pa.int32()),
                        ("population", pa.list_(pa.binary())), ("n_sequences", pa.int64())])
    islands = lots.select("lot", "lengths", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                          F.array().cast("array<binary>").alias("population"), F.lit(0).cast("long").alias("n_sequences"))
    ring = Window.partitionBy("lot").orderBy("island")
    for number in range(EPOCHS):
        if number:
            elite = F.col("population")[0]
            last = F.last(elite).over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            islands = islands.withColumn("guest", F.coalesce(F.lag(elite).over(ring), last)).withColumn(
                "population", F.array_append("population", F.col("guest"))).drop("guest")
        islands = islands.repartition(tasks, "lot", "island").mapInArrow(
            epoch(number), "lot long, lengths array<int>, island int, population array<binary>, n_sequences long")
    best = F.min(F.struct("n_sequences", "island", F.col("population")[0].alias("packing")))
    return islands.groupBy("lot").agg(best.alias("best")).select("lot", "best.packing")


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``room`` tokens.

    The result has a row for each piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32`` (checksum of its ids as little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``, its place there. Sequences have no gaps before their padding. Negative numbers name
    sequences that one piece fills.

    Null and empty texts are packed as their end token. Repeated rows are packed each. Other columns are ignored. No
    documents give no pieces.

    Texts are encoded once. Pieces are dealt at random into lots of about 16,000, so neither a source nor a group of
    copies makes a lot larger or harder to pack. Pieces and packings are kept as Parquet in the session's shared folder.
    """
    spark = docs.sparkSession
    cut, packed = new_path(spark, "pieces"), new_path(spark, "packed")
    pieces = cut_documents(docs.select("doc_id", "text"), tokenizer_file, room, end_id)
    pieces.withColumn("number", F.monotonically_increasing_id()).write.parquet(cut)
    pieces = spark.read.parquet(cut)
    short = pieces.where(F.col("length") < room)
    lot = F.pmod(F.xxhash64("number"), F.lit(short.count() // LOT + 1))
    members = short.groupBy(lot.alias("lot")).agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("length")).alias("shorter"), "number", "doc_id", "ids_crc32"))).alias("members"))
    lots = members.select("lot", F.transform("members", lambda m: (-m["shorter"]).cast("int")).alias("lengths"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def place(batches):
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            lengths = np.frombuffer(row.column("packing")[0].as_py(), np.int32).astype(np.int64)
            ends = lengths == 0
            sequence = np.cumsum(ends) - ends
            before = np.cumsum(lengths) - lengths
            offset = before - np.append(0, before[ends])[sequence]
            # Both sides by falling length.
            order = np.argsort(-lengths, kind="stable")[: int((~ends).sum())]
            found = row.column("members").flatten()
            yield pa.RecordBatch.from_arrays(
                [found.field("doc_id"), pa.array(np.zeros(len(order), np.int32)), pa.array(np.zeros(len(order), np.int64)),
                 pa.array(lengths[order]), found.field("ids_crc32"),
                 pa.array((row.column("lot")[0].as_py() << 32) + sequence[order]), pa.array(offset[order])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    pack_lots(lots, room).join(members, "lot").mapInArrow(
        place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ).write.parquet(packed)
    full = pieces.where(F.col("length") == room).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (-1 - F.col("number")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return full.unionByName(spark.read.parquet(packed))
