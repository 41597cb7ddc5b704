"""Exact search for the vectors with the highest inner products, skipping blocks that cannot hold any.

Each dimension is a term. Similar vectors are put next to each other and cut into blocks, and a block knows each
term's extremes. Those bound the score of anything in it. A query visits blocks from the highest bound down and
stops when the next bound is below its k-th score (block-max pruning; Mallia, Suel and Tonellotto, 2024).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.vectors import matrix, sorted_groups

BLOCK_ROWS = 64


def _arrange(rows: np.ndarray) -> list[np.ndarray]:
    """Blocks of similar rows: halved at the median of the dimension that varies most, until small enough."""
    todo, blocks = [np.arange(len(rows))], []
    while todo:
        part = todo.pop()
        if len(part) <= BLOCK_ROWS:
            blocks.append(part)
            continue
        by = rows[part].astype(np.float64).var(axis=0).argmax()
        order = part[np.argsort(rows[part, by], kind="stable")]
        todo += [order[: len(order) // 2], order[len(order) // 2 :]]
    return blocks


def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query, id, score) of the k best rows for each query, but for rows with the query's own id."""
    wide = max(1, int(np.abs(rows).max(initial=0))) * max(1, int(np.abs(queries).max(initial=0))) * rows.shape[1]
    if wide < 2**53:  # then double precision is exact, and faster than integers
        rows, queries = rows.astype(np.float64), queries.astype(np.float64)
    blocks = _arrange(rows)
    forward = [(ids[b], rows[b]) for b in blocks]
    top, low = (np.stack([f(rows[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ low.T
    found = []
    for own, query, bound in zip(query_ids, queries, bounds):
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0, rows.dtype)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            members, values = forward[b]
            scores = values @ query
            use = members != own
            if len(best) == k:
                use &= scores >= best[-1]
            if not use.any():
                continue
            best_ids, best = np.concatenate((best_ids, members[use])), np.concatenate((best, scores[use]))
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        found.append((np.full(len(best), own), best_ids, best.astype(np.int64)))
    return [np.concatenate(c) if found else np.zeros(0, np.int64) for c in zip(*found)]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, part_rows: int = 16_384,
                       query_rows: int = 16_384) -> DataFrame:
    """For each query its k rows of ``vectors`` with the highest inner product, ties to the smaller id.

    Both have the columns ``id`` (long) and ``vector`` (array of long, no nulls). Returns ``query_id``, ``rank`` from
    1, ``id`` and ``score``. A row is never found for a query with the same id. Vectors of different lengths don't
    meet. Repeated rows count once.

    Vectors are dealt to parts and queries to groups of bounded size, and every group visits every part.
    """
    vectors, queries = vectors.distinct(), queries.distinct()
    parts = max(1, -(-vectors.count() // part_rows))
    groups = max(1, -(-queries.count() // query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    length = F.size("vector").alias("length")
    meeting = vectors.select(place(parts, "part").alias("part"), every(groups).alias("group"), length,
                             F.lit(False).alias("asks"), "id", "vector").unionByName(
        queries.select(every(parts).alias("part"), place(groups, "group").alias("group"), length,
                       F.lit(True).alias("asks"), "id", "vector"))
    keys = ["part", "group", "length"]

    def find(batches):
        for group in sorted_groups(batches, keys):
            asks, ids, rows = group["asks"].to_numpy(), group["id"].to_numpy(), matrix(group["vector"])
            if asks.any() and not asks.all():
                found = search(ids[~asks], rows[~asks], ids[asks], rows[asks], k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    found = meeting.repartition(max(1, parts * groups), *keys).sortWithinPartitions(*keys).mapInArrow(
        find, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
