"""Near copies among embeddings: pairs of vectors whose cosine reaches a threshold.

Vectors are rotated at random and reduced to the signs of their components, with a factor that corrects what the
signs lose (RaBitQ; Gao and Long, 2024). Signs serve twice. Bands of them deal similar vectors to the same
bucket; within a bucket they estimate every cosine without bias, and only pairs whose confidence interval
reaches the threshold are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.vectors import is_valid, matrix, sorted_groups
from tierlake.llm.words import mix
from tierlake.operators.components import connected_components
from tierlake.session import work_root

#: Half-width of the confidence interval in standard deviations.
DEVIATIONS = 4.0


def rotation(length: int, number: int) -> np.ndarray:
    """The ``number``-th random orthogonal matrix; the same everywhere."""
    q, r = np.linalg.qr(np.random.default_rng([number, length]).standard_normal((length, length)))
    return q * np.sign(np.diag(r))


def bands_for(rows: int, cosine: float, missed: float = 0.001, bucket: int = 16) -> tuple[int, int]:
    """(bits, bands): enough bits for ``bucket`` unrelated vectors per bucket, and bands to miss few true pairs."""
    bits = max(8, math.ceil(math.log2(max(rows, 1) / bucket)))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - meet))


def band_keys(unit: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """Rows x bands: the signs of ``bits`` rotated components each, packed and scrambled."""
    length = unit.shape[1]
    needed = bits * bands
    signs = np.concatenate([unit @ rotation(length, i + 1).T > 0 for i in range(-(-needed // length))], axis=1)
    weights = np.uint64(1) << np.arange(bits, dtype=np.uint64) % np.uint64(64)
    packed = [(signs[:, b * bits : (b + 1) * bits] * weights).sum(axis=1, dtype=np.uint64) for b in range(bands)]
    return mix(np.stack(packed, axis=1)).view(np.int64)


def linked(unit_a: np.ndarray, unit_b: np.ndarray, met_a: np.ndarray, met_b: np.ndarray, turn: np.ndarray,
           cosine: float) -> np.ndarray:
    """Rows of a x rows of b: whether their cosine reaches ``cosine`` and they have not met before.

    Vectors have length 1; ``turn`` rotates them. Rows have met if they are equal in a column of ``met_a`` and ``met_b``.
    If b is a itself, each pair is looked at once and stands above the diagonal only.
    """
    length = unit_a.shape[1]
    a = unit_a @ turn.T
    b = a if unit_b is unit_a else unit_b @ turn.T
    signs = np.where(a > 0, 1.0, -1.0) / math.sqrt(length)
    factor = np.einsum("ij,ij->i", signs, a)  # how much of each vector its signs keep
    estimate = (signs @ b.T) / factor[:, None]
    error = DEVIATIONS * np.sqrt(np.maximum(1 / factor**2 - 1, 0) / max(1, length - 1))
    near = estimate + error[:, None] >= cosine
    i, j = np.nonzero(near | near.T if unit_b is unit_a else near)
    if unit_b is unit_a:
        i, j = i[i < j], j[i < j]
    out = np.zeros(estimate.shape, bool)
    for at in range(0, len(i), 1 << 14):
        p, q = i[at : at + (1 << 14)], j[at : at + (1 << 14)]
        new = (met_a[p] != met_b[q]).all(axis=1)
        p, q = p[new], q[new]
        out[p, q] = np.einsum("ij,ij->i", unit_a[p], unit_b[q]) >= cosine
    return out


def _labels(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id that each row reaches through symmetric links."""
    labels = ids.copy()
    while True:
        near = np.where(links, labels[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        fresh = np.minimum(labels, near)
        if (fresh == labels).all():
            return labels
        labels = fresh


def group_links(batches: Iterable[pa.RecordBatch], keys: list[str], cosine: float) -> Iterator[pa.RecordBatch]:
    """For each row with new links in its group: ``id``, ``label`` (the least id that they reach) and ``n`` (how many rows
    they lead to).

    A pair is compared in the first band that it shares; ``earlier`` holds a row's keys in the bands before the group's.
    Batches are sorted by ``keys``, by length first, so the rotation is made once for each length.
    """
    turn = np.empty((0, 0))
    for group in sorted_groups(batches, keys):
        p, q = (group[c][0].as_py() for c in ("p", "q"))
        unit, earlier = matrix(group["unit"]), matrix(group["earlier"])
        if len(turn) != unit.shape[1]:
            turn = rotation(unit.shape[1], 0)
        if p == q:
            links = linked(unit, unit, earlier, earlier, turn, cosine)
        else:
            part = group["part"].to_numpy()
            a, b = np.flatnonzero(part == p), np.flatnonzero(part == q)
            links = np.zeros((len(unit), len(unit)), bool)
            links[np.ix_(a, b)] = linked(unit[a], unit[b], earlier[a], earlier[b], turn, cosine)
        if not links.any():
            continue
        links |= links.T
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        labels, some = _labels(links, ids), links.any(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(labels[some]), pa.array((links @ copies)[some])], ["id", "label", "n"])


def near_copy_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.95,
                      part_rows: int = 1024) -> DataFrame:
    """For each row ``id``, ``n_links`` (other rows with a cosine of at least ``cosine``) and ``component_id`` (the
    smallest id that links reach).

    Null, empty and zero vectors, and those with null or non-finite components, link with nothing; vectors of
    different lengths don't meet. Rows without an id are left out. Equal vectors are one from the start. A bucket of over
    ``part_rows`` vectors is cut into parts, and every two parts meet in a group of their own, so no group is
    large. About one pair in a thousand at the threshold itself is missed, fewer above it.
    """
    work_root(vectors.sparkSession)
    rows = vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = is_valid(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    bits, bands = bands_for(distinct.count(), cosine)

    def deal(batches):
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                values = matrix(part.column("vector"))
                values = values / np.abs(values).max(axis=1, keepdims=True)
                unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                keys = band_keys(unit, bits, bands)
                ends = np.arange(part.num_rows + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), pa.array(np.full(part.num_rows, length, np.int32)),
                     pa.ListArray.from_arrays(ends * np.int32(length), unit.ravel()),
                     pa.ListArray.from_arrays(ends * np.int32(bands), keys.ravel())],
                    ["id", "copies", "length", "unit", "keys"])

    signed = distinct.mapInArrow(deal, "id long, copies long, length int, unit array<double>, keys array<long>").checkpoint()
    places = signed.select("id", "length", F.posexplode("keys").alias("band", "key"))
    sizes = places.groupBy("length", "band", "key").count().where("count > 1").select(
        "length", "band", "key", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    met = places.join(sizes, ["length", "band", "key"]).withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("id", "length", "band", "key", "part", F.least("part", "other").alias("p"),
                     F.greatest("part", "other").alias("q"))
    keys = ["length", "band", "key", "p", "q"]

    found = (
        met.join(signed.select("id", "copies", "unit", "keys"), "id")
        .withColumn("earlier", F.slice("keys", F.lit(1), F.col("band"))).drop("keys")
        .repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: group_links(batches, keys, cosine), "id long, label long, n long").checkpoint()
    )
    classes = connected_components(found.where("id != label").select(F.col("id").alias("src"), F.col("label").alias("dst")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = distinct.join(counts, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.where(usable).join(named, "vector").select("id", "n_links", "component_id").unionByName(alone)
