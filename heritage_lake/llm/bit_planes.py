"""Centroid clustering of whole-number vectors by counting bits.

Components are shifted to be non-negative and cut into bit planes: plane ``i`` of a vector
is one 64-bit word that holds bit ``i`` of each of its 64 components. The dot product of two
vectors is then a sum of ``2**(i+j)`` times the bits that plane ``i`` of one and plane ``j``
of the other have in common, so assignments are exact and vectors stay packed between rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heritage_lake.llm.tables import stored

COMPONENTS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
# Vectors compared at a time in a task; bounds its memory, not the result.
BLOCK = 4096
# Whole numbers up to this size keep every sum below 2**63.
LARGEST = 2 ** 26


def whole_vectors(vectors: DataFrame, scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, x``: each component times ``scale``, rounded down.

    Only vectors with exactly :data:`COMPONENTS` components are kept, none of them null,
    infinite or not a number, and only rows with an id.
    """
    x = F.col(vector_column).cast("array<double>")
    usable = (F.size(x) == COMPONENTS) & F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(usable & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale)).alias("x"))


def packed(x: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of non-negative vectors: one row of ``planes`` words for each row of ``x``."""
    bits = (x[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpacked(words: np.ndarray) -> np.ndarray:
    """The vectors whose planes are the rows of ``words``."""
    bits = np.unpackbits(np.ascontiguousarray(words)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return (bits.astype(np.int64) << np.arange(words.shape[1])[None, :, None]).sum(axis=1)


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of every vector in ``a`` with every one in ``b``, both given as planes."""
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i in range(a.shape[1]):
        for j in range(b.shape[1]):
            total += np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64) << (i + j)
    return total


def squared_lengths(a: np.ndarray) -> np.ndarray:
    """Dot product of every vector in ``a``, given as planes, with itself."""
    total = np.zeros(len(a), dtype=np.int64)
    for i in range(a.shape[1]):
        for j in range(a.shape[1]):
            total += np.bitwise_count(a[:, i] & a[:, j]).astype(np.int64) << (i + j)
    return total


def _nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one on a tie, and the squared distance."""
    lengths = squared_lengths(centroids)
    cluster, distance = [], []
    for start in range(0, len(words), BLOCK):
        block = words[start:start + BLOCK]
        squared = squared_lengths(block)[:, None] + lengths[None, :] - 2 * dot_products(block, centroids)
        cluster.append(squared.argmin(axis=1))
        distance.append(squared.min(axis=1))
    return np.concatenate(cluster), np.concatenate(distance)


def _assigned(planes: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` for every packed vector."""
    id_type = planes.schema["vec_id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u8").reshape(batch.num_rows, -1)
                cluster, distance = _nearest(words, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                    names=["vec_id", "cluster", "distance"])

    return planes.select("vec_id", "planes").mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint")


def _sums(planes: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Count and componentwise sum of the vectors nearest to each centroid.

    Every task adds up its own vectors, so at most one row per task and cluster is shuffled.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros((len(centroids), COMPONENTS), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                words = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u8").reshape(batch.num_rows, -1)
                cluster, _ = _nearest(words, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, unpacked(words))
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))],
            names=["cluster", "count", "total"])

    parts = planes.select("planes").mapInArrow(add, "cluster int, count bigint, total array<bigint>")
    # Sums of sums can pass 64 bits on very large tables.
    sums = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")).alias(f"c{i}") for i in range(COMPONENTS)]
    return {r["cluster"]: (r["count"], [int(r[f"c{i}"]) for i in range(COMPONENTS)])
            for r in parts.groupBy("cluster").agg(F.sum("count").alias("count"), *sums).collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows that :func:`whole_vectors` leaves out
    are in no cluster, and an empty table gives an empty result. The first centroids are the
    vectors with the smallest SHA-256 of ``1:<vec_id>``, so repeated runs agree; repeated rows
    count as often as they occur. Each round assigns every vector to the nearest centroid (the
    smaller number on a tie) and moves each centroid to the mean of its vectors, rounded down.
    A centroid without vectors stays. ``distance`` is squared.

    Raises ``ValueError`` if a component is larger than :data:`LARGEST` after scaling.
    """
    whole = stored(whole_vectors(vectors, scale), "cluster-vectors")
    low, high = whole.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    if low is None:
        return whole.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    if high - low > LARGEST:
        raise ValueError(f"components span {high - low} steps of 1/{scale}; the most is {LARGEST}")
    planes_needed = max(1, int(high - low).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).values.to_numpy()[batch.column(1).offsets[0].as_py():][:batch.num_rows * COMPONENTS]
                words = packed(x.reshape(-1, COMPONENTS) - low, planes_needed)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([w.tobytes() for w in words], pa.binary())],
                                                 names=["vec_id", "planes"])

    planes = stored(whole.mapInArrow(pack, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, planes binary"), "cluster-planes")
    first = planes.withColumn("place", F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)).orderBy(
        "place", "planes").limit(clusters).collect()
    centroids = np.stack([np.frombuffer(r["planes"], "<u8") for r in first])
    for _ in range(rounds):
        moved = unpacked(centroids)
        for cluster, (count, total) in _sums(planes, centroids).items():
            moved[cluster] = [t // count for t in total]
        centroids = packed(moved, planes_needed)
    assigned = stored(_assigned(planes, centroids), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(str(int(c)) for c in x + low).encode()).hexdigest() for x in unpacked(centroids)]
    of_cluster = F.create_map(*[F.lit(x) for i, total in inertia.items() for x in (i, total)])
    name = F.create_map(*[F.lit(x) for i, digest in enumerate(names) for x in (i, digest)])
    return assigned.select("vec_id", "cluster", "distance", of_cluster[F.col("cluster")].cast("bigint").alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), name[F.col("cluster")].alias("centroid_sha256"))
