"""Nearest neighbours by inner product through forests of hash prefixes.

The index is dealt into chunks. Each chunk keeps its vectors once and, per tree, their long
hash strings in sorted order. A query goes down every tree to its longest matching prefix
and then up in all trees at once, one bit at a time, until enough vectors share a prefix
with it; those are compared exactly. Queries with like hash strings share most of these
vectors and are compared together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.llm.tables import stored

TREES = 8
HASH_BITS = 32
CHUNK_ROWS = 20_000
QUERY_ROWS = 5_000
# Queries that are compared at a time.
BATCH_ROWS = 32
# Largest difference between two ways of adding up an inner product, as a share of the product of the lengths.
ROUNDING = 1e-12


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` in double precision, without null, zero and not wholly finite vectors."""
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + 0.0)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", vector.alias("vector"))
            .where("vec_id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0)))


def hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One hash string per vector and tree: the sides of ``planes`` (trees x bits x dimensions) it lies on."""
    trees, bits, size = planes.shape
    sides = (vectors @ planes.reshape(-1, size).T > 0).reshape(len(vectors), trees, bits)
    return sides @ (np.uint64(1) << np.arange(bits - 1, -1, -1, dtype=np.uint64))


class PrefixForest:
    """Sorted hash strings of one chunk of vectors."""

    def __init__(self, vectors: np.ndarray, planes: np.ndarray):
        self.size, self.bits = len(vectors), planes.shape[1]
        codes = hash_strings(vectors, planes)
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.codes = np.take_along_axis(codes.T, self.order, axis=1)

    def candidates(self, codes: np.ndarray, wanted: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batches of queries with like hash strings ``codes``, as numbers of queries and a table (queries x vectors).

        The table is true where a vector shares the query's deepest prefix with enough company.
        """
        trees = range(len(self.codes))
        found = np.zeros((2, len(trees), len(codes)), np.int64)
        waiting = np.arange(len(codes))
        for dropped in range(self.bits + 1):
            width = np.uint64(dropped)
            low = (codes[waiting] >> width) << width
            high = low + ((np.uint64(1) << width) - np.uint64(1))
            for t in trees:
                found[0, t, waiting] = np.searchsorted(self.codes[t], low[:, t], side="left")
                found[1, t, waiting] = np.searchsorted(self.codes[t], high[:, t], side="right")
            waiting = waiting[(found[1] - found[0])[:, waiting].sum(axis=0) < wanted]
            if not len(waiting):
                break
        alike = np.argsort(codes[:, 0], kind="stable")
        for start in range(0, len(codes), BATCH_ROWS):
            queries = alike[start:start + BATCH_ROWS]
            near = np.zeros((len(queries), self.size), bool)
            for seen, q in zip(near, queries):
                for t in trees:
                    seen[self.order[t, found[0, t, q]:found[1, t, q]]] = True
            yield queries, near


def nearest(vectors: DataFrame, queries: DataFrame, k: int, effort: float = 1.5, trees: int = TREES,
            seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of largest inner product for each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``. A query never finds
    itself; ties go to the smaller ``vec_id``. ``effort`` is how many matches, summed
    over the trees and as a share of the index, a query collects before it compares:
    more of it raises recall and cost. Equal vectors are indexed once, with their
    smallest ids, which are all that a result can hold. Vectors whose length differs
    from the most common one take no part.
    """
    usable, asked = usable_vectors(vectors), usable_vectors(queries)
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "size").first()
    dimensions = sizes["size"] if sizes else 0
    usable, asked = (x.where(F.size("vector") == dimensions) for x in (usable, asked))
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    index = stored(usable.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
                   .groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")), "near-index")
    asked = stored(asked.withColumn("asker", F.min("vec_id").over(Window.partitionBy("vector"))), "near-queries")
    distinct = asked.where("vec_id = asker").select("asker", "vector").dropDuplicates(["asker"])
    rows, longest = index.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    chunks = max(1, -(-rows // CHUNK_ROWS))
    blocks = max(1, -(-distinct.count() // QUERY_ROWS))
    # One more dimension makes all indexed vectors equally long, so that their angle to a query orders them by inner product.
    planes = np.random.default_rng(seed).normal(size=(trees, HASH_BITS, dimensions + 1))
    longest = longest or 1.0

    def search(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if part.empty or wanted.empty:
            return pd.DataFrame({"asker": [], "node": [], "score": []})
        stacked, asked_for = np.stack(part["vector"]), np.stack(wanted["vector"])
        rest = np.sqrt(np.maximum(longest - (stacked ** 2).sum(axis=1), 0.0))
        forest = PrefixForest(np.c_[stacked, rest], planes)
        nodes, askers, found = part["node"].to_numpy(), wanted["asker"].to_numpy(), []
        codes = hash_strings(np.c_[asked_for, np.zeros(len(asked_for))], planes)
        slack = ROUNDING * np.sqrt(longest) * np.linalg.norm(asked_for, axis=1)
        for queries, near in forest.candidates(codes, effort * len(part)):
            rows = np.flatnonzero(near.any(axis=0))
            for q, own, scores in zip(queries, near[:, rows], asked_for[queries] @ stacked[rows].T):
                best, scores = rows[own], scores[own]
                if len(best) > k + 1:
                    best = best[scores >= np.partition(scores, -k - 1)[-k - 1] - slack[q]]
                # Added up anew for the few that are left, so that scores don't depend on the batch.
                scores = stacked[best] @ asked_for[q]
                first = np.lexsort((nodes[best], -scores))[:k + 1]
                found.append((np.full(len(first), askers[q]), nodes[best[first]], scores[first]))
        return pd.DataFrame(dict(zip(("asker", "node", "score"), map(np.concatenate, zip(*found)))))

    spread = index.select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(chunks)).alias("chunk"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = distinct.select("asker", "vector", F.pmod(F.xxhash64("asker"), F.lit(blocks)).cast("int").alias("block"),
                             F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(chunks - 1).cast("bigint"))).alias("chunk"))
    hits = spread.groupBy("chunk", "block").cogroup(asking.groupBy("chunk", "block")).applyInPandas(
        search, "asker bigint, node bigint, score double")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    near = (hits.join(index.select("node", "ids"), "node").select("asker", "score", F.explode("ids").alias("vec_id"))
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("asker", "vec_id", "score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "asker").distinct().join(near, "asker").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
