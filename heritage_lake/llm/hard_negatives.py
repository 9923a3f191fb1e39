"""Hard negatives by a shuffle that sorts each anchor's scores on the way.

Scores are packed into keys of anchor, descending score and id. Spark deals the keys by
anchor and sorts them while it shuffles, so one pass over a partition sees each anchor's
candidates from the most to the least similar: a positive opens a window of scores, and the
negatives that follow are handed to every open window. Nothing of an anchor is held but its
few open windows.

Before the shuffle every task keeps only what can still count: its nearest positives of an
anchor and, once the positives are known, its highest negatives in each of their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.llm.tables import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Negatives score at least LOW and at most HIGH hundredths of their positive.
LOW, HIGH = 30, 90
# Rows of the table and of the anchors that one comparison of blocks holds.
CHUNK_ROWS = 8192
ANCHOR_ROWS = 512

_PAIR = "anchor_id bigint, score bigint, same boolean, vec_id bigint"


def labelled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, x``: components times ``scale``, rounded down.

    Rows with a null id, label or vector, or with a component that is null or not finite, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.transform(x, lambda c: F.floor(c * scale)).alias("x"))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; in floating point, which is faster, where that is exact."""
    if not a.shape[1]:
        return np.zeros((len(a), len(b)), dtype=np.int64)
    most = int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1]
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if most >= 2 ** 63:
        raise ValueError("vectors are too large for whole-number scores of 64 bits")
    return a @ b.T


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, smaller ids first among equal ones."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _compared(rows: DataFrame, anchors: DataFrame, pick) -> DataFrame:
    """What ``pick`` keeps of the scores between every chunk of ``rows`` and every block of ``anchors``.

    Vectors of different length have no score, so blocks hold one length only.
    """
    chunks = max(1, -(-rows.count() // CHUNK_ROWS))
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))

    def compare(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = {"anchor_id": [], "score": [], "same": [], "vec_id": []}
        if len(part) and len(asked):
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            scores = inner_products(np.stack(asked["x"]), np.stack(part["x"]))
            for own, anchor in zip(scores, asked.itertuples()):
                same = labels == anchor.label
                places = pick(anchor, own, same, ids)
                for name, values in (("anchor_id", np.full(len(places), anchor.vec_id)), ("score", own[places]),
                                     ("same", same[places]), ("vec_id", ids[places])):
                    found[name].append(values)
        return pd.DataFrame({name: np.concatenate(values) if values else [] for name, values in found.items()})

    size = F.size("x").alias("length")
    dealt = rows.select("*", size, F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("chunk"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = anchors.select("*", size, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(chunks - 1).cast("bigint"))).alias("chunk"))
    keys = ["length", "chunk", "block"]
    return dealt.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(compare, _PAIR)


def nearest_positives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES) -> DataFrame:
    """``anchor_id, score, same, vec_id``: the highest other rows of each anchor's label."""
    def pick(anchor, scores: np.ndarray, same: np.ndarray, ids: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(same & (ids != anchor.vec_id))
        return places[_highest(scores[places], ids[places], positives)]

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = _compared(rows, anchors, pick).withColumn("n", F.row_number().over(order))
    return near.where(F.col("n") <= positives).drop("n")


def window_candidates(rows: DataFrame, anchors: DataFrame, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """``anchor_id, score, same, vec_id``: of each chunk, the highest rows of other labels in each window of ``anchors.scores``."""
    def pick(anchor, scores: np.ndarray, same: np.ndarray, ids: np.ndarray) -> np.ndarray:
        other = np.flatnonzero(~same)
        kept = [np.zeros(0, dtype=np.int64)]
        for positive in set(anchor.scores):
            fits = other[(100 * scores[other] >= low * positive) & (100 * scores[other] <= high * positive)]
            kept.append(fits[_highest(scores[fits], ids[fits], negatives)])
        return np.unique(np.concatenate(kept))

    return _compared(rows, anchors, pick)


def mined(keys: Iterator[tuple[tuple[int, int, int, int], None]], negatives: int = NEGATIVES, low: int = LOW,
          high: int = HIGH) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from sorted keys.

    A key is (anchor, negated score, 0 for a positive or 1 for a negative, id), so a
    positive comes before every negative that its window can take.
    """
    anchor, windows = None, []  # a window is a positive's id, its score and how many negatives it has got
    for (current, negated, kind, vec_id), _ in keys:
        if current != anchor:
            anchor, windows = current, []
        score = -negated
        if kind == 0:
            windows.append([vec_id, score, 0])
            continue
        windows = [w for w in windows if w[2] < negatives and 100 * score >= low * w[1]]
        for window in windows:
            positive_id, positive_score, taken = window
            if 100 * score <= high * positive_score:
                window[2] = taken + 1
                yield anchor, positive_id, taken + 1, vec_id, positive_score, score


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` and ``anchors`` have ``vec_id, embedding, label``; every anchor is compared with
    all rows of ``vectors`` but those with its own id. Scores are inner products of components
    times ``scale``, rounded down. An anchor's positives are its ``positives`` highest rows of
    its own label, and each gets the ``negatives`` highest rows of other labels that score from
    ``low`` to ``high`` hundredths of it; ties go to the smaller id. A positive with a negative
    score has no negatives. See :func:`labelled_vectors` for rows that take no part. Rows that
    repeat whole count once; ids should otherwise be unique.
    """
    rows = stored(labelled_vectors(vectors, scale).distinct(), "negatives-vectors")
    asked = stored(labelled_vectors(anchors, scale).distinct(), "negatives-anchors")
    near = stored(nearest_positives(rows, asked, positives), "negatives-positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("scores"))
    found = near.unionByName(window_candidates(rows, asked.join(scores, "vec_id"), negatives, low, high))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = found.rdd.map(lambda r: ((r.anchor_id, -r.score, 0 if r.same else 1, r.vec_id), None))
    ordered = packed.repartitionAndSortWithinPartitions(partitions, lambda key: hash(key[0]))
    return vectors.sparkSession.createDataFrame(
        ordered.mapPartitions(lambda keys: mined(keys, negatives, low, high)),
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
