"""Quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel, so the kernel model is a linear one
whose normal equations are sums over rows: every partition adds up its own share and Spark
adds the shares. Isotonic regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heritage_lake.llm.tables import stored

# What is measured of each text, in the order of the ``stats`` array.
STATISTICS = ("log_words", "log_word_bytes", "capitals", "digits", "marks", "symbols", "distinct_words",
              "top_word", "distinct_lines", "log_line_words", "marked_words", "other_scripts")

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:!?'\"()-"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_HIGH = bytes(range(128, 256))


def text_statistics(text: str | None) -> list[float]:
    """The :data:`STATISTICS` of one whole text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    size = max(len(raw), 1)
    words = raw.split()
    n = max(len(words), 1)
    lines = raw.split(b"\n")
    counts = Counter(words)

    def share(chars: bytes) -> float:
        return (len(raw) - len(raw.translate(None, chars))) / size

    return [
        np.log1p(len(words)), np.log1p(len(raw) / n), share(_CAPITALS), share(_DIGITS), share(_MARKS),
        share(_SYMBOLS), len(counts) / np.sqrt(n) / 10, max(counts.values(), default=0) / n,
        len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        sum(c for w, c in counts.items() if w[-1:] in b"!#$%&*|") / n, share(_HIGH),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, stats``: one row per document, measured on the whole text."""
    source = docs.select("doc_id", "text")
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, stats array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))],
                                             names=["doc_id", "stats"])

    return source.mapInArrow(measure, schema)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; its size depends on ``features`` only."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores at which the calibrated probability is known
    probabilities: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier_features(stats, self.mean, self.scale, self.frequencies, self.phases) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.steps, self.probabilities), 0.0, 1.0)


def fourier_features(stats, mean, scale, frequencies, phases) -> np.ndarray:
    """Cosine features whose inner products approximate a Gaussian kernel, and a constant."""
    x = np.clip((stats - mean) / scale, -8, 8)
    waves = np.cos(x @ frequencies + phases) * np.sqrt(2.0 / len(phases))
    return np.hstack([waves, np.ones((len(x), 1))])


def isotonic_steps(centres: np.ndarray, means: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit to ``means`` with weights ``sizes`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for mean, size in zip(means, sizes):
        pools.append([mean, size, 1])
        while len(pools) > 1 and pools[-2][0] > pools[-1][0]:
            (m1, s1, n1), (m2, s2, n2) = pools[-2:]
            pools[-2:] = [[(m1 * s1 + m2 * s2) / (s1 + s2), s1 + s2, n1 + n2]]
    return np.concatenate([np.full(n, m) for m, _, n in pools]) if pools else np.zeros(0)


def fit_quality(stats: DataFrame, labels: DataFrame, features: int = 128, width: float = 0.25,
                ridge: float = 1e-3, bins: int = 512, seed: int = 7) -> QualityModel:
    """Fit on ``stats`` (doc_id, stats) of the documents that ``labels`` (doc_id, quality 0/1) marks.

    Rows without a label or an id teach nothing; with no labelled row at all every
    score is 0.5. ``width`` is the kernel's inverse length over standardised statistics.
    Only sums of fixed size (``features`` squared, and ``bins``) reach the driver.
    """
    d = len(STATISTICS)
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    train = stored(stats.join(known, "doc_id").select("stats", F.col("quality").cast("double").alias("quality")),
                   "quality-train")
    moments = train.agg(F.count("*"), *[f(F.get("stats", F.lit(i))) for i in range(d)
                                        for f in (F.avg, F.stddev_pop)]).first()
    rng = np.random.default_rng(seed)
    frequencies, phases = rng.normal(0, width, (d, features)), rng.uniform(0, 2 * np.pi, features)
    if not moments[0]:
        return QualityModel(np.zeros(d), np.ones(d), frequencies, phases, np.zeros(features + 1),
                            np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-6)
    upper = np.triu_indices(features + 1)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, target = np.zeros((features + 1, features + 1)), np.zeros(features + 1)
        for frame in frames:
            if len(frame):
                z = fourier_features(np.stack(frame["stats"]), mean, scale, frequencies, phases)
                gram += z.T @ z
                target += z.T @ frame["quality"].to_numpy()
        values = np.concatenate([gram[upper], target])
        yield pd.DataFrame({"cell": np.arange(len(values)), "value": values})

    cells = train.mapInPandas(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = cells.toPandas().sort_values("cell")["value"].to_numpy()
    gram = np.zeros((features + 1, features + 1))
    gram[upper] = values[:len(upper[0])]
    gram += np.triu(gram, 1).T
    weights = np.linalg.solve(gram + ridge * moments[0] * np.eye(features + 1) / features, values[len(upper[0]):])
    raw_model = QualityModel(mean, scale, frequencies, phases, weights, np.zeros(1), np.zeros(1))

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                raw = raw_model.raw(np.stack(frame["stats"]))
                place = np.clip(np.floor((raw + 0.5) / 2 * bins), 0, bins - 1)
                yield pd.DataFrame({"bin": place.astype(int), "raw": raw, "quality": frame["quality"]})

    pooled = (train.mapInPandas(binned, "bin long, raw double, quality double").groupBy("bin")
              .agg(F.avg("raw").alias("raw"), F.avg("quality").alias("quality"), F.count("*").alias("rows"))
              .toPandas().sort_values("bin"))
    fitted = isotonic_steps(pooled["raw"].to_numpy(), pooled["quality"].to_numpy(), pooled["rows"].to_numpy())
    return QualityModel(mean, scale, frequencies, phases, weights, pooled["raw"].to_numpy(), fitted)


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability that a document is of good quality."""
    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(np.stack(frame["stats"]))})

    id_type = stats.schema["doc_id"].dataType.simpleString()
    return stats.mapInPandas(scored, f"doc_id {id_type}, score double")
