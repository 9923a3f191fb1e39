"""Document rates that bring a corpus to target domain weights.

A text may belong to several domains at once. A classifier fitted on labelled texts gives
each document its share in every domain; projected gradient descent then finds the
non-negative rate at which each document is to appear, so that the expected tokens per
domain match the targets.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heritage_lake.llm.tables import stored

TRIGRAM_BUCKETS = 1 << 14
LABELLED_ROWS = 4000
# Shares are taken piece by piece, so that a text in two languages counts for both.
PIECE_BYTES = 256


def trigram_buckets(text: str | None) -> np.ndarray:
    """The bucket of every run of three bytes of the whole text."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.int32)
    return (raw[:-2] * 6151 + raw[1:-1] * 389 + raw[2:]) & (TRIGRAM_BUCKETS - 1)


@dataclass(frozen=True)
class DomainModel:
    """Log-likelihood of each trigram bucket in each domain, above its mean over the domains."""

    domains: list[str]
    weights: np.ndarray

    def shares(self, text: str | None) -> np.ndarray:
        """Share of each domain in the text, from a posterior per piece; even shares for an empty text."""
        places = trigram_buckets(text)
        if not len(places):
            return np.full(len(self.domains), 1.0 / len(self.domains))
        starts = np.arange(0, len(places), PIECE_BYTES)
        sums = np.add.reduceat(self.weights[places], starts, axis=0)
        sums = np.exp(sums - sums.max(axis=1, keepdims=True))
        lengths = np.diff(np.r_[starts, len(places)])
        return lengths @ (sums / sums.sum(axis=1, keepdims=True)) / len(places)


def fit_domains(labelled: DataFrame, rows_per_domain: int = LABELLED_ROWS) -> DomainModel:
    """Fit on ``labelled`` (doc_id, text, domain), using about ``rows_per_domain`` rows of each domain.

    The rows used are those with the smallest hash of ``doc_id``, so the choice does not
    depend on the order of the table. Rows with a null domain are left out.
    """
    known = labelled.where("domain is not null")
    sizes = {r["domain"]: r["rows"] for r in known.groupBy("domain").agg(F.count("*").alias("rows")).collect()}
    domains = sorted(sizes)
    if not domains:
        raise ValueError("no labelled text to fit domains on")
    scale = 1_000_000
    limit = F.coalesce(*[F.when(F.col("domain") == d, int(np.ceil(scale * rows_per_domain / n))) for d, n in sizes.items()])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < limit).select("domain", "text")
    if chosen.isEmpty():
        chosen = known.select("domain", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(domains), TRIGRAM_BUCKETS))
        for frame in frames:
            for domain, text in zip(frame["domain"], frame["text"]):
                totals[domains.index(domain)] += np.bincount(trigram_buckets(text), minlength=TRIGRAM_BUCKETS)
        at, bucket = np.nonzero(totals)
        yield pd.DataFrame({"domain": at, "bucket": bucket, "n": totals[at, bucket]})

    cells = (chosen.mapInPandas(count, "domain int, bucket int, n double")
             .groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas())
    totals = np.full((len(domains), TRIGRAM_BUCKETS), 0.1)
    totals[cells["domain"], cells["bucket"]] += cells["n"]
    logs = np.log(totals / totals.sum(axis=1, keepdims=True))
    return DomainModel(domains, np.ascontiguousarray((logs - logs.mean(axis=0)).T).astype(np.float32))


def domain_shares(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id, tokens, shares``: words of the whole text, and its shares in ``model.domains`` in thousandths.

    Shares in whole thousandths let documents of one composition be summed up together.
    """
    source = docs.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            shares = [np.rint(model.shares(t) * 1000).astype(np.int32) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len((t or "").split()) for t in texts], pa.int64()),
                 pa.array(shares, pa.list_(pa.int32()))], names=["doc_id", "tokens", "shares"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(score, f"doc_id {id_type}, tokens bigint, shares array<int>")


def _rate(steps: list[np.ndarray], start: float, most: float | None) -> Column:
    """The rate of a document after the gradient steps so far: a function of its shares only."""
    rate = F.lit(float(start))
    if steps:
        history = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])

        def descend(rate: Column, step: Column) -> Column:
            moved = F.greatest(rate - F.aggregate(F.zip_with("shares", step, lambda s, e: s * e / 1000), F.lit(0.0),
                                                  lambda a, b: a + b), F.lit(0.0))
            return moved if most is None else F.least(moved, F.lit(float(most)))

        rate = F.aggregate(history, rate, descend)
    return rate


def fit_rates(shares: DataFrame, domains: list[str], targets: Mapping[str, float], most: float | None = None,
              tolerance: float = 1e-3, rounds: int = 60, keep_others: bool = False) -> Column:
    """A column over ``shares`` with each document's rate, so that expected tokens per domain match ``targets``.

    Least squares over the domain totals, with residuals weighted by the domains' present
    sizes. Each round is one distributed sum; the driver holds one number per domain.
    Expected tokens add up to those of the corpus, or, where rates may not exceed
    ``most``, to as many as the scarcest domain allows. Targets of unknown domains are
    spread over the others. A domain without a target has a target of 0, or with
    ``keep_others`` its present share, and the targets divide up what is left.
    """
    cells = stored(shares.groupBy("shares").agg(F.sum("tokens").cast("double").alias("tokens")), "mixing-cells")

    def totals(rate: Column) -> np.ndarray:
        sums = cells.agg(*[F.sum(rate * F.col("tokens") * F.get("shares", F.lit(k)) / 1000) for k in range(len(domains))])
        return np.array([x or 0.0 for x in sums.first()])

    present = totals(F.lit(1.0))
    wanted = np.array([max(float(targets.get(d, 0.0)), 0.0) for d in domains])
    if not present.sum() or not wanted.sum():
        return F.lit(1.0)
    wanted = np.where(present > 0, wanted, 0) / wanted[present > 0].sum()
    present = present / (size := present.sum())
    if keep_others:
        others = np.array([d not in targets for d in domains])
        wanted = np.where(others, present, wanted * (1 - present[others].sum()))
    scarce = np.min(present[wanted > 0] / wanted[wanted > 0])
    budget = 1.0 if most is None else min(1.0, most * scarce)
    steps: list[np.ndarray] = []
    for _ in range(rounds):
        residual = totals(_rate(steps, budget, most)) / size - budget * wanted
        if np.abs(residual).max() <= tolerance * budget:
            break
        steps.append(residual / np.maximum(present, 1e-9))
    else:
        warnings.warn(f"expected shares are off their targets by up to {np.abs(residual).max() / budget:.3f} after {rounds} rounds")
    return _rate(steps, budget, most)


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                 most: float | None = None, keep_others: bool = False) -> DataFrame:
    """``doc_id, tokens, shares, rate, copies`` for every row of ``docs``.

    ``shares`` is a map from domain to the document's share in it. ``copies`` is how often
    the document appears in the mixed corpus: its rate, rounded up or down by a fixed
    draw on ``doc_id`` so that the expected number is the rate. A null or empty text has
    no tokens and even shares. ``most`` and ``keep_others`` are those of :func:`fit_rates`.
    """
    model = fit_domains(labelled)
    shares = stored(domain_shares(docs, model), "mixing-shares")
    rated = shares.withColumn("rate", fit_rates(shares, model.domains, targets, most, keep_others=keep_others))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("copies"), "doc_id"), 11) * F.lit(2.0 ** -53)
    named = F.map_from_arrays(F.array(*[F.lit(d) for d in model.domains]), F.transform("shares", lambda s: s / 1000))
    return rated.select("doc_id", "tokens", named.alias("shares"), "rate",
                        F.floor(F.col("rate") + draw).cast("int").alias("copies"))
