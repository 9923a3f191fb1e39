"""Passages of benchmark items inside documents, by a prefix-filtered join of word shingles.

An item is cut into windows of ten words. A document holds a window only if it holds all its
shingles, so the rarest one is a sufficient prefix: only there are windows and documents
joined. Documents are reduced to runs of words whose shingles all occur in the benchmark
before that, which leaves next to nothing of clean ones. A window must fit into the run
around the shingle, and its words are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.llm.tables import stored
from heritage_lake.llm.words import SHINGLE_WORDS, WordHashes, normalised_words, shingles

WINDOW_WORDS = 10
# The set of benchmark shingles travels to the tasks as a bitmap of at most this many bits (16 MB).
# A larger benchmark fills it more, so that more words of clean documents reach the join; results stay exact.
FILTER_BITS = 27
_BUCKET = 32768  # bits in one row of Spark's bitmap aggregate

_RUN = "struct<start: bigint, size: int, words: array<string>, shingles: array<bigint>>"


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, length, size, words, shingles``: every window of every item.

    ``items`` has ``item_id`` and ``text``. An item shorter than a window is one window,
    an item without words has none. ``size`` is the number of words in a shingle.
    """
    id_type = items.schema["item_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            owner, words, grams = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                found = normalised_words(text)
                length = min(len(found), window_words)
                size = min(length, SHINGLE_WORDS)
                own = shingles(hashes.of(found), size).view(np.int64)
                for start in range(len(found) - length + 1 if length else 0):
                    owner.append(i)
                    words.append([w.decode("utf-8", "replace") for w in found[start:start + length]])
                    grams.append(own[start:start + length - size + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(words, pa.list_(pa.string())),
                 pa.array(grams, pa.list_(pa.int64()))], names=["item_id", "words", "shingles"])

    windows = items.select("item_id", "text").mapInArrow(cut, f"item_id {id_type}, words array<string>, shingles array<bigint>")
    length = F.size("words")
    return windows.select("item_id", length.alias("length"), F.least(length, F.lit(SHINGLE_WORDS)).alias("size"), "words", "shingles")


def shingle_filter(windows: DataFrame) -> dict[int, bytes]:
    """The bitmap of all shingles in ``windows``, by number of its part; parts without a shingle are left out."""
    # Spark counts parts and bits from one.
    numbered = windows.select(F.explode("shingles").alias("shingle")).select(
        (F.shiftrightunsigned("shingle", 64 - FILTER_BITS) + 1).alias("place"))
    parts = numbered.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    return {r["part"] - 1: bytes(r["bits"]) for r in parts.collect()}


def benchmark_runs(docs: DataFrame, parts: dict[int, bytes], lengths: dict[int, int]) -> DataFrame:
    """``row, doc_id, n_words, runs``: the stretches of each document whose shingles are all in the filter.

    ``lengths`` has the shortest window for each shingle size; shorter runs hold none. ``row``
    tells apart documents with the same id.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
        for part, held in shared.value.items():
            bits[part * _BUCKET // 8:(part + 1) * _BUCKET // 8] = np.frombuffer(held, np.uint8)
        hashes, row = WordHashes(), TaskContext.get().partitionId() << 40
        for batch in batches:
            counts, runs = [], []
            for text in batch.column(1):
                words = normalised_words(text.as_py())
                counts.append(len(words))
                runs.append(list(found(bits, words, hashes.of(words))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(counts))), batch.column(0), pa.array(counts, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int32()), ("words", pa.list_(pa.string())),
                                                    ("shingles", pa.list_(pa.int64()))])))],
                names=["row", "doc_id", "n_words", "runs"])
            row += len(counts)

    def found(bits: np.ndarray, words: list[bytes], hashes: np.ndarray) -> Iterator[dict]:
        for size, least in lengths.items():
            if len(words) < least:
                continue
            grams = shingles(hashes, size)
            place = grams >> np.uint64(64 - FILTER_BITS)
            inside = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
            edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
            for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if end - start + size - 1 >= least:
                    yield {"start": start, "size": size, "shingles": grams[start:end].view(np.int64),
                           "words": [w.decode("utf-8", "replace") for w in words[start:end + size - 1]]}

    return docs.select("doc_id", "text").mapInArrow(
        reduce, f"row bigint, doc_id {id_type}, n_words bigint, runs array<{_RUN}>")


def rarest_shingles(windows: DataFrame, places: DataFrame) -> DataFrame:
    """``words, length, size, shingle, at``: every different window with its rarest shingle in the documents and where it stands.

    Windows with a shingle that no document has are left out.
    """
    different = windows.select("words", "length", "size", "shingles").dropDuplicates(["words"])
    frequency = places.groupBy("size", "shingle").agg(F.count("*").alias("times"))
    single = different.select("words", "length", "size", F.posexplode("shingles").alias("at", "shingle"))
    counted = single.join(frequency, ["size", "shingle"]).groupBy("words", "length", "size").agg(
        F.count("*").alias("present"), F.min(F.struct("times", "shingle", "at")).alias("rarest"))
    return counted.where(F.col("present") == F.col("length") - F.col("size") + 1).select(
        "words", "length", "size", "rarest.shingle", "rarest.at")


def benchmark_hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where benchmark items occur in documents, as three tables.

    - ``row, doc_id, n_words`` for every row of ``docs`` (doc_id, text), null and repeated ids too;
    - ``row, start, length``: every stretch of a document that equals a window, in words from 0;
    - ``row, item_id``: the items that such a document shares a window with.

    Words are runs of letters and digits; case of A-Z and punctuation do not count. Null
    texts have no words. Items with a null id count as one item without a name.
    """
    windows = stored(item_windows(items, window_words), "benchmark-windows")
    lengths = {r["size"]: r["least"] for r in windows.groupBy("size").agg(F.min("length").alias("least")).collect()}
    rows = stored(benchmark_runs(docs, shingle_filter(windows), lengths), "benchmark-runs")
    runs = rows.where(F.size("runs") > 0).select("row", F.explode("runs").alias("run")).select("row", "run.*")
    places = runs.select("row", "start", "size", F.posexplode("shingles").alias("place", "shingle"))
    wanted = stored(rarest_shingles(windows, places), "benchmark-prefixes")
    met = runs.select("row", "start", "size", F.col("words").alias("run_words"), F.posexplode("shingles").alias("place", "shingle")).join(
        wanted, ["size", "shingle"])
    first = F.col("place") - F.col("at")
    fits = (first >= 0) & (first + F.col("length") <= F.size("run_words"))
    same = F.slice("run_words", F.greatest(first, F.lit(0)) + 1, F.col("length")) == F.col("words")
    hits = stored(met.where(fits).where(same).select("row", (F.col("start") + first).alias("start"), "length", "words"), "benchmark-hits")
    named = hits.select("row", "words").distinct().join(windows.select("item_id", "words").distinct(), "words").select("row", "item_id").distinct()
    return rows.select("row", "doc_id", "n_words"), hits.select("row", "start", "length"), named


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every row of ``docs``.

    ``n_hit`` counts the words inside any benchmark window, each once. ``items_sha256`` is
    the digest of the ids of the items found, sorted as text and joined by commas; an item
    with a null id counts, but is not in the digest. See :func:`benchmark_hits` for odd rows.
    """
    rows, hits, named = benchmark_hits(docs, items, window_words)
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = hits.distinct().select("row", F.greatest(fresh, F.lit(0)).alias("words")).groupBy("row").agg(F.sum("words").alias("n_hit"))
    ids = F.array_sort(F.collect_list(F.col("item_id").cast("string")))
    found = named.groupBy("row").agg(F.count("*").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return rows.join(covered, "row", "left").join(found, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
