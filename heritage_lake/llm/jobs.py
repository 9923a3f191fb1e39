"""The operators applied to the tables of a data folder, one function per job.

Every function takes ``(spark, data_dir)`` and covers the whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heritage_lake.llm.bit_planes import cluster_vectors
from heritage_lake.llm.decontaminate import contamination
from heritage_lake.llm.exact_dedup import exact_duplicates
from heritage_lake.llm.licenses import license_summary, scan_licenses
from heritage_lake.llm.line_dedup import remove_repeated_lines
from heritage_lake.llm.mixing import mixing_rates
from heritage_lake.llm.near_dedup import near_duplicates
from heritage_lake.llm.neighbours import nearest
from heritage_lake.llm.pieces import encode_pieces
from heritage_lake.llm.quality import document_statistics, fit_quality, score_quality
from heritage_lake.llm.sharding import edited_map, place_documents, read_map, sized_documents, slot_sizes, write_map
from heritage_lake.llm.tables import read_table, stored
from heritage_lake.llm.warc import normalise_archives, page_records, write_archives, write_index
from heritage_lake.session import run_dir

# A document is accepted from this probability of good quality on.
ACCEPTED = 0.3
SHARDS = 40
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def piece_model() -> str:
    """The SentencePiece model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def exact_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of each group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of line runs cut out, and the runs that were cut."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_runs")


def language_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is to appear for the languages to reach :data:`LANGUAGE_WEIGHTS`."""
    docs = read_table(spark, data_dir, "documents")
    return mixing_rates(docs, docs.selectExpr("doc_id", "text", "lang as domain"), LANGUAGE_WEIGHTS)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document into SentencePiece ids."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), piece_model())
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    A fifth of the ids, chosen by checksum, is held out: their labels are not learned from.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    stats = stored(document_statistics(docs), "quality-statistics")
    scores = score_quality(stats, fit_quality(stats, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the ``labels`` table."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements of every document."""
    return license_summary(scan_licenses(read_table(spark, data_dir, "documents")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of :data:`SHARDS`, with near equal bytes in each, and its place there."""
    sized = stored(sized_documents(read_table(spark, data_dir, "documents")), "shard-sizes")
    path = run_dir(spark, "shard-map")
    write_map(spark, edited_map({s: size for s, (size, _) in slot_sizes(sized).items()}, SHARDS), path, version=1)
    return place_documents(sized, read_map(spark, path)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page into web archives, normalises these, and returns the index read back from them."""
    raw, archives = run_dir(spark, "warc-streams"), run_dir(spark, "warc-records")
    write_archives(page_records(read_table(spark, data_dir, "pages")), raw)
    normalise_archives(spark, raw, archives)
    return write_index(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                               "archive", "offset", "length", "intact")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings`` that has 64 finite components."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the ``benchmark`` table, and in which items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
