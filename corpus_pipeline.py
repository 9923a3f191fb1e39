"""From raw documents to sampled token pieces: the training-data pipeline in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; :func:`run` writes every
result as Parquet and hands it to the next stage. All stages but the last return the columns
of ``docs``.

Documents are told apart by ``doc_id``. One without an id can't be scored or referred to and
goes in the first stage. Rows that repeat whole are one document, and one of them is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heritage_lake.llm import jobs
from heritage_lake.llm.line_dedup import remove_repeated_lines
from heritage_lake.llm.mixing import mixing_rates
from heritage_lake.llm.near_dedup import near_duplicates
from heritage_lake.llm.pieces import encode_pieces
from heritage_lake.llm.tables import read_table, stored

# Tokens per language in the finished corpus, beside those of all other languages: the smaller ones gain a little on English.
LANGUAGE_WEIGHTS = {"en": 0.58, "de": 0.16, "fr": 0.16, "es": 0.10}


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects, and those without an id."""
    accepted = jobs.quality_scores(docs, read_table(spark, data_dir, "labels")).where("predicted = 1")
    return docs.join(accepted.select("doc_id").distinct(), "doc_id", "left_semi")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts later copies of line runs; a document of which nothing is left goes."""
    edited = remove_repeated_lines(docs)
    emptied = "size(removed_runs) > 0 and trim(translate(text, '\\n\\t\\r', '   ')) = ''"
    edited = edited.where(f"not ({emptied}) or text is null")
    if "n_chars" in docs.columns:
        edited = edited.selectExpr("* except (n_chars)", "cast(length(text) as bigint) as n_chars")
    return edited.select(*[edited[c].cast(docs.schema[c].dataType) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one row of each document."""
    kept = docs.join(near_duplicates(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents at rates that bring the languages to :data:`LANGUAGE_WEIGHTS`.

    Documents of a scarce language appear several times, so that the others need not
    shrink to it. Languages without a weight keep their present share. If no document has
    a language, all stay as they are.
    """
    if docs.where("lang is not null").isEmpty():
        return docs
    rates = mixing_rates(docs, docs.selectExpr("doc_id", "text", "lang as domain"), LANGUAGE_WEIGHTS, keep_others=True)
    drawn = rates.where("copies > 0").selectExpr("doc_id", "explode(sequence(1, copies)) as copy").distinct()
    return docs.join(drawn, "doc_id").select(*[docs[c] for c in docs.columns])


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_pieces, pieces, lossless``: a sampled segmentation of each document that is left.

    A document that mixing has drawn several times is segmented anew each time.
    """
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    numbered = docs.select("doc_id", "text", copy.alias("copy"))
    pieces = encode_pieces(numbered, jobs.piece_model(), copy=F.col("copy"))
    return pieces.selectExpr("doc_id", "size(pieces) as n_pieces", "pieces", "lossless")


STAGES = [
    ("quality", keep_good_quality),
    ("lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_languages),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
