"""Exact duplicates found by naming: equal texts end with the same integer, others never.

A text is cut into blocks of fixed size. The distinct blocks are sorted and numbered; then
neighbouring numbers are paired and the distinct pairs numbered, again and again, until each
document is left with a single number. The result does not rest on a hash being unique.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.llm.ranks import ranked_pairs
from heritage_lake.llm.tables import stored

BLOCK_BYTES = 4096


def ascii_lower(text: str | Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null gives an empty text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _blocks(size: int) -> Column:
    """The UTF-8 bytes of ``normal`` in pieces of ``size`` bytes; an empty text is one empty piece."""
    raw = F.col("normal").cast("binary")
    last = F.greatest(F.ceil(F.octet_length("normal") / size), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring(raw, i * size + 1, F.lit(size)))


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, fingerprint_bits: int = 64) -> DataFrame:
    """``doc_id, version, text_sha256, level, name``: (level, name) is equal for equal texts only.

    ``version`` is a hash of the text that keeps apart rows sharing a ``doc_id``. Blocks
    travel once, after each task has merged its copies; they are sorted by fingerprint
    first and by content where fingerprints of ``fingerprint_bits`` bits coincide.
    """
    def fingerprint(block: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(block), 64 - fingerprint_bits)

    normal = docs.select("doc_id", ascii_lower("text").alias("normal"))
    blocks = normal.select("doc_id", F.xxhash64("normal").alias("version"), F.posexplode(_blocks(block_bytes)).alias("pos", "block"))
    prints = stored(normal.select(
        "doc_id", F.xxhash64("normal").alias("version"), F.sha2("normal", 256).alias("text_sha256"),
        F.transform(_blocks(block_bytes), fingerprint).alias("prints")), "exact-prints")
    seen = stored(blocks.groupBy(fingerprint(F.col("block")).alias("left"))
                  .agg((F.min("block") != F.max("block")).alias("shared")), "exact-blocks")
    parts = prints.select("doc_id", "version", F.size("prints").alias("n"),
                          F.posexplode("prints").alias("pos", "left")).distinct()
    variants = seen.select("left", F.lit(0).alias("right"))
    if seen.where("shared").isEmpty():
        parts = parts.withColumn("right", F.lit(0))
    else:
        clashing = blocks.withColumn("left", fingerprint(F.col("block"))).join(seen.where("shared"), "left")
        numbered = clashing.select("left", "block").distinct().withColumn(
            "right", F.row_number().over(Window.partitionBy("left").orderBy("block")))
        found = clashing.join(numbered, ["left", "block"]).select("doc_id", "version", "pos", "right").distinct()
        parts = (parts.alias("p").join(found.alias("f"), F.col("p.doc_id").eqNullSafe(F.col("f.doc_id"))
                                       & (F.col("p.version") == F.col("f.version"))
                                       & (F.col("p.pos") == F.col("f.pos")), "left")
                 .select("p.*", F.coalesce("f.right", F.lit(0)).alias("right")))
        variants = variants.join(seen.where("shared"), "left", "left_anti").unionByName(
            numbered.select("left", "right"))
    names = ranked_pairs(variants, "left", "right", "name")
    current = stored(parts.join(names, ["left", "right"]).select("doc_id", "version", "n", "pos", "name"),
                     "exact-names")
    longest = current.agg(F.max("n")).first()[0] or 1
    finished = [current.where("n = 1").select("doc_id", "version", F.lit(0).alias("level"), "name")]
    for level in range(1, (longest - 1).bit_length() + 1):
        pairs = (current.where("n > 1")
                 .groupBy("doc_id", "version", "n", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")))
        names = ranked_pairs(pairs.select("left", "right").distinct(), "left", "right", "name")
        current = stored(pairs.join(names, ["left", "right"])
                         .select("doc_id", "version", F.ceil(F.col("n") / 2).cast("int").alias("n"), "pos", "name"),
                         "exact-names")
        finished.append(current.where("n = 1").select("doc_id", "version", F.lit(level).alias("level"), "name"))
    named = reduce(DataFrame.unionByName, finished)
    return (prints.alias("d").join(named.alias("n"), F.col("d.doc_id").eqNullSafe(F.col("n.doc_id"))
                                   & (F.col("d.version") == F.col("n.version")))
            .select("d.doc_id", "d.version", "d.text_sha256", "n.level", "n.name"))


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES, fingerprint_bits: int = 64) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts
    as empty. Of equal texts the row with the largest ``doc_id`` is kept (a null id
    only where all are null). Further columns of ``docs`` are ignored.
    """
    named = stored(document_names(docs, block_bytes, fingerprint_bits), "exact-documents")
    groups = named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
