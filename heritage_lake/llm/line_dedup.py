"""Removes runs of lines that already stand earlier in the corpus.

Every document is a sequence of line numbers. Prefix doubling ranks the suffixes of these
sequences by their first 1, 2, 4, ... lines; suffixes of equal rank share that many lines.
A repeated run holds at least ``min_words`` words, so ranks as deep as the longest shortest
run suffice, whatever the length of the documents or of the copied passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.llm.ranks import BUCKET_BITS, RANK_BITS, ranked_pairs
from heritage_lake.llm.tables import stored

MIN_WORDS = 20
_DOC = ["doc_id", "version"]


def _same_doc(a: str, b: str) -> Column:
    return (F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))) & (F.col(f"{a}.version") == F.col(f"{b}.version"))


def line_table(docs: DataFrame) -> DataFrame:
    """The lines that hold text: document, place, words, and two hashes that together identify the line."""
    # Most lines hold neither tab nor carriage return, and replacing characters is slow.
    spaced = F.when(F.contains("line", F.lit("\t")) | F.contains("line", F.lit("\r")), F.translate("line", "\t\r", "  "))
    line = F.trim(F.coalesce(spaced, "line"))
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    # Padded lines, as in tables, have more spaces than words.
    padded = F.size(F.filter(F.split("line", " "), lambda word: word != ""))
    # The version is taken before the lines are told apart, so that each text is hashed only once.
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
            .select(*_DOC, F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("place", "line"))
            .withColumn("line", line).where(F.octet_length("line") > 0)
            .select(*_DOC, "place", F.xxhash64("line").alias("left"), F.xxhash64(F.lit(1), "line").alias("right"),
                    F.when(F.contains("line", F.lit("  ")), padded).otherwise(spaces + 1).alias("words")).distinct())


def _upper_bits(rank: Column) -> Column:
    """Bucket of a rank that grows with the rank, so that sorting buckets apart sorts the whole."""
    return F.pmod(F.shiftright(rank, RANK_BITS), F.lit(1 << BUCKET_BITS))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, version, runs``: the line runs of each document that are later copies.

    A run is a struct of its first and last line (from 0) and its words, as long as
    possible, and every stretch of ``min_words`` words in it stands earlier: in a
    document with a smaller ``doc_id`` or further up in the same one.
    """
    lines = stored(line_table(docs), "line-table")
    repeated = lines.groupBy("left", "right").agg(F.count("*").alias("copies")).where("copies > 1")
    ranks = ranked_pairs(repeated.select("left", "right"), "left", "right", "rank",
                         F.pmod(F.shiftright("left", 63 - BUCKET_BITS), F.lit(1 << BUCKET_BITS)))
    ranked = lines.join(ranks, ["left", "right"], "left").select(*_DOC, "place", "words", "rank")

    # For each line, the shortest run of min_words words that begins there, and the one that ends there.
    by_place = Window.partitionBy(*_DOC).orderBy("place")
    ends = ranked.withColumn("seq", F.row_number().over(by_place)).withColumn("end", F.sum("words").over(by_place))
    begins = ends.withColumn("begin", F.col("end") - F.col("words"))
    ahead = Window.partitionBy(*_DOC).orderBy("begin").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*_DOC).orderBy("end").rangeBetween(1 - min_words, 0)
    found = begins
    for side, frame in (("ahead", ahead), ("behind", behind)):
        whole = (F.sum("words").over(frame) >= min_words) & (F.count("rank").over(frame) == F.count("*").over(frame))
        found = found.withColumn(side, F.when(whole, F.count("*").over(frame).cast("int")))
    found = stored(found.where("rank is not null").select(*_DOC, "place", "seq", "words", "rank", "ahead", "behind"),
                   "line-ranks")
    windows = found.select(*_DOC, F.explode(F.array_distinct(F.array(
        F.struct(F.col("seq").alias("first"), F.col("ahead").alias("length")),
        F.struct((F.col("seq") - F.col("behind") + 1).alias("first"), F.col("behind").alias("length"))))).alias("w"))
    windows = stored(windows.where("w.length is not null").select(*_DOC, "w.first", "w.length").distinct(),
                     "line-windows")
    longest = windows.agg(F.max("length")).first()[0] or 1

    # Prefix doubling: rank the first 2, 4, ... lines of every suffix from two ranks of half that depth.
    by_seq = Window.partitionBy(*_DOC).orderBy("seq")
    suffixes, depth = found.select(*_DOC, "seq", F.array("rank").alias("ranks"), "rank"), 1
    while 2 * depth <= longest:
        follows = F.lead("seq", depth).over(by_seq) == F.col("seq") + depth
        pairs = suffixes.withColumn("next", F.when(follows, F.lead("rank", depth).over(by_seq)))
        common = (pairs.where("rank is not null and next is not null").groupBy("rank", "next")
                  .agg(F.count("*").alias("copies")).where("copies > 1").select("rank", "next"))
        deeper = ranked_pairs(common, "rank", "next", "deeper", _upper_bits(F.col("rank")))
        suffixes = stored(pairs.join(deeper, ["rank", "next"], "left").select(
            *_DOC, "seq", F.concat("ranks", F.array("deeper")).alias("ranks"), F.col("deeper").alias("rank")),
            "line-suffixes")
        depth *= 2

    # Two overlapping ranks of the same depth state the content of a run of any length.
    level = F.floor(F.log2("w.length") + 1e-9).cast("int")
    second = F.col("w.first") + F.col("w.length") - F.pow(F.lit(2), level).cast("int")
    runs = (windows.alias("w")
            .join(suffixes.alias("a"), _same_doc("w", "a") & (F.col("w.first") == F.col("a.seq")))
            .join(suffixes.alias("b"), _same_doc("w", "b") & (F.col("b.seq") == second))
            .select("w.*", F.get("a.ranks", level).alias("head"), F.get("b.ranks", level).alias("tail"))
            .where("head is not null and tail is not null"))
    runs = stored(runs, "line-runs")
    sources = (runs.groupBy("length", "head", "tail")
               .agg(F.min(F.struct(*_DOC, "first")).alias("source"), F.count("*").alias("copies")).where("copies > 1"))
    here = F.struct(*_DOC, "first")
    inside = F.col("doc_id").eqNullSafe(F.col("source.doc_id")) & (F.col("version") == F.col("source.version"))
    copies = (runs.join(sources, ["length", "head", "tail"]).where(here > F.col("source"))
              .select(*_DOC, F.when(inside, F.greatest("first", F.col("source.first") + F.col("length")))
                      .otherwise(F.col("first")).alias("from"), (F.col("first") + F.col("length") - 1).alias("to"))
              .where(F.col("from") <= F.col("to")))
    places = (copies.select(*_DOC, F.explode(F.sequence("from", "to")).alias("seq")).distinct().alias("c")
              .join(found.alias("f"), _same_doc("c", "f") & (F.col("c.seq") == F.col("f.seq")))
              .select("f.doc_id", "f.version", "f.seq", "f.place", "f.words"))
    islands = places.withColumn("island", F.col("seq") - F.row_number().over(by_seq))
    return (islands.groupBy(*_DOC, "island")
            .agg(F.struct(F.min("place").alias("first"), F.max("place").alias("last"),
                          F.sum("words").alias("words")).alias("run"))
            .groupBy(*_DOC).agg(F.array_sort(F.collect_list("run")).alias("runs")))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns and rows of ``docs`` with later copies of line runs cut out of ``text``, and ``removed_runs``.

    Runs of fewer than ``min_words`` words stay, as do the first copy and blank lines
    outside a run. A null text stays null; an untouched text is returned as it was.
    Rows that agree in ``doc_id`` and text are edited alike, so repeated rows survive.
    """
    runs = repeated_runs(docs, min_words)
    columns = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("text", "removed_runs")]
    kept = F.filter(F.split("d.text", "\n", -1),
                    lambda line, i: ~F.exists("r.runs", lambda run: i.between(run["first"], run["last"])))
    text = F.when(F.col("r.runs").isNull(), F.col("d.text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.alias("d").join(runs.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
                                  & (F.xxhash64("d.text") == F.col("r.version")), "left")
    return joined.select(*columns, text.alias("text"),
                         F.coalesce("r.runs", F.array().cast("array<struct<first:int,last:int,words:bigint>>"))
                         .alias("removed_runs"))
