"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

Signatures follow BagMinHash: each shingle runs one Poisson process per dyadic interval of
its count, points beyond the count are thinned out, and every register keeps the earliest
point. Two texts agree in a register with a probability equal to the overlap of their
multisets. Texts that share a band of registers are compared by signature, and the likely
pairs are then verified on their whole multisets. Where many texts share a band, as pages
of one template do, links are also sought by the shingles that set each text apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.llm.tables import stored
from heritage_lake.llm.words import WordHashes, mixed, normalised_words, shingles
from heritage_lake.operators.components import connected_components

SIMILARITY = 0.8
REGISTERS = 128
BAND_ROWS = 4
BANDS = REGISTERS // BAND_ROWS
# Texts that share a band are compared with each other in groups up to this size.
GROUP_ROWS = 64
# A signature estimate is off by about 0.035; pairs this far below the threshold are not verified.
MARGIN = 0.1
# Short texts are signed together, up to so many different shingles.
TOGETHER = 20_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """One row of 32-bit registers for each multiset, given as hashed elements and their whole-number counts.

    Interval 0 of a count is (0, 1], interval k is (2**(k-1), 2**k]. A process is followed
    only until its next point is later than the latest register of its multiset, so long
    texts cost little more than one look at each element. An empty multiset keeps empty registers.
    """
    elements, counts = (np.concatenate(x) for x in zip(*bags))
    owner = np.repeat(np.arange(len(bags)), [len(x) for x, _ in bags])
    state = np.full(len(bags) * registers, np.iinfo(np.uint64).max, dtype=np.uint64)
    tops = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), tops + 1)
    interval = np.arange(len(which)) - np.repeat(np.cumsum(tops + 1) - tops - 1, tops + 1)
    low = np.where(interval > 0, 2.0 ** (interval - 1), 0.0)
    span = np.where(interval > 0, low, 1.0)
    room, owner = counts[which], owner[which]
    seed = mixed(elements[which] + interval.astype(np.uint64) * _STEP)
    time = np.zeros(len(which))
    while len(seed):
        seed = mixed(seed + _STEP)
        time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / span
        draw = mixed(seed)
        level = low + (draw >> np.uint64(40)) * 2.0 ** -24 * span
        fits = level < room
        # The time's bits stand above the point's own bits, so the smallest value is the earliest point.
        key = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (mixed(draw) >> np.uint64(32))
        place = owner * registers + (draw % np.uint64(registers)).astype(np.int64)
        np.minimum.at(state, place[fits], key[fits])
        latest = (state.reshape(-1, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        going = ~(time > latest[owner])  # not-a-number while a register is empty
        seed, time, low, span, room, owner = (x[going] for x in (seed, time, low, span, room, owner))
    return state.astype(np.uint32).reshape(-1, registers)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per signature and band of :data:`BAND_ROWS` registers."""
    rows = signatures.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
    for i in range(BAND_ROWS):
        key = mixed(key * _STEP + rows[:, :, i])
    return key.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, registers, bands``; texts with the same words in the same order share ``text_key``."""
    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys, registers, bands, waiting, held = [], [], [], [], 0
            texts = batch.column(1)
            for i in range(len(texts)):
                words = normalised_words(texts[i].as_py())
                keys.append(xxhash.xxh3_128_hexdigest(b" ".join(words)))
                waiting.append(np.unique(shingles(hashes.of(words)), return_counts=True))
                held += len(waiting[-1][0])
                if i + 1 == len(texts) or held >= TOGETHER:
                    signed = bag_signatures(waiting)
                    for (elements, _), signature, key in zip(waiting, signed.astype(np.uint8), band_keys(signed)):
                        registers.append(signature.tobytes() if len(elements) else None)
                        bands.append(key if len(elements) else None)
                    waiting, held = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.string()), pa.array(registers, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "text_key", "registers", "bands"])

    return source.mapInArrow(sign, f"doc_id {id_type}, text_key string, registers binary, bands array<bigint>")


def crowded_bands(texts: DataFrame) -> DataFrame:
    """``node, keys, company``: texts that share a band with :data:`GROUP_ROWS` or more others, and those bands.

    ``company`` sums the sizes of these groups, so it is largest for the text that most others resemble.
    """
    keys = texts.select("node", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > GROUP_ROWS)
    return stored(keys.join(sizes, "key").groupBy("node").agg(
        F.collect_list("key").alias("keys"), F.sum("rows").alias("company")), "near-crowds")


def head_groups(crowded: DataFrame) -> DataFrame:
    """``key, part, node``: every crowded text once, with the head of its groups, in parts of about half :data:`GROUP_ROWS` rows.

    The head of a group is its text with most company; a text of several groups goes to
    the head with most company among theirs. The head stands in each part.
    """
    rows = crowded.select("node", F.explode("keys").alias("key"), F.struct((-F.col("company")).alias("company"), "node").alias("place"))
    heads = rows.groupBy("key").agg(F.min("place").alias("head"))
    star = stored(rows.join(heads, "key").groupBy("node").agg(F.min("head")["node"].alias("head")), "near-stars")
    star = star.where("node <> head")
    parts = F.ceil(F.col("rows") / (GROUP_ROWS // 2))
    cut = star.join(star.groupBy("head").agg(F.count("*").alias("rows")), "head").select(
        F.col("head").alias("key"), F.pmod(F.xxhash64("node"), parts).alias("part"), "node")
    return cut.unionByName(cut.select("key", "part", F.col("key").alias("node")).distinct())


def small_groups(texts: DataFrame) -> DataFrame:
    """``key, part, node``: up to :data:`GROUP_ROWS` texts that share a band and are not all of one ``component``."""
    keys = texts.select("node", "component", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"))
    return keys.join(sizes.where((F.col("rows") <= GROUP_ROWS) & (F.col("low") < F.col("high"))), "key").select(
        "key", F.lit(0).cast("bigint").alias("part"), "node")


def likely_pairs(groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b, sure``: pairs inside a group whose signatures let them be similar enough.

    Rows are sorted by group, its head first, and each is compared with all rows that
    follow it in its group. Texts of one ``component`` are tied from the start, and those
    so alike that their link is all but certain (``sure``) are tied together; of the pairs
    between tied texts only those that tie them are returned.
    """
    least, certain = similarity - MARGIN, similarity + MARGIN + 0.02

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            rows = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(),
                    batch.column(3).to_numpy(),
                    np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, REGISTERS))
            if left is not None:
                rows = tuple(np.concatenate(x) for x in zip(left, rows))
            # The last group may go on in the next batch.
            n = len(rows[0])
            open_from = n
            while open_from and rows[0][open_from - 1] == rows[0][-1] and rows[1][open_from - 1] == rows[1][-1]:
                open_from -= 1
            left = tuple(x[open_from:] for x in rows)
            if open_from:
                yield from found(*(x[:open_from] for x in rows))
        if left is not None:
            yield from found(*left)

    def found(key, part, node, component, registers):
        tie = np.unique(component, return_inverse=True)[1]  # tied texts have the same number
        ties, pairs = [], []
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
        size = np.diff(np.r_[starts, len(key)])
        for place in range(int(size.max()) - 1):
            many = size[size > place + 1] - place - 1
            heads = np.repeat(starts[size > place + 1] + place, many)
            others = heads + 1 + np.arange(len(heads)) - np.repeat(np.cumsum(many) - many, many)
            apart = tie[heads] != tie[others]
            heads, others = heads[apart], others[apart]
            share = (registers[heads] == registers[others]).mean(axis=1)
            near = share >= least
            heads, others, share = heads[near], others[near], share[near]
            pairs.append((heads, others))
            new = np.flatnonzero(share >= certain)
            joined, first = np.unique(tie[others[new]], return_index=True)
            new = new[first]
            ties.append((heads[new], others[new]))
            renamed = np.arange(len(key))
            renamed[joined] = tie[heads[new]]
            tie = renamed[tie]
        if pairs:
            a, b = (np.concatenate(x) for x in zip(*pairs))
            apart = tie[a] != tie[b]
            sure = np.repeat([False, True], [apart.sum(), sum(len(x) for x, _ in ties)])
            a, b = (np.concatenate([x[apart], *y]) for x, y in zip((a, b), zip(*ties)))
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(node[a], node[b])), pa.array(np.minimum(node[a], node[b])),
                                              pa.array(sure)], names=["a", "b", "sure"])

    ordered = groups.join(texts, "node").select("key", "part", "node", "component", "registers").repartition(
        "key", "part").sortWithinPartitions("key", "part", F.col("node") != F.col("key"), "node")
    return ordered.mapInArrow(compare, "a bigint, b bigint, sure boolean").groupBy("a", "b").agg(F.max("sure").alias("sure"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``node, bag``: the multiset of shingles, the i-th copy of a shingle being an element of its own."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            bags = []
            for text in batch.column(1).to_pylist():
                element, count = np.unique(shingles(hashes.of(normalised_words(text))), return_counts=True)
                copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                bags.append(mixed(np.repeat(element, count) + copy.astype(np.uint64) * _STEP).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.list_(pa.int64()))],
                                             names=["node", "bag"])

    return texts.select("node", "text").mapInArrow(gather, "node bigint, bag array<bigint>")


def crowd_members(crowded: DataFrame, classes: DataFrame) -> DataFrame:
    """``head, node, component, weight``: the texts of each crowded band that holds more than one class.

    The text with most company in a band leads it. Bands whose leaders are of one class are
    taken together, so that a text is looked up once for all of them; ``head`` is the
    leader with most company there. ``weight`` is how many of the head's texts are of the same class.
    """
    place = F.struct((-F.col("company")).alias("company"), "node").alias("place")
    placed = crowded.join(classes, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), place, F.explode("keys").alias("key"))
    several = stored(placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.min(F.struct("place", "component")).alias("leader"))
                     .where("low < high").select("key", "leader.place", F.col("leader.component").alias("crowd")), "near-crowds")
    heads = several.groupBy("crowd").agg(F.min("place")["node"].alias("head"))
    led = several.select("key", "crowd").join(heads, "crowd")
    members = stored(placed.join(led, "key").select("head", "node", "component").distinct(), "near-crowds")
    return members.join(members.groupBy("head", "component").agg(F.count("*").alias("weight")), ["head", "component"])


def register_words(texts: DataFrame) -> DataFrame:
    """``node, bits``: the registers of each text as 64-bit words, which Spark can compare by itself."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i8")
            starts = np.arange(0, len(words) + 1, REGISTERS // 8, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(starts, words)], names=["node", "bits"])

    return texts.select("node", "registers").mapInArrow(pack, "node bigint, bits array<bigint>")


def with_needed_front(fronts: DataFrame, similarity: float, slack: float) -> DataFrame:
    """``fronts`` without the head's shingles in each ``front`` where they can't lead to a link.

    Two texts that share only shingles of their head have no more in common than the smaller
    number of these that either has (``held``). That must be at least ``part`` of both sizes
    together. A text is held against the smallest size and the largest surplus among the texts
    of other classes; texts outside the head's largest class are held against all.
    """
    part = similarity / (1 + similarity)
    surplus = F.col("held") - part * F.col("size") + slack
    largest = fronts.groupBy("head").agg(F.max(F.struct("weight", "component"))["component"].alias("largest"))
    other = F.col("component") != F.col("largest")
    bounds = fronts.where(F.col("held") + slack >= similarity * F.col("size")).join(largest, "head").groupBy("head", "largest").agg(
        F.min("size").alias("size_of_any"), F.max(surplus).alias("surplus_of_any"),
        F.min(F.when(other, F.col("size"))).alias("size_of_other"), F.max(F.when(other, surplus)).alias("surplus_of_other"))
    least_size = F.when(other, F.col("size_of_any")).otherwise(F.col("size_of_other"))
    most_surplus = F.when(other, F.col("surplus_of_any")).otherwise(F.col("surplus_of_other"))
    linked_by_head = (surplus >= part * least_size) & (most_surplus >= part * F.col("size"))
    own = F.slice("front", F.lit(1), F.least(F.size("front"), F.col("size") - F.col("held")))
    return fronts.join(bounds, "head", "left").select(
        *[c for c in fronts.columns if c != "front"], F.when(linked_by_head, F.col("front")).otherwise(own).alias("front"))


def with_front_for_sizes(fronts: DataFrame, similarity: float, slack: float) -> DataFrame:
    """``fronts`` with each ``front`` cut to what the sizes of possible partners require.

    Linked texts have no size below ``similarity`` of the other's, and share at least
    ``part`` of both sizes together. So the smallest possible partner among the texts of
    other classes tells how early the first common shingle must come; a text without one is
    not looked up. Texts outside the head's largest class are held against all.
    """
    part = similarity / (1 + similarity)
    largest = fronts.groupBy("head").agg(F.max(F.struct("weight", "component"))["component"].alias("largest"))
    placed = fronts.join(largest, "head").withColumn("other", F.col("component") != F.col("largest")).drop("largest")
    # Ranges take whole steps; the two more than cover the rounding.
    steps = 1_000_000
    reach = math.ceil(-math.log(similarity) * steps) + 2
    around = Window.partitionBy("head").orderBy((F.ln("size") * steps).cast("bigint")).rangeBetween(-reach, reach)
    partners = placed.groupBy("head", "size").agg(F.max("other").alias("others")).select(
        "head", "size", F.min("size").over(around).alias("least_of_any"),
        F.min(F.when(F.col("others"), F.col("size"))).over(around).alias("least_of_other"))
    least = F.when(F.col("other"), F.col("least_of_any")).otherwise(F.col("least_of_other"))
    needed = F.col("size") - F.ceil(part * (F.col("size") + least) - slack).cast("int") + 1
    length = F.greatest(F.lit(0), F.least(F.size("front"), F.coalesce(needed, F.lit(0))))
    return placed.join(partners, ["head", "size"]).select(
        *[c for c in fronts.columns if c != "front"], F.slice("front", F.lit(1), length).alias("front"))


def odd_shingle_pairs(members: DataFrame, bags: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: every pair of texts with one head, but from different classes, that can be similar enough.

    With the shingles of each text in one order, two texts have no more in common than
    what follows their first common shingle in either. So only the first part of each text
    is looked up, and only pairs with enough left to share are returned. The order begins
    with the shingles that the head lacks, as these tell its texts apart. The smaller text
    of a pair must have its first common shingle earlier still (it is ``early`` there), so
    pages whose own words fill that much never meet in their template. The head's shingles are
    looked up only for texts that these alone can link, and no text is looked up further than
    the sizes of its possible partners require. Pairs whose signatures are too
    different are left out.
    """
    slack = 1e-6
    compared = members.join(bags.select("node", "bag"), "node").join(
        bags.select(F.col("node").alias("head"), F.col("bag").alias("common")), "head")
    inside, size = F.array_intersect("bag", "common"), F.size("bag")
    order = F.concat(F.array_sort(F.array_except("bag", "common")), F.array_sort(inside))
    looked_up = size - F.ceil(similarity * size - slack).cast("int") + 1
    fronts = stored(compared.select("head", "node", "component", "weight", size.alias("size"), F.size(inside).alias("held"),
                                    F.slice(order, F.lit(1), F.least(looked_up, size)).alias("front")), "near-fronts")
    first = with_front_for_sizes(with_needed_front(fronts, similarity, slack), similarity, slack).select(
        "head", "node", "component", "weight", "size", F.posexplode("front").alias("at", "shingle"))
    first = first.withColumn("room", F.col("size") - F.col("at")).withColumn(
        "early", F.col("room") + slack >= 2 * similarity / (1 + similarity) * F.col("size"))
    first = stored(first, "near-odd-shingles")
    # Of two classes at least one is not the largest at a shingle, so its texts look up all others.
    main = first.groupBy("head", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.max(F.struct("weight", "component"))["component"].alias("main"), F.max("early").alias("some"))
    shared = first.join(main.where("low < high and some").select("head", "shingle", "main"), ["head", "shingle"])
    signed = register_words(texts.join(members.select("node").distinct(), "node", "left_semi"))
    shared = stored(shared.join(signed, "node"), "near-odd-shingles")
    # Unequal registers of eight bits differ in four on average.
    differing = sum(F.bit_count(F.get("x.bits", F.lit(i)).bitwiseXOR(F.get("y.bits", F.lit(i)))) for i in range(REGISTERS // 8))
    most = 4 * REGISTERS * (1 - similarity + MARGIN + 0.02)

    def met(x: DataFrame, y: DataFrame) -> DataFrame:
        x, y = x.alias("x"), y.alias("y")
        enough = (F.least("x.room", "y.room") + slack) * (1 + similarity) >= similarity * (F.col("x.size") + F.col("y.size"))
        met_at = (F.col("x.head") == F.col("y.head")) & (F.col("x.shingle") == F.col("y.shingle"))
        return x.join(y, met_at & (F.col("x.component") != F.col("y.component")) & enough & (differing <= most)).select(
            F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))

    seeking = shared.where("component <> main")
    return met(seeking.where("early"), shared).unionByName(met(seeking.where("not early"), shared.where("early"))).distinct()


def verified(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose whole multisets are similar enough."""
    shared = F.size(F.array_intersect("x.bag", "y.bag"))
    return (pairs.join(bags.alias("x"), F.col("a") == F.col("x.node")).join(bags.alias("y"), F.col("b") == F.col("y.node"))
            .where(shared >= similarity * (F.size("x.bag") + F.size("y.bag") - shared)).select("a", "b"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for every row of ``docs``.

    Documents are linked when the weighted Jaccard similarity of their five-word shingles
    is at least ``similarity``; a class is a connected set of them, named by its smallest
    ``doc_id``, which is the document to keep. Case and punctuation do not count. Texts
    without words (null ones too) are copies of each other. A row with a null ``doc_id``
    is in no class and is kept.
    """
    signed = stored(signatures(docs.where("doc_id is not null")), "near-signatures")
    firsts = signed.groupBy("text_key").agg(F.min("doc_id").alias("node"))
    members = stored(signed.join(firsts, "text_key").select("doc_id", "node", "registers", "bands"), "near-members")
    texts = members.where("doc_id = node and bands is not null").dropDuplicates(["node"]).select(
        "node", "registers", "bands")
    # Crowds first: most of their texts resemble one head, and need not be compared with each other then.
    crowded, alone = crowded_bands(texts), F.col("node").alias("component")
    crowds = not crowded.isEmpty()
    pairs = None
    if crowds:
        pairs = stored(likely_pairs(head_groups(crowded), texts.select("node", "registers", alone), similarity), "near-pairs")
        ties = connected_components(pairs.where("sure"))
        texts = stored(texts.join(ties, "node", "left").withColumn("component", F.coalesce("component", "node")), "near-texts")
    else:
        texts = texts.select("*", alone)
    others = stored(likely_pairs(small_groups(texts), texts.select("node", "registers", "component"), similarity), "near-pairs")
    pairs = others if pairs is None else pairs.unionByName(others).dropDuplicates(["a", "b"])

    def bags_of(nodes: DataFrame) -> DataFrame:
        # The number of texts to verify grows with the corpus, so their ids are merged in, never broadcast.
        chosen = docs.select(F.col("doc_id").alias("node"), "text").join(nodes.hint("merge"), "node", "left_semi")
        return stored(shingle_sets(chosen), "near-bags")

    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    links = stored(verified(pairs, bags_of(wanted), similarity), "near-links")
    classes = connected_components(links)
    if crowds:
        crowd = stored(crowd_members(crowded, classes), "near-crowds")
        if not crowd.isEmpty():
            bags = bags_of(crowd.select("node").distinct())
            more = stored(odd_shingle_pairs(crowd, bags, texts, similarity), "near-pairs")
            classes = connected_components(links.unionByName(verified(more, bags, similarity)))
    placed = stored(members.join(classes, "node", "left")
                    .select("doc_id", F.coalesce("component", "node").alias("class_id")), "near-classes")
    sizes = placed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    result = placed.join(sizes, "class_id").select("doc_id", "class_id", "class_size",
                                                   (F.col("doc_id") == F.col("class_id")).alias("kept"))
    missing = docs.where("doc_id is null").select("doc_id", F.lit(None).cast(result.schema["class_id"].dataType).alias("class_id"),
                                                  F.lit(1).cast("bigint").alias("class_size"), F.lit(True).alias("kept"))
    return result.unionByName(missing)
