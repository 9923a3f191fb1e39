"""Shards, web archives, neighbours and the whole pipeline."""

import gzip
import hashlib
import random
import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from heritage_lake.llm.jobs import document_shards
from heritage_lake.llm.neighbours import BATCH_ROWS, PrefixForest, hash_strings, nearest
from heritage_lake.llm.sharding import edited_map, place_documents, read_map, sized_documents, slot_sizes, write_map
from heritage_lake.llm.warc import normalise_archives, page_records, write_archives, write_index
from tests.llm.rows import corpus, empty, with_clashes


def test_maps_are_even_and_edited_sparingly():
    rng = random.Random(1)
    sizes = {s: rng.randint(0, 1000) for s in range(2000)}
    first = edited_map(sizes, 10)

    def load(placed, shards):
        return [sum(sizes[s] for s, k in placed.items() if k == shard) for shard in range(shards)]

    assert max(load(first, 10)) - min(load(first, 10)) <= 0.01 * sum(sizes.values()) / 10
    grown = edited_map(sizes, 11, first)
    assert max(load(grown, 11)) - min(load(grown, 11)) <= 0.02 * sum(sizes.values()) / 11
    assert sum(first[s] != grown[s] for s in sizes) < 400
    assert edited_map({0: 0, 1: 0}, 3).keys() == {0, 1}


def test_places_in_shards_have_no_gaps(spark, scratch):
    sized = sized_documents(with_clashes(corpus(spark)), slots=16)
    write_map(spark, edited_map({s: 1 for s in range(16)}, 3), scratch, 1)
    write_map(spark, edited_map({s: 1 for s in range(16)}, 4), scratch, 2)
    assert read_map(spark, scratch, 1).agg({"shard": "max"}).first()[0] == 2
    places = {}
    for r in place_documents(sized, read_map(spark, scratch)).collect():
        places.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, places.values())) == sized.count()
    assert all(sorted(x) == list(range(len(x))) for x in places.values())


def test_slots_without_bytes_are_shared_out(spark):
    docs = spark.range(10_000).selectExpr("id as doc_id", "repeat('x', int(id % 50)) as text")
    sized = sized_documents(docs)
    early = {s: size for s, (size, _) in slot_sizes(sized.where("doc_id < 1000")).items()}
    first = edited_map(early, 40)
    empties = Counter(first[s] for s in early if not early[s])
    assert len(empties) == 40 and max(empties.values()) - min(empties.values()) <= 1
    grown = edited_map(early, 41, first)
    empties = Counter(grown[s] for s in early if not early[s])
    assert len(empties) == 41 and max(empties.values()) - min(empties.values()) <= 1
    load = Counter()
    for slot, (size, _) in slot_sizes(sized).items():
        load[first[slot]] += size
    assert max(load.values()) < 1.4 * sum(load.values()) / 40  # ten times the documents by the first map


def test_sharding_query_against_brute_force(spark, scratch):
    docs = corpus(spark)
    texts = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = document_shards(spark, scratch).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted((i, len(t) + 16, zlib.crc32(t)) for i, t in texts)
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and set(places) <= set(range(40))
    empty(spark).write.parquet(f"{scratch}/none/documents.parquet")
    assert document_shards(spark, f"{scratch}/none").count() == 0


def test_archives_are_bounded_in_bytes(spark, scratch, monkeypatch):
    monkeypatch.setattr("heritage_lake.llm.warc.ARCHIVE_BYTES", 3_000_000)
    pages = spark.range(12).selectExpr("if(id = 11, null, id) as page_id", "'u' as url", "repeat(string(id), 1000000) as html").coalesce(1)
    write_archives(page_records(pages), f"{scratch}/raw")
    archives = spark.read.format("binaryFile").load(f"{scratch}/raw").select("content").collect()
    sizes = [len(gzip.decompress(a.content)) for a in archives]
    assert len(sizes) >= 4 and max(sizes) < 4_100_000 + 2_000_000
    normalise_archives(spark, f"{scratch}/raw", f"{scratch}/records")
    assert {r.page_id for r in write_index(spark, f"{scratch}/records").collect()} == {*range(11), None}


def test_archives_round_trip(spark, scratch):
    html = "<p>é\r\n\r\nWARC/1.1</p>" * 9
    pages = [(5, "http://a b\r\n", html), (3, None, html), (9, "u", html), (4, "u", "short"), (6, "u", "short"), (7, "u", None),
             (8, "u", "y" * (17 << 20))]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "1 as size", "2 as first", "3 as digest")
    write_archives(page_records(df), f"{scratch}/raw")
    normalise_archives(spark, f"{scratch}/raw", f"{scratch}/records")
    rows = {r.page_id: r for r in write_index(spark, f"{scratch}/records").collect()}
    for page, _, payload in pages:
        raw, r = (payload or "").encode(), rows[page]
        assert (r.payload_bytes, r.payload_digest, r.intact) == (len(raw), hashlib.sha256(raw).hexdigest(), True)
        copy = page in (5, 9)
        assert (r.record_type, r.refers_to) == (("revisit", 3) if copy else ("response", None))
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            record = gzip.decompress(archive.read(r.length))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith((b"" if copy else raw) + b"\r\n\r\n")
    empty = df.where("false")
    write_archives(page_records(empty), f"{scratch}/none")
    normalise_archives(spark, f"{scratch}/none", f"{scratch}/none-records")
    assert write_index(spark, f"{scratch}/none-records").count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, (600, 1))
    points[100:160] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7), (904, [1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as score", "2 as node")
    found = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for q, ranks in found.items():
        scores = points @ points[q]
        want = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:10]
        assert sorted(ranks) == list(range(1, 11))
        assert all(abs(s - scores[i]) < 1e-9 for i, s in ranks.values())
        hits += len(set(want) & {i for i, _ in ranks.values()})
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(df.where("false"), df, k=10).count() == 0


def test_neighbours_with_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]), (4, [1.0, -1.0]), (None, [9.0, 9.0]), (5, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = sorted(tuple(r) for r in nearest(df, df, k=2, effort=8.0).where("query_id < 3").collect())
    # Both rows with id 1 count among the nearest three, of which the query itself is left out.
    assert found == [(1, 1, 3, 1.0), (2, 1, 3, 1.0), (2, 2, 1, 0.0)]


def test_neighbours_are_sought_in_batches():
    rng = np.random.default_rng(3)
    vectors, planes = rng.normal(size=(500, 8)), rng.normal(size=(4, 16, 8))
    codes, near = hash_strings(vectors, planes), {}
    for queries, table in PrefixForest(vectors, planes).candidates(codes[:70], wanted=100):
        assert len(queries) <= BATCH_ROWS and table.shape == (len(queries), 500)
        near |= dict(zip(queries, table))
    assert sorted(near) == list(range(70))
    for q, seen in near.items():
        shared = (codes >> np.uint64(n) == codes[q] >> np.uint64(n) for n in range(17))
        assert (seen == next(s for s in shared if s.sum() >= 100).any(axis=1)).all()


def test_pipeline(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    assert 0 < result.count() <= spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert result.where("not lossless").count() == 0


def test_a_scarce_language_does_not_shrink_the_others(spark):
    rng = random.Random(6)
    letters = {"en": "the ing tion and", "de": "sch ein ung ich", "fr": "eau que ment oi", "es": "ción los ando ña", "it": "zione gli ella cchi"}
    sizes = {"en": 560, "de": 150, "fr": 150, "es": 10, "it": 130}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, " ".join("".join(rng.choices(letters[lang].split(), k=3)) for _ in range(60)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    mixed = corpus_pipeline.mix_languages(spark, docs, "").collect()
    found = {lang: sum(r.lang == lang for r in mixed) for lang in sizes}
    assert abs(len(mixed) - 1000) < 60 and abs(found["it"] - 130) < 15
    assert abs(found["es"] - 87) < 15 and len({r.doc_id for r in mixed if r.lang == "en"}) > 450


def test_pipeline_of_odd_documents(spark, data_root):
    docs = with_clashes(corpus(spark)).unionByName(with_clashes(corpus(spark).where("doc_id < 3").selectExpr(
        "cast(null as bigint) as doc_id", "text", "lang", "source", "n_chars")))
    data_dir = f"{data_root}/sf0.001"
    assert corpus_pipeline.keep_good_quality(spark, docs, data_dir).where("doc_id is null").count() == 0
    single = corpus_pipeline.keep_one_of_each_group(spark, docs.where("doc_id is not null"), data_dir)
    assert single.columns == docs.columns and single.count() == single.select("doc_id").distinct().count()
    drawn = docs.where("doc_id < 3").unionByName(docs.where("doc_id < 3"))
    pieces = corpus_pipeline.encode_documents(spark, drawn, data_dir).collect()
    assert len(pieces) == 6 and all(r.lossless for r in pieces)
    assert len({(r.doc_id, tuple(r.pieces)) for r in pieces}) == 6
    none = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, data_dir).count() == 0
