"""Decontamination, vector clustering and hard negatives against brute force. All rows are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from heritage_lake.llm.bit_planes import cluster_vectors, dot_products, packed, unpacked
from heritage_lake.llm.decontaminate import benchmark_hits, contamination
from heritage_lake.llm.hard_negatives import hard_negatives, inner_products
from tests.llm.rows import empty, with_clashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
VECTORS = "vec_id bigint, embedding array<double>, label int"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def benchmark_case(spark, seed=3):
    """Documents over few words, so that windows overlap, nearly match and repeat."""
    rng = random.Random(seed)
    vocabulary = ["Alpha", "beta", "GAMMA", "é", "d4", "ΕΨ", "zz"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ".\n"]) for _ in range(n))
    items = [(f"i{i}", text(rng.choice([10, 11, 14, 25]))) for i in range(12)]
    items += [("short", "alpha beta gamma"), ("one", "ΕΨ"), ("six", "zz zz d4 zz zz é"), ("none", " .,"), ("null", None),
              ("i0", items[0][1]), ("copy", items[1][1].upper()), ("absent", "never seen " * 8)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(30)]
    docs += [(100 + i, text(5) + " " + t + " " + text(5)) for i, (_, t) in enumerate(items[:12])]
    docs += [(200, items[2][1] + " " + items[2][1]), (201, None), (202, ""), (203, "beta " * 3000 + items[3][1]),
             (204, items[4][1]), (204, items[4][1]), (204, "other words"), (None, items[5][1])]
    return (spark.createDataFrame([(i, t, "en", "s", None) for i, t in docs], empty(spark).schema),
            spark.createDataFrame(items, "item_id string, text string"), docs, items)


def brute_contamination(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            asked = words(item)
            size = min(10, len(asked))
            windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if size else set()
            for start in range(len(own) - size + 1 if size else 0):
                if tuple(own[start:start + size]) in windows:
                    hit.update(range(start, start + size))
                    found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def test_contamination_equals_brute_force(spark):
    docs, items, doc_rows, item_rows = benchmark_case(spark)
    got = [tuple(r) for r in contamination(with_clashes(docs), items.selectExpr("*", "1 as row", "2 as words")).collect()]
    assert sorted(got, key=str) == brute_contamination(doc_rows, item_rows)


def test_contamination_of_empty_tables(spark):
    docs, items, doc_rows, _ = benchmark_case(spark)
    assert contamination(empty(spark), items).count() == 0
    assert all(not r.contaminated and r.n_items == 0 for r in contamination(docs, items.limit(0)).collect())
    rows, hits, named = benchmark_hits(docs, items.limit(0))
    assert (rows.count(), hits.count(), named.count()) == (len(doc_rows), 0, 0)


def vector_rows(seed=5, count=300):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(size=64)).round(3).tolist(), i % 4) for i in range(count)]
    rows += [(1000 + i, rows[8][1], 1) for i in range(40)]  # ties
    odd = [(2000, None, 1), (2001, [0.5] * 63, 1), (2002, [None] + [0.1] * 63, 1), (2003, [float("nan")] * 64, 2),
           (2004, [float("inf")] + [0.0] * 63, 2), (None, [0.1] * 64, 1), (2005, [0.0] * 64, 2)]
    return rows, odd


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2 ** 20, (20, 64)), rng.integers(0, 2 ** 20, (7, 64))
    assert (unpacked(packed(a, 20)) == a).all()
    assert (dot_products(packed(a, 20), packed(b, 20)) == a @ b.T).all()


def brute_clusters(rows):
    x = {i: np.floor(np.array(v, dtype=np.float64) * 64).astype(int) for i, v in rows}
    first = sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [x[i] for i in first]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids))
    for _ in range(3):
        groups = {}
        for v in x.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [np.sum(groups[n], axis=0) // len(groups[n]) if n in groups else c for n, c in enumerate(centroids)]
    placed = {i: nearest(v) for i, v in x.items()}
    inertia = {n: sum(d for d, m in placed.values() if m == n) for n in range(16)}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return {(i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in placed.items()}


def test_clusters_equal_brute_force(spark):
    rows, odd = vector_rows()
    table = spark.createDataFrame(rows + odd, VECTORS)
    got = cluster_vectors(table.selectExpr("*", "1 as cluster", "2 as x", "3 as planes")).collect()
    whole = [(i, v) for i, v, _ in rows + odd[-1:]]
    assert len(got) == len(whole) and {tuple(r) for r in got} == brute_clusters(whole)
    few = cluster_vectors(table.where("vec_id < 5")).collect()
    assert len(few) == 5 and all(r.distance == 0 for r in few)
    assert cluster_vectors(table.where("vec_id between 2000 and 2003")).count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, 1), (2, [0.0] * 64, 1)], VECTORS))


def brute_negatives(rows, anchors):
    x = {i: (np.floor(np.array(v, dtype=np.float64) * 256).astype(int), label) for i, v, label in rows}
    out = set()
    for a in anchors:
        scores = sorted((-int(v @ x[a][0]), i) for i, (v, _) in x.items() if i != a and len(v) == len(x[a][0]))
        positives = [(i, -s) for s, i in scores if x[i][1] == x[a][1]][:5]
        for p, ps in positives:
            fits = [(i, -s) for s, i in scores if x[i][1] != x[a][1] and 30 * ps <= -100 * s <= 90 * ps][:10]
            out |= {(a, p, rank, i, ps, s) for rank, (i, s) in enumerate(fits, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("heritage_lake.llm.hard_negatives.CHUNK_ROWS", 50)
    monkeypatch.setattr("heritage_lake.llm.hard_negatives.ANCHOR_ROWS", 7)
    rows, odd = vector_rows()
    rows += [(3000, [1.0, 2.0], 1), (3001, [2.0, 1.0], 1), (3002, [1.0, 0.5], 2), (3003, [0.0] * 64, 3)]
    odd = odd[:1] + odd[2:] + [(2010, [0.5] * 64, None)]
    table = spark.createDataFrame(rows + odd + rows[:3], VECTORS).selectExpr("*", "1 as score", "2 as length", "3 as same")
    whole = rows + [odd[-2]]
    chosen = [i for i, _, _ in whole if i % 20 == 0 or i >= 3000] + [2005]
    anchors = table.where("vec_id % 20 = 0 or vec_id >= 3000 or vec_id = 2005")
    got = [tuple(r) for r in hard_negatives(table, anchors).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(whole, set(chosen))
    assert hard_negatives(table, anchors.limit(0)).count() == 0
    assert hard_negatives(table.limit(0), anchors).count() == 0


def test_large_products_stay_exact():
    a = np.array([[2 ** 28 + 1] * 64], dtype=np.int64)
    assert inner_products(a, a)[0, 0] == 64 * (2 ** 28 + 1) ** 2
    with pytest.raises(ValueError):
        inner_products(a * 16, a * 16)
