"""Exact, near and line deduplication against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from heritage_lake.operators.components import connected_components
from heritage_lake.llm.exact_dedup import exact_duplicates
from heritage_lake.llm.line_dedup import remove_repeated_lines
from heritage_lake.llm.near_dedup import REGISTERS, bag_signatures, near_duplicates, odd_shingle_pairs, with_front_for_sizes
from heritage_lake.llm.words import mixed, normalised_words
from tests.llm.rows import corpus, empty, with_clashes

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("options", [{}, {"block_bytes": 16, "fingerprint_bits": 4}])
def test_exact_groups(spark, options):
    docs = corpus(spark)
    texts = {r.doc_id: (r.text or "").translate(LOWER) for r in docs.collect()}
    rows = exact_duplicates(with_clashes(docs), **options).collect()
    assert len(rows) == docs.count()
    for r in rows:
        equal = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert r.keep_id == max(equal) and r.kept == (r.doc_id == max(equal))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert exact_duplicates(empty(spark)).count() == 0


def bag(text):
    words = normalised_words(text)
    size = min(5, len(words))
    return Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if size else Counter()


def test_near_classes(spark):
    docs = corpus(spark)
    bags = {r.doc_id: bag(r.text) for r in docs.collect()}
    named = {i: i for i in bags}
    for a in sorted(bags):
        for b in sorted(bags):
            shared, total = (bags[a] & bags[b]).total(), bags[a].total() + bags[b].total()
            if not total or shared >= 0.8 * (total - shared):
                low, high = sorted((named[a], named[b]))
                named = {i: low if c == high else c for i, c in named.items()}
    rows = near_duplicates(with_clashes(docs)).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.class_id for r in rows} == named
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)
    assert near_duplicates(empty(spark)).count() == 0


def test_large_groups_of_near_copies_stay_together(spark):
    rng = random.Random(4)
    rows = []
    for edits in (1, 3):  # with three edits, copies are like the original only, not like each other
        original = [f"w{rng.randrange(5000)}" for _ in range(200)]
        copies = [original] + [list(original) for _ in range(400)]
        for copy in copies[1:]:
            for place in rng.sample(range(200), edits):
                copy[place] = f"w{rng.randrange(5000)}"
        rng.shuffle(copies)
        rows += [(len(rows) + i, " ".join(copy)) for i, copy in enumerate(copies)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.class_size) for r in found} == {(0, 401), (401, 401)}


def test_families_keep_members_that_are_like_one_copy_only(spark):
    rng = random.Random(5)
    rows = []
    for family in range(40):
        original = [f"f{family}w{i}" for i in range(400)]
        copies = [list(original) for _ in range(30)]
        for copy in copies[1:]:
            copy[rng.randrange(20, 300)] = f"x{rng.random()}"
        # The last text repeats a copy's own change, so it is 0.81 like that copy and under 0.8 like the others.
        start = rng.randrange(20, 250)
        copies[7] = original[:start] + [f"f{family}y{i}" for i in range(8)] + original[start + 8:]
        copies.append(copies[7][:358] + [f"f{family}z{i}" for i in range(42)])
        rows += [(len(rows) + i, " ".join(copy)) for i, copy in enumerate(copies)]
    bags = [bag(text) for _, text in rows[:31]]
    alike = [(bags[30] & b).total() / (bags[30] | b).total() for b in bags[:30]]
    assert alike[7] >= 0.8 and max(alike[:7] + alike[8:]) < 0.8
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.class_size for r in found} == {31}


def test_pages_of_one_template_are_linked_in_pairs(spark):
    rows = []
    for pair in range(600):  # 0.75 like all other pages, 0.82 like the other page of the pair
        common = [f"p{pair}s{i}" for i in range(15)]
        for side in "ab":
            own = [f"p{pair}{side}{i}" for i in range(42)]
            rows.append((len(rows), " ".join([f"t{i}" for i in range(343)] + common + own)))
    assert (bag(rows[0][1]) & bag(rows[2][1])).total() < 0.8 * (bag(rows[0][1]) | bag(rows[2][1])).total()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in rows}


@pytest.mark.parametrize("largest", [3, 12])
def test_texts_with_one_head_meet_if_similar(spark, largest):
    rng = random.Random(largest)
    bags = {0: set(range(100))}
    for node in range(1, 160):
        kind = rng.randrange(4)
        if kind == 0:  # a part of the head
            bags[node] = set(range(rng.randrange(10, 100)))
        elif kind == 1:  # the head with a few changes
            bags[node] = set(rng.sample(range(100), rng.randrange(80, 100))) | set(rng.sample(range(200, 230), rng.randrange(12)))
        elif kind == 2:  # the head and much of its own
            bags[node] = set(range(100)) | set(range(300, 300 + rng.randrange(60)))
        else:  # like an earlier text
            bags[node] = set(sorted(bags[rng.randrange(node)])[rng.randrange(8):]) | {1000 + node}
    component = {node: min(node % 16, largest) for node in bags}
    weight = Counter(component.values())
    members = spark.createDataFrame([(0, n, c, weight[c]) for n, c in component.items()], "head bigint, node bigint, component bigint, weight bigint")
    sets = spark.createDataFrame([(n, sorted(b)) for n, b in bags.items()], "node bigint, bag array<bigint>")
    # Equal registers leave the decision to the shingles.
    texts = spark.createDataFrame([(n, bytearray(REGISTERS)) for n in bags], "node bigint, registers binary")
    found = {(r.a, r.b) for r in odd_shingle_pairs(members, sets, texts, 0.8).collect()}
    similar = {(a, b) for a in bags for b in bags if a > b and component[a] != component[b]
               and len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b])}
    assert len(similar) > 100 and similar <= found


def test_texts_are_looked_up_as_far_as_their_partners_require(spark):
    # Made-up texts of one head: node, class, texts of that class, size.
    texts = [(1, 1, 3, 100), (2, 1, 3, 120), (3, 1, 3, 300), (4, 4, 1, 100), (5, 5, 1, 125), (6, 6, 1, 126)]
    fronts = spark.createDataFrame([(1, *text, list(range(text[3] // 5 + 1))) for text in texts],
                                   "head int, node int, component int, weight int, size int, front array<int>")
    found = {r.node: len(r.front) for r in with_front_for_sizes(fronts, 0.8, 1e-6).collect()}
    for node, component, _, size in texts:
        partners = [s for _, c, _, s in texts if (c != component or component != 1) and 4 * size <= 5 * s and 4 * s <= 5 * size]
        # Two texts of sizes s and t are linked if they share 4/9 of s + t, rounded up.
        assert found[node] == (min(size // 5 + 1, size + 1 + -4 * (size + min(partners)) // 9) if partners else 0)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    elements, a = mixed(np.arange(300, dtype=np.uint64)), rng.integers(1, 9, 300)
    b = np.maximum(a + rng.integers(-2, 3, 300), 1)
    first, second = bag_signatures([(elements, a), (elements, b)], 4096)
    same = (first == second).mean()
    assert abs(same - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}


def test_later_copies_of_line_runs_go(spark):
    docs = corpus(spark)
    before = {r.doc_id: r.text for r in docs.collect()}
    edited = remove_repeated_lines(with_clashes(docs), min_words=20)
    after = {r.doc_id: r for r in edited.collect()}
    assert edited.count() == docs.count() and set(with_clashes(docs).columns) <= set(edited.columns)
    assert after[44].text == before[44] and after[45].text.count("\n") == 1  # the passage stays where it stands first
    assert after[40].text == "" or len(before[3].split()) < 20
    assert after[50].text is None and after[43].text.count("\n") == 0
    survivors = {line for r in after.values() for line in (r.text or "").split("\n")}
    assert {line for t in before.values() for line in (t or "").split("\n") if line.strip()} <= survivors
    assert all(sum(run.words for run in r.removed_runs) >= 20 for r in after.values() if r.removed_runs and r.doc_id != 46)
    assert remove_repeated_lines(empty(spark)).count() == 0


def brute_line_cuts(docs, least):
    """Texts after cutting, by trying every run of lines that just reaches ``least`` words."""
    lines = {i: [(p, line.strip(" \t\r")) for p, line in enumerate((t or "").split("\n")) if line.strip(" \t\r")] for i, t in docs}
    runs = {}
    for i in sorted(lines):
        own = lines[i]
        sizes = [len(line.split()) for _, line in own]
        spans = set()
        for k in range(len(own)):
            ends = [e for e in range(k + 1, len(own) + 1) if sum(sizes[k:e]) >= least]
            starts = [b for b in range(k, -1, -1) if sum(sizes[b:k + 1]) >= least]
            spans |= {(k, ends[0])} if ends else set()
            spans |= {(starts[0], k + 1)} if starts else set()
        for a, b in spans:
            runs.setdefault(tuple(line for _, line in own[a:b]), []).append((i, a, b))
    cut = {i: set() for i in lines}
    for found in runs.values():
        first, *copies = sorted(found)
        for i, a, b in copies:
            cut[i].update(range(max(a, first[2]) if i == first[0] else a, b))
    out = {}
    for i, text in docs:
        # Blank lines between two lines that go, go too.
        own, gone = [p for p, _ in lines[i]], set()
        for k in cut[i]:
            gone.update(range(own[k], (own[k + 1] if k + 1 in cut[i] else own[k] + 1)))
        out[i] = text and "\n".join(line for p, line in enumerate(text.split("\n")) if p not in gone)
    return out


def test_line_cuts_equal_brute_force(spark):
    rng = random.Random(8)
    stock = [" ".join(f"w{rng.randrange(40)}" for _ in range(rng.choice([1, 2, 5, 9, 21]))) for _ in range(14)]
    stock += ["Total" + " " * 25 + "12", "", "\tindented  twice"]
    docs = [(i, "\n".join(rng.choice(stock) for _ in range(rng.randrange(14)))) for i in range(60)]
    docs += [(100, "Total" + " " * 25 + "12"), (101, None)]
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string"), min_words=20).collect()
    assert {r.doc_id: r.text for r in found} == brute_line_cuts(docs, 20)
