"""Quality, mixing, segmentation and licences: held-out accuracy, matched targets, round trips, brute force."""

import os
import random
import re
import time

import numpy as np
import pytest

from heritage_lake.llm.licenses import BASE_PHRASES, LICENSES, Rule, license_rules, license_summary, scan_licenses
from heritage_lake.llm.mixing import mixing_rates
from heritage_lake.llm.pieces import PieceLattice, decode_pieces, encode_pieces
from heritage_lake.llm.quality import document_statistics, fit_quality, isotonic_steps, score_quality
from tests.llm.rows import corpus, empty, sentence, with_clashes


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 80) if i % 3 else sentence(rng, 80).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    stats = document_statistics(docs.unionByName(corpus(spark).select("doc_id", "text"), allowMissingColumns=True))
    model = fit_quality(stats, docs.where("doc_id >= 100"))
    scores = {r.doc_id: r.score for r in score_quality(document_statistics(docs), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i < 100]) > 0.97
    unlabelled = fit_quality(stats, docs.where("false"))
    assert {r.score for r in score_quality(stats, unlabelled).collect()} == {0.5}
    assert score_quality(document_statistics(empty(spark)), model).count() == 0


def test_isotonic_fit():
    fitted = isotonic_steps(np.arange(5.0), np.array([0.0, 3.0, 1.0, 2.0, 5.0]), np.array([1.0, 1.0, 1.0, 2.0, 1.0]))
    assert np.allclose(fitted, [0, 2, 2, 2, 5])


@pytest.mark.parametrize("most", [None, 1.0])
def test_rates_meet_the_targets(spark, most):
    docs = with_clashes(corpus(spark))
    labelled = docs.selectExpr("doc_id", "text", "lang as domain")
    rows = mixing_rates(docs, labelled, {"en": 0.5, "fr": 0.5, "unknown": 1.0}, most).collect()
    totals = {d: sum(r.rate * r.tokens * r.shares[d] for r in rows) for d in ("en", "fr")}
    assert len(rows) == docs.count() and abs(totals["en"] / sum(totals.values()) - 0.5) < 0.01
    assert all(r.rate >= 0 and abs(r.copies - r.rate) <= 1 and (most is None or r.rate <= most) for r in rows)
    assert mixing_rates(empty(spark), labelled, {"en": 1.0}, most).count() == 0


def test_pieces_round_trip_and_repeat(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = with_clashes(corpus(spark))
    encoded = encode_pieces(docs, model)
    rows = encoded.collect()
    assert all(r.lossless for r in rows)
    again = {(r.doc_id, tuple(r.pieces or ())) for r in encode_pieces(docs.repartition(7), model).collect()}
    assert again == {(r.doc_id, tuple(r.pieces or ())) for r in rows}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()} == texts
    assert encode_pieces(empty(spark), model).count() == 0


def test_segmentations_are_drawn_by_their_weight():
    lattice = PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), sharpness=0.3)
    rank = {text.decode(): i for i, text in lattice.bytes.items() if i >= 259}
    order = {i: n for n, i in enumerate(sorted(rank.values()))}

    def ways(text):
        if not text:
            yield (), 1.0
        for size in range(1, len(text) + 1):
            if text[:size] in rank:
                for rest, weight in ways(text[size:]):
                    yield (rank[text[:size]], *rest), weight * (order[rank[text[:size]]] + 10.0) ** -0.3

    weights = dict(ways(" then"))
    drawn = [tuple(x) for x in lattice.sample(["then"] * 20_000, np.arange(20_000) * 7919)]
    for way, weight in weights.items():
        assert abs(drawn.count(way) / len(drawn) - weight / sum(weights.values())) < 0.015


def test_licences_against_brute_force(spark):
    texts = ["Licensed under the Apache License, Version 2.0. Then: cc-by, CC BY-SA 4.0!", None, "", "mit license MIT License",
             "SPDX-License-Identifier: GPL-3.0-or-later", "All rights reserved. The GNU General Public License v2", "über Licence"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as words", "2 as found")
    rows = {r.doc_id: r for r in license_summary(scan_licenses(docs)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        hits = [(k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words))
                if words[k:k + len(phrase.split())] == phrase.split()]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(hits))
        assert rows[i].first_word == min((k for k, _ in hits), default=None)
        assert rows[i].last_word == max((k for k, _ in hits), default=None)
        assert rows[i].base_labels == ",".join(sorted({label for _, label in hits}))
    assert rows[0].labels == "apache,cc-by,cc-by-sa" and rows[4].labels == "gpl" and rows[4].score == 1.0
    assert rows[5].labels == "all-rights-reserved,gpl" and rows[1].score == 0.0
    assert len(license_rules()) > 200


def test_full_names_of_licences_need_no_further_words(spark):
    names = {
        "GNU General Public License": "gpl", "GPL license": "gpl", "GNU Lesser General Public License": "lgpl", "LGPL": "lgpl",
        "GNU Affero General Public License": "agpl", "AGPL": "agpl", "GNU Free Documentation License": "gfdl",
        "Apache License": "apache", "Apache Software License": "apache", "MIT License": "mit", "Expat License": "mit",
        "BSD license": "bsd", "3-Clause BSD License": "bsd", "ISC License": "isc", "Mozilla Public License": "mpl",
        "MPL license": "mpl", "Eclipse Public License": "epl", "Common Development and Distribution License": "cddl",
        "CDDL": "cddl", "Artistic License": "artistic", "zlib License": "zlib", "Boost Software License": "boost",
        "The Unlicense": "unlicense", "WTFPL": "wtfpl", "European Union Public Licence": "eupl", "EUPL": "eupl",
        "SIL Open Font License": "ofl", "Open Database License": "odbl", "ODbL": "odbl", "PDDL": "pddl",
        "Python Software Foundation License": "psf", "PostgreSQL License": "postgresql", "OpenSSL License": "openssl",
        "Microsoft Public License": "ms-pl", "CC0": "cc0", "CC BY": "cc-by", "Creative Commons Attribution License": "cc-by",
        "CC BY-SA": "cc-by-sa", "Creative Commons Attribution-ShareAlike": "cc-by-sa", "CC BY-ND": "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives": "cc-by-nd", "CC BY-NC": "cc-by-nc",
        "Creative Commons Attribution-NonCommercial": "cc-by-nc", "CC BY-NC-SA": "cc-by-nc-sa", "CC BY-NC-ND": "cc-by-nc-nd",
    }
    assert set(names.values()) == {label for label, *_ in LICENSES}
    docs = spark.createDataFrame([(name, f"See the {name} for details") for name in names], "doc_id string, text string")
    found = license_summary(scan_licenses(docs)).selectExpr("doc_id", "array_join(transform(filter(detections, d -> d.kept), d -> d.label), ',') as kept")
    assert {r.doc_id: r.kept for r in found.collect()} == names
    other = spark.createDataFrame([(0, "Ein Apache kam mit dem Zug, limited by GPL prices")], "doc_id bigint, text string")
    assert license_summary(scan_licenses(other)).first().labels == ""


def test_versions_of_programs_are_no_licences(spark):
    texts = ["kompatibel mit Version 10 von Windows", "Apache version 2.4.41", "zlib version 1.2.11", "expat version 2.1",
             "Der Turm wurde mit der Kirche gebaut und mit Version 2 der Pläne erweitert"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.labels for r in license_summary(scan_licenses(docs)).collect()} == {""}
    clear = spark.createDataFrame([(0, "GPL v3"), (1, "Apache License version 2.0")], "doc_id bigint, text string")
    assert [r.labels for r in license_summary(scan_licenses(clear)).orderBy("doc_id").collect()] == ["gpl", "apache"]


def test_rules_are_tried_only_where_their_keyword_begins_a_word(spark):
    # No statement begins inside a word, so "submit" or "Mitte" call for no search for the MIT licence.
    assert all(r.keyword.startswith(" ") for r in license_rules())
    assert not any(r.keyword in " submit it in der mitte " for r in license_rules())
    rows = [(1, "Submit it under the terms of the MIT"), (1, "Submit it under the terms of the MIT"), (None, "licensed under MIT"), (2, None)]
    found = license_summary(scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.labels) for r in found) == [(0, 3, "mit"), (1, 8, ""), (1, 8, ""), (2, 0, "")]


def test_own_rules_may_have_keywords_inside_words(spark):
    rules = [Rule("again", "relicensed", "licensed", 1, 0.5), Rule("plus", r"c\d", "c", 2, 0.5), Rule("any", "x y", "", 3, 0.5)]
    docs = spark.createDataFrame([(1, "x y, relicensed C7 relicensed"), (2, "licensed")], "doc_id bigint, text string")
    found = {r.doc_id: [(d.first, d.last, d.label) for d in r.detections] for r in scan_licenses(docs, rules).collect()}
    assert found == {1: [(2, 2, "again"), (4, 4, "again"), (3, 3, "plus"), (0, 1, "any")], 2: []}


def test_long_texts_are_scanned_whole_and_in_linear_time(spark):
    parts = ["Licensed under the Apache License, Version 2.0.", "see the MIT license", "cc by sa 4.0", "plain words stand here", "GNU GPL v3"]
    rng = random.Random(2)
    words = " ".join(rng.choice(parts) for _ in range(4000))

    def scan(text):
        start = time.monotonic()
        row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
        return row, time.monotonic() - start

    scan(words)
    row, once = scan(words)
    again, four = scan(" ".join([words] * 4))
    assert four < 8 * once + 2
    seen = sorted((d.first, d.last, d.label, d.kept) for d in row.detections)
    n = row.n_words
    assert again.n_words == 4 * n
    assert sorted((d.first, d.last, d.label, d.kept) for d in again.detections) == sorted(
        (a + i * n, b + i * n, label, kept) for a, b, label, kept in seen for i in range(4))
    plain = words.lower().replace(",", "").replace(".", " ").split()
    assert sum(d.base and d.label == "mit" for d in row.detections) == sum(x == ("mit", "license") for x in zip(plain, plain[1:]))
