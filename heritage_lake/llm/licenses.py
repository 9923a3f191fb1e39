"""Finds licence statements in texts with an ordered table of signature rules.

A rule is a regular expression over the lower-cased words of a text, joined by single
spaces, with a label, a priority and a keyword without which it can't match. Only rules
whose keyword occurs are tried. Of overlapping detections, one that lies inside another of
the same or a higher priority is suppressed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heritage_lake.llm.exact_dedup import ascii_lower


class Rule(NamedTuple):
    """``weight`` is how surely the words state a licence; a ``base`` rule is reported even when suppressed."""

    label: str
    pattern: str
    keyword: str
    priority: int
    weight: float
    base: bool = False


# Phrases that always count, wherever their words stand side by side.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword, the words by which texts call each licence, and whether these words mean a licence wherever
# they stand. Other names do so only with the word "licence" after them. Full stops and hyphens count as spaces.
LICENSES = [
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", True),
    ("gpl", "gpl", r"(?:gnu )?gpl(?:v?[123])?", False),
    ("lgpl", "public licen", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", True),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?:v?[23])?", True),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", True),
    ("agpl", "agpl", r"(?:gnu )?agpl(?:v?3)?", True),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", True),
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?", False),
    ("mit", "mit ", r"(?:the )?mit(?: x11)?(?: licen[cs]e)?", False),
    ("mit", "expat", r"expat(?: licen[cs]e)?", False),
    ("bsd", "bsd", r"(?:(?:simplified|modified|new|original) )?(?:[0234] clause )?bsd(?: [0234] clause)?(?: licen[cs]e)?", False),
    ("isc", "isc", r"isc(?: licen[cs]e)?", False),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", True),
    ("mpl", "mpl", r"mpl", False),
    ("epl", "eclipse", r"eclipse public licen[cs]e", True),
    ("cddl", "common development", r"common development and distribution licen[cs]e", True),
    ("cddl", "cddl", r"cddl", True),
    ("artistic", "artistic", r"(?:perl )?artistic licen[cs]e", True),
    ("zlib", "zlib", r"zlib(?: libpng)?(?: licen[cs]e)?", False),
    ("boost", "boost", r"boost(?: software)? licen[cs]e", True),
    ("unlicense", "unlicense", r"(?:the )?unlicense", True),
    ("wtfpl", "wtfpl", r"wtfpl", True),
    ("eupl", "european union public", r"european union public licen[cs]e", True),
    ("eupl", "eupl", r"eupl", True),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", True),
    ("odbl", "open database", r"open database licen[cs]e", True),
    ("odbl", "odbl", r"odbl", True),
    ("pddl", "pddl", r"pddl", True),
    ("psf", "python software foundation", r"python software foundation licen[cs]e", True),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", True),
    ("openssl", "openssl", r"openssl licen[cs]e", True),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e", True),
    ("cc0", "cc0", r"(?:creative commons )?cc0", True),
    ("cc-by", "cc by", r"(?:creative commons )?cc by", True),
    ("cc-by", "attribution", r"(?:creative commons )?attribution(?: international)?(?: public)? licen[cs]e", True),
    ("cc-by-sa", "cc by sa", r"(?:creative commons )?cc by sa", True),
    ("cc-by-sa", "attribution share", r"(?:creative commons )?attribution share ?alike", True),
    ("cc-by-nd", "cc by nd", r"(?:creative commons )?cc by nd", True),
    ("cc-by-nd", "noderiv", r"(?:creative commons )?attribution noderiv(?:ative)?s", True),
    ("cc-by-nc", "cc by nc", r"(?:creative commons )?cc by nc", True),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution noncommercial", True),
    ("cc-by-nc-sa", "cc by nc sa", r"(?:creative commons )?cc by nc sa", True),
    ("cc-by-nc-nd", "cc by nc nd", r"(?:creative commons )?cc by nc nd", True),
]

# How a text refers to a licence: words before and after its name, priority and weight. A bare name that
# has other meanings needs one of the fuller forms.
FORMS = [
    (r"spdx licen[cs]e identifier ", r"", 60, 1.0),
    (r"(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?", r"", 50, 0.95),
    (r"(?:subject to|governed by|according to) (?:the )?(?:terms of )?(?:the )?", r"", 40, 0.9),
    (r"licen[cs]e (?:is )?", r"", 30, 0.8),
    (r"", r" (?:version |v)[0-9]+", 20, 0.8),
]
# Of the names that have other meanings, those that a version number makes clear. Others may be followed by
# the version of a program ("Apache version 2.4") or of anything else (German "mit Version 10").
CLEAR_WITH_VERSION = {"gpl", "mpl"}
# Words of a text that are searched at a time, and the words around them that are looked at too.
STRETCH, MARGIN = 2000, 64
_LICENCE_MAY_FOLLOW = "(?: licen[cs]e)?"
# What may follow any name.
_VERSION = r"(?: version)?(?: v?[0-9]+(?: [0-9]+)?)?(?: or (?:any )?later(?: version)?)?"

# Statements that need no licence name.
STATEMENTS = [
    Rule("all-rights-reserved", r"all rights reserved", "rights reserved", 10, 0.7),
    Rule("public-domain", r"(?:released into|dedicated to|placed in|in) the public domain", "public domain", 10, 0.7),
    Rule("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "hereby granted", 70, 1.0),
    Rule("bsd", r"redistribution and use in source and binary forms with or without modification", "redistribution", 70, 1.0),
    Rule("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission to use", 70, 1.0),
    Rule("gpl", r"you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e",
         "redistribute", 70, 1.0),
    Rule("proprietary", r"proprietary and confidential", "proprietary", 10, 0.7),
    Rule("gpl", r"this program is free software you can redistribute it and or modify it", "redistribute", 70, 0.9),
    Rule("lgpl", r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e",
         "redistribute", 75, 1.0),
    Rule("apache", r"you may not use this file except in compliance with the licen[cs]e", "except in compliance", 70, 0.9),
    Rule("mit", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions",
         "permission notice", 70, 1.0),
    Rule("bsd", r"redistributions of source code must retain the above copyright notice", "redistributions", 70, 0.9),
    Rule("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
         "permission to use", 75, 1.0),
    Rule("mpl", r"this source code form is subject to the terms of the mozilla public licen[cs]e", "source code form", 70, 1.0),
    Rule("epl", r"made available under the terms of the eclipse public licen[cs]e", "eclipse", 70, 1.0),
    Rule("boost", r"to any person or organization obtaining a copy of the software and accompanying documentation",
         "accompanying documentation", 70, 1.0),
    Rule("zlib", r"altered source versions must be plainly marked as such", "plainly marked", 70, 1.0),
    Rule("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered", 70, 1.0),
    Rule("cc0", r"has dedicated the work to the public domain by waiving", "by waiving", 70, 1.0),
    Rule("openssl", r"this product includes software developed by the openssl project", "openssl", 70, 1.0),
    Rule("ofl", r"this font software is licen[cs]ed under the sil open font licen[cs]e", "font software", 70, 1.0),
]


def license_rules() -> list[Rule]:
    """The base phrases, the free-standing statements, and every licence in every form."""
    rules = [Rule(label, phrase, phrase, 0, 0.6, True) for phrase, label in BASE_PHRASES.items()]
    for label, keyword, name, alone in LICENSES:
        rules += [Rule(label, before + name + _VERSION + after, keyword, priority, weight)
                  for before, after, priority, weight in FORMS if before or alone or label in CLEAR_WITH_VERSION]
        full = name if alone else name.removesuffix(_LICENCE_MAY_FOLLOW) + " licen[cs]e"
        rules.append(Rule(label, full + _VERSION, keyword if alone else "licen", 15, 0.7))
    return [rule._replace(keyword=f" {rule.keyword}") for rule in rules + STATEMENTS]


def _any_of(texts: list[str]) -> str:
    """A regular expression that finds any of the sorted ``texts``, trying the characters that several begin with only once."""
    start = commonprefix(texts)
    if start in texts:
        return re.escape(start)
    rests = groupby((text.removeprefix(start) for text in texts), lambda rest: rest[0])
    return f"{re.escape(start)}(?:{'|'.join(_any_of(list(same)) for _, same in rests)})"


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _stretches(words: Column) -> Column:
    """Structs of ``start`` and ``words``: a text in stretches of :data:`STRETCH` words and :data:`MARGIN` more on either side.

    Detections are compared with others of their stretch only, so the work grows with the
    length of a text. No statement is longer than the margin.
    """
    each = F.split(F.trim(words), " ")

    def cut(start: Column) -> Column:
        first = F.greatest(start - MARGIN, F.lit(0))
        part = F.slice(each, first + 1, start + STRETCH + MARGIN - first)
        return F.struct(start.alias("start"), first.alias("first"), F.concat(F.lit(" "), F.array_join(part, " "), F.lit(" ")).alias("words"))

    whole = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("first"), words.alias("words")))
    count = _spaces(words) - 1
    return F.when(count <= STRETCH, whole).otherwise(F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(STRETCH)), cut))


def _places(words: Column, rule: Column, hits: Column) -> Column:
    """The detections ``hits`` of one rule, left to right, as structs that begin and end at a word number.

    The text between detections and the detections themselves alternate, so adding up
    their spaces gives the place of each in one pass.
    """
    gaps = F.split(words, rule["pattern"], -1)
    state = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,last:int>>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        first = done["at"] + _spaces(part["gap"])
        last = first + _spaces(part["hit"])
        return F.struct(last.alias("at"), F.concat(done["found"], F.array(F.struct(first.alias("first"), last.alias("last")))).alias("found"))

    parts = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.transform(F.aggregate(parts, state, step)["found"], lambda p: F.struct(
        p["first"].alias("first"), p["last"].alias("last"), rule["label"].alias("label"),
        rule["priority"].alias("priority"), rule["weight"].alias("weight"), rule["base"].alias("base")))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """``doc_id, n_words, detections`` for every row of ``docs``.

    ``detections`` are structs of first and last word (from 0), label, priority, weight,
    ``base`` and ``kept``; the suppressed ones are listed too. A text without words has
    none, as has a null text. Texts may be of any length (see :func:`_stretches`).
    """
    rules = license_rules() if rules is None else rules
    # Neighbouring rules with one keyword share the search for it.
    table = F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*[
        F.struct(F.lit(r.label).alias("label"), F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"), F.lit(r.priority).alias("priority"),
                 F.lit(r.weight).alias("weight"), F.lit(r.base).alias("base")) for r in same]).alias("rules"))
        for keyword, same in groupby(rules, lambda r: r.keyword)])
    gate = _any_of(sorted({r.keyword for r in rules}))
    worded = docs.select("doc_id", F.regexp_replace(F.concat(F.lit(" "), ascii_lower("text"), F.lit(" ")),
                                                    r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ").alias("words"))

    def detected(part: Column) -> Column:
        near = F.filter(table, lambda g: F.contains(part["words"], g["keyword"]))
        tried = F.transform(F.flatten(F.transform(near, lambda g: g["rules"])), lambda r: F.struct(
            r.alias("rule"), F.regexp_extract_all(part["words"], r["pattern"], F.lit(0)).alias("hits")))
        matching = F.filter(tried, lambda t: F.size(t["hits"]) > 0)
        return F.struct(part["start"].alias("start"), part["first"].alias("first"), F.flatten(
            F.transform(matching, lambda t: _places(part["words"], t["rule"], t["hits"]))).alias("found"))

    empty = F.array().cast("array<struct<start:int,first:int,found:array<struct<"
                           "first:int,last:int,label:string,priority:int,weight:double,base:boolean>>>>")
    found = F.when(F.col("words").rlike(gate), F.transform(_stretches(F.col("words")), detected))
    found = worded.select("doc_id", (_spaces(F.col("words")) - 1).cast("bigint").alias("n_words"), F.coalesce(found, empty).alias("parts"))

    def inside(a: Column, b: Column) -> Column:
        """a lies in b, which is longer or has more priority, and no less of it."""
        longer = b["last"] - b["first"] > a["last"] - a["first"]
        return ((b["first"] <= a["first"]) & (a["last"] <= b["last"]) & (b["priority"] >= a["priority"])
                & (longer | (b["priority"] > a["priority"])))

    def judged(part: Column) -> Column:
        """The detections that begin in the stretch itself, with their places in the text."""
        own = F.filter(part["found"], lambda a: (a["first"] + part["first"]).between(part["start"], part["start"] + STRETCH - 1))
        return F.transform(own, lambda a: F.struct(
            (a["first"] + part["first"]).alias("first"), (a["last"] + part["first"]).alias("last"),
            *[a[name].alias(name) for name in ("label", "priority", "weight", "base")],
            (~F.exists(part["found"], lambda b: inside(a, b))).alias("kept")))

    return found.select("doc_id", "n_words", F.flatten(F.transform("parts", judged)).alias("detections"))


def license_summary(scanned: DataFrame) -> DataFrame:
    """One row per document: places of base phrases, labels, and a score from the surest detection kept."""
    base = F.filter("detections", lambda d: d["base"])
    kept = F.filter("detections", lambda d: d["base"] | d["kept"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")

    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["first"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["first"])).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"), labels(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda d: d["weight"])), F.lit(0.0)).alias("score"), "detections")
