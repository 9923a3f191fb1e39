"""Small corpora for the tests. All texts are made up."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {"en": "the ing tion and er st", "fr": "eau que ment oi ère les"}


def sentence(rng, words, lang="en"):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def corpus(spark, seed=1, odd=True):
    """Plain texts, exact and near copies, shared passages, and odd rows: null and empty texts, repeated rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(40):
        lang = "fr" if i % 4 == 0 else "en"
        rows.append((i, "\n".join(sentence(rng, rng.randint(3, 25), lang) for _ in range(rng.randint(1, 8))), lang))
    long = "\n".join(sentence(rng, 12) for _ in range(400))
    passage = "\n".join(sentence(rng, 9) for _ in range(7))
    rows += [(40, rows[3][1], "en"), (41, rows[3][1].upper(), "en"), (42, long, "en"), (43, long + " end", "en"),
             (44, passage, "en"), (45, sentence(rng, 30) + "\n" + passage + "\n" + sentence(rng, 30), "en"),
             (46, (passage.split("\n")[0] + " " + passage.split("\n")[1] + "\n") * 6, "en")]
    if odd:
        rows += [(50, None, None), (51, "", "en"), (52, " \n\t\n", None), (53, "▁ one  two　𝄞\x00", "en"),
                 (54, rows[5][1], "en"), (54, rows[5][1], "en"), (55, "x" * 5000, None)]
    return spark.createDataFrame([(i, t, lang, "s", None) for i, t, lang in rows], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def with_clashes(docs):
    """The same rows with further columns, named like those that the operators use inside."""
    return docs.selectExpr("*", "1 as version", "'x' as name", "2 as rank", "3 as node", "4 as runs", "5 as tokens",
                           "6 as size", "7 as words", "8 as seq", "9 as vector", "10 as score")
