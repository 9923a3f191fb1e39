"""Property tests: the blank rule and the caps against plain Python definitions."""

import unicodedata
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heritage_lake.functions.text import is_nonblank
from heritage_lake.operators.limits import cap_file_rows, cap_rows

# Characters that matter to the blank rule: space separators, other whitespace,
# format characters, letters in several scripts, and combining marks.
TRICKY = (" \u00a0\u1680\u2000\u2005\u200a\u202f\u205f\u3000"
          "\t\n\r\x0b\x0c\x85\u200b\u2028\u2029\ufeff"
          "a\u0416e\u0301\u0451\u5b57")

texts = st.lists(st.one_of(st.none(), st.text(alphabet=TRICKY, max_size=6)), min_size=1, max_size=60)

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_nonblank(value):
    return value is not None and any(unicodedata.category(ch) != "Zs" for ch in value)


@FAST
@given(values=texts)
def test_blank_rule_matches_unicode_categories(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, name string")
    got = {r.id for r in df.where(is_nonblank("name")).collect()}
    assert got == {i for i, v in enumerate(values) if python_nonblank(v)}


@FAST
@given(sizes=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=6),
       n=st.integers(min_value=1, max_value=120))
def test_caps_keep_exact_counts(spark, tmp_path_factory, sizes, n):
    folder = tmp_path_factory.mktemp("caps")
    start = 0
    for i, size in enumerate(sizes):
        rows = [(start + j, (start + j) % 3 != 0) for j in range(size)]
        start += size
        spark.createDataFrame(rows, "id bigint, keep boolean").coalesce(1).write.parquet(f"{folder}/part{i}")
    df = spark.read.parquet(*[f"{folder}/part{i}" for i in range(len(sizes))])
    everything = Counter(r.id for r in df.collect())
    passing = sum(1 for r in df.collect() if r.keep)

    by_partition = [r.id for r in cap_rows(df, n).collect()]
    assert len(by_partition) == min(n, start)
    assert not Counter(by_partition) - everything

    by_file = cap_file_rows(df, n, F.col("keep")).collect()
    assert len(by_file) == min(n, passing)
    assert all(r.keep for r in by_file)


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", " a", "A", "", " ", "\u00a0", "\t", "\u00e9", "e\u0301"]))


@FAST
@given(rows=st.lists(st.tuples(keys, keys, keys), min_size=1, max_size=80),
       ks=st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 5)))
def test_ranked_values_match_sorted_counts(spark, rows, ks):
    from heritage_lake.operators.ranking import ranked_values
    names = ("museum_name", "typology_name", "periodStr")
    df = spark.createDataFrame(rows, "museum_name string, typology_name string, periodStr string")
    wanted = dict(zip(names, ks))
    got = ranked_values(df, wanted).collect()
    for position, name in enumerate(names):
        counts = Counter(r[position] for r in rows if python_nonblank(r[position]))
        expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:wanted[name]]
        mine = sorted((r["rank"], r.value, r.objects) for r in got if r.dimension == name)
        assert [(v, n) for _, v, n in mine] == expected
        assert [rank for rank, _, _ in mine] == list(range(1, len(expected) + 1))
