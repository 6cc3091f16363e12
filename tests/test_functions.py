"""Scalar rules: the worked cases, and properties against Python's own rules."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import (
    clean_colon_value,
    clean_number,
    missing_to_null,
    normalize_key,
    read_number,
    read_whole_number,
    strip_space,
    title_case,
)

CASES = [
    (None, 0.0, 0.0),
    ("", 0.0, 0.0),
    ("abc", 0.0, 0.0),
    ("12.5", 12.5, 12.5),
    ("': 80.50'", 80.5, 0.0),
    ("'130.00'", 0.0, 0.0),
    ("1:2", 12.0, 0.0),
    ("1,234.5", 0.0, 1234.5),
    ("1e2", 100.0, 100.0),
    ("1d", 0.0, 0.0),
    ("nan", 0.0, 0.0),
    ("inf", 0.0, 0.0),
    ("1e999", 0.0, 0.0),
    ("  12.5  ", 12.5, 12.5),
    (": 84.47", 84.47, 0.0),
    ("-", 0.0, 0.0),
    ("0x1p3", 0.0, 0.0),
]


def _eval(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_cleaners_on_worked_cases(spark):
    raws = [c[0] for c in CASES]
    assert _eval(spark, raws, clean_colon_value) == [c[1] for c in CASES]
    assert _eval(spark, raws, clean_number) == [c[2] for c in CASES]


def test_whole_numbers(spark):
    got = _eval(spark, ["1999", "1999.0", " 2000 ", "1999.5", "1.999e3", "abc", None, "99999999999"], read_whole_number)
    assert got == [1999, 1999, 2000, None, 1999, None, None, None]


def test_readers_refer_to_their_text_once(spark):
    # Filters get copies of an expression, so every further reference is work on every row.
    for read in (read_number, read_whole_number):
        df = spark.range(1).select(F.lit("1").alias("cell_text")).select(read("cell_text").alias("n"))
        project = df._jdf.queryExecution().analyzed().toString().splitlines()[0]
        assert project.count("cell_text") == 1


def test_missing_tokens_are_exact(spark):
    got = _eval(spark, ["N/A", "n/a", "NA", " NA", "", "None", "none", "x"], missing_to_null)
    assert got == [None, None, None, " NA", None, None, "none", "x"]


def test_strip_removes_unicode_space_but_keeps_inner(spark):
    got = _eval(spark, ["\t Ab  c ", "　x ", "\x1cy\x85", None], strip_space)
    assert got == ["Ab  c", "x", "y", None]


def test_title_case_capitalises_after_every_non_letter(spark):
    got = _eval(spark, ["cote d'ivoire", "guinea-bissau", "x, rep.", "puerto rico (us)", "1st place", "", None], title_case)
    assert got == ["Cote D'Ivoire", "Guinea-Bissau", "X, Rep.", "Puerto Rico (Us)", "1St Place", "", None]


LATIN = st.text(
    alphabet=st.sampled_from(list("abcdeXYZ éüß'-,.() \t  \n")), max_size=24
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(LATIN, min_size=1, max_size=20))
def test_strip_and_lower_match_python(spark, names):
    got = _eval(spark, names, normalize_key)
    assert got == [n.strip().lower() for n in names]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(st.text(alphabet=st.sampled_from(list("abcXYZéüß'-,.() 1")), max_size=20), min_size=1, max_size=20))
def test_title_case_matches_python_title(spark, names):
    got = _eval(spark, names, title_case)
    assert got == [n.title() for n in names]


def _python_number(text):
    import re

    t = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.text(alphabet=st.sampled_from(list("0123456789.eE+- dx,")), max_size=10),
), min_size=1, max_size=20))
def test_read_number_matches_python_float_on_finite_notation(spark, texts):
    got = _eval(spark, texts, read_number)
    assert got == [_python_number(t) for t in texts]


def test_title_case_of_a_title_changes_nothing(spark):
    names = ["\u0390ab", "\u1fb6x y", "ßa", "o'neil"]
    once = _eval(spark, names, title_case)
    assert once[:2] == ["\u0390ab", "\u1fb6x Y"]
    assert _eval(spark, once, title_case) == once
