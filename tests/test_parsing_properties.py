"""The lenient parsers against a plain Python statement of the same rules,
on generated text that mixes valid, near-valid and junk fields."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from starmart.functions.parsing import parse_iso_timestamp, parse_plain_decimal

DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")
NUM_RE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def py_timestamp(text):
    if text is None or not DATE_RE.fullmatch(text):
        return None
    try:
        if len(text) == 10:
            return dt.datetime.strptime(text, "%Y-%m-%d")
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUM_RE.fullmatch(t) else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
date_like = st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
                      st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
                      st.sampled_from(["", " 00:00:00", " 23:59:59", " 24:00:00", "T10:00:00", " 7:00:00", " "]))
number_like = st.builds(lambda s, a, b, pad: f"{pad}{s}{a}{b}{pad}",
                        st.sampled_from(["", "-", "+", "$"]), digits,
                        st.sampled_from(["", ".5", ",50", ".", "e3", ".25"]), st.sampled_from(["", " ", "  "]))
fields = st.one_of(date_like, number_like, st.sampled_from(list(MISSING_TOKENS) + ["", " NA", "na", "tbd"]),
                   st.text(max_size=6), st.none())


@settings(max_examples=25, deadline=None)
@given(st.lists(fields, min_size=1, max_size=40))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s",
        null_if_missing("s").alias("m"),
        is_missing(F.col("s")).alias("miss_col"),
        parse_iso_timestamp(F.col("s")).alias("ts"),
        parse_plain_decimal(F.col("s")).alias("num")).collect()
    for r in rows:
        missing = r.s is None or r.s == "" or r.s in MISSING_TOKENS
        assert (r.m is None) == missing and r.miss_col == missing, r.s
        assert r.ts == py_timestamp(r.s), r.s
        assert r.num == py_decimal(r.s), r.s
