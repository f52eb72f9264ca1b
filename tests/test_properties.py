"""Property checks of the line parsers against plain Python definitions."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topiclens.functions.text import ARTICLE_LINE_PATTERN, parse_short_date


def python_short_date(text):
    if not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{2}", text):
        return None
    yy, mm, dd = (int(part) for part in text.split("-"))
    try:
        return datetime.date(2000 + yy, mm, dd)
    except ValueError:
        return None


date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y:02d}-{m:02d}-{d:02d}", st.integers(0, 99), st.integers(0, 14), st.integers(0, 33)),
    st.text(alphabet="0123456789-", max_size=10),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=200))
def test_short_dates_parse_like_the_calendar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_short_date(F.col("s")).alias("d")).collect()]
    assert got == [python_short_date(t) for t in texts]


article_like = st.one_of(
    st.builds(lambda i, rest: f"@@{i}{rest}", st.integers(0, 10 ** 14), st.text(max_size=12)),
    st.text(max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(article_like, min_size=1, max_size=200))
def test_article_lines_split_like_a_regex(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    matched = F.col("line").rlike(ARTICLE_LINE_PATTERN)
    got = [(r.m, r.i, r.t) for r in df.select(
        matched.alias("m"),
        F.regexp_extract("line", ARTICLE_LINE_PATTERN, 1).alias("i"),
        F.regexp_extract("line", ARTICLE_LINE_PATTERN, 2).alias("t")).collect()]
    for line, (m, i, t) in zip(lines, got):
        expected = re.fullmatch(r"@@([0-9]{1,12})( .*)", line, re.S)
        assert m == (expected is not None)
        if expected:
            assert (i, t) == expected.groups()
