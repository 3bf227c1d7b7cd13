"""The date reader against a plain-Python statement of the same rule, over
generated date-like texts (padding, separators, impossible days, times)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from loanbook.functions import readable_date

WS = " \t\n\r\f\x0b"
PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?")


def days_in_month(year, month):
    # Proleptic Gregorian calendar, year 0 included (a leap year).
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    return [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]


def expected(text):
    """The ISO text of the date a text means, or None."""
    if text is None:
        return None
    t = text.strip(WS)
    if not PATTERN.fullmatch(t):
        return None
    year, month, day = int(t[0:4]), int(t[5:7]), int(t[8:10])
    if not 1 <= month <= 12 or not 1 <= day <= days_in_month(year, month):
        return None
    return t[0:10]


digits = st.integers(min_value=0, max_value=99)
year = st.one_of(st.integers(min_value=1900, max_value=2100), st.integers(min_value=0, max_value=99999))
texts = st.one_of(
    st.builds(
        lambda pad1, y, sep, m, d, time, pad2: f"{pad1}{y:04d}{sep}{m:02d}{sep}{d:02d}{time}{pad2}",
        st.sampled_from(["", " ", "\t", "  "]),
        year,
        st.sampled_from(["-", "-", "-", "/", "."]),
        st.integers(min_value=0, max_value=13),
        st.integers(min_value=0, max_value=32),
        st.one_of(
            st.just(""),
            st.builds(lambda h, mi, s: f" {h:02d}:{mi:02d}:{s:02d}", st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
            st.sampled_from(["T00:00:00", " 00:00", "  00:00:00", " 1:00:00"]),
        ),
        st.sampled_from(["", " ", "\n"]),
    ),
    st.text(alphabet="0123456789-/ :.aT", max_size=22),
    st.none(),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_readable_date_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    # Compared as text: year 0 is a valid date that Python's date type cannot hold.
    got = [r.d for r in df.select(F.date_format(readable_date("t"), "yyyy-MM-dd").alias("d")).collect()]
    assert got == [expected(v) for v in values]


def test_year_zero_and_leap_days(spark):
    df = spark.createDataFrame([("0000-01-01",), ("0000-02-29",), ("1900-02-29",), ("2000-02-29",), ("2023-02-29",)], "t string")
    got = [r.d for r in df.select(F.date_format(readable_date("t"), "yyyy-MM-dd").alias("d")).collect()]
    assert got == ["0000-01-01", "0000-02-29", None, "2000-02-29", None]
