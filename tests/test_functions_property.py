"""Column functions agree with plain-Python versions on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.functions import first_token, iso2_code, parse_timestamp, whole_number_text_to_long

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])


def _py_parse(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?", t):
        return None
    base, _, frac = t.partition(".")
    try:
        value = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value.replace(microsecond=int(frac.ljust(6, "0")) if frac else 0)


def _py_whole(s):
    if s is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)([.]0*)?", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def _py_iso2(s):
    if s is None or not re.match(r"[A-Za-z0-9_]{2}", s):
        return None
    return s[:2]


def _py_first_word(s):
    if s is None:
        return None
    m = re.search(r"[^ \t\n\r\f\v]+", s)
    return m.group(0) if m else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
stamp = st.builds(
    lambda y, mo, d, h, mi, se, frac, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}{frac}{pad}",
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.sampled_from(["", ".1", ".123456", ".1234567", ".", ".12a"]), st.sampled_from(["", " ", "  ", "\n", "\t"]),
)
texts = st.one_of(st.none(), st.text(alphabet=" \t\nAb_9.-+/é陈", max_size=12))


@SETTINGS
@given(st.lists(st.one_of(stamp, texts), min_size=50, max_size=200))
def test_parse_timestamp(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [_py_parse(v) for v in values]


numbers = st.builds(lambda sign, d, tail: f"{sign}{d}{tail}", st.sampled_from(["", "+", "-", " "]), digits,
                    st.sampled_from(["", ".0", ".", ".00", ".5", "0" * 20, "e3", "\n", ".0\n", " "]))


@SETTINGS
@given(st.lists(st.one_of(numbers, texts), min_size=50, max_size=200))
def test_whole_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(whole_number_text_to_long("s")).collect()]
    assert got == [_py_whole(v) for v in values]


@SETTINGS
@given(st.lists(texts, min_size=50, max_size=200))
def test_iso2_and_first_word(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r) for r in df.select(iso2_code("s"), first_token("s")).collect()]
    assert got == [(_py_iso2(v), _py_first_word(v)) for v in values]
