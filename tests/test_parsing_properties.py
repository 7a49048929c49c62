"""Numeric parsing agrees with a plain Python statement of the rules on generated text."""

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from talentlake.functions import safe_double, safe_int

numbers = st.builds(
    lambda pad1, sign, whole, frac, exp, pad2: f"{pad1}{sign}{whole}{frac}{exp}{pad2}",
    st.sampled_from(["", " ", "  ", "\t"]), st.sampled_from(["", "-", "+"]),
    st.from_regex(r"[0-9]{1,12}", fullmatch=True),
    st.sampled_from(["", ".", ".0", ".5", ".75", ".999"]),
    st.sampled_from(["", "e3", "E-2", "e12"]), st.sampled_from(["", " ", "\n"]))
junk = st.sampled_from(["", "n/a", "NA", "12.7k", "1,000", "--1", "abc", ".", "e5", "1e", "0x1F"])
texts = st.lists(st.one_of(numbers, junk), min_size=1, max_size=40)


def expected_double(text):
    try:
        return float(text.strip(" \t\n"))
    except ValueError:
        return None


def expected_int(text):
    d = expected_double(text)
    if d is None or math.isnan(d) or not (-2147483649.0 < d < 2147483648.0):
        return None
    return int(d)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_safe_parsers_match_python(spark, values):
    values = [v for v in values if "_" not in v]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.d, r.n) for r in df.select("i", safe_double("v").alias("d"),
                                              safe_int("v").alias("n")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (expected_double(v), expected_int(v)), v


instants = st.datetimes(min_value=datetime(1971, 1, 1), max_value=datetime(2099, 12, 31))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(instants, st.sampled_from(["iso", "space", "date", "junk"])),
                min_size=1, max_size=30))
def test_timestamp_layouts_round_trip(spark, cases):
    from talentlake.functions import parse_utc_timestamp, utc_iso_seconds
    texts, want = [], []
    for moment, layout in cases:
        moment = moment.replace(microsecond=0)
        if layout == "iso":
            texts.append(moment.strftime("%Y-%m-%dT%H:%M:%SZ"))
            want.append(moment.strftime("%Y-%m-%dT%H:%M:%SZ"))
        elif layout == "space":
            texts.append(moment.strftime("%Y-%m-%d %H:%M:%S"))
            want.append(moment.strftime("%Y-%m-%dT%H:%M:%SZ"))
        elif layout == "date":
            texts.append(moment.strftime("%Y-%m-%d"))
            want.append(moment.strftime("%Y-%m-%dT00:00:00Z"))
        else:
            texts.append(moment.strftime("%d/%m/%Y %H:%M"))
            want.append(None)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", utc_iso_seconds(parse_utc_timestamp("t")).alias("s"))
           .collect()}
    assert [got[i] for i in range(len(texts))] == want
