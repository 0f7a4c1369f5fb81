"""Round trip: typed reports written out as lines and parsed back give exactly the same values.

Reports are generated field by field from each field's kind (32-bit integers
in plain, signed and zero-padded spellings, the X marker, decimals, real
calendar times, report periods, free text without spaces), with arbitrary
text in the ignored tokens and sometimes extra trailing tokens. The lines are
made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxpulse import schema as S
from boxpulse.operators import parse as P

EPOCH = dt.datetime(1970, 1, 1)

TEXT = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=126), min_size=1, max_size=30)
LONG_TEXT = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=126), min_size=900, max_size=1200)


@st.composite
def int_token(draw):
    value = draw(st.integers(-(2**31), 2**31 - 1))
    style = draw(st.sampled_from(["plain", "plus", "padded"]))
    digits = str(abs(value))
    if style == "padded":
        digits = "0" * draw(st.integers(1, 3)) + digits
    sign = "-" if value < 0 else ("+" if style == "plus" else "")
    return sign + digits, value


@st.composite
def xint_token(draw):
    if draw(st.booleans()):
        return "X", -1
    return draw(int_token())


@st.composite
def decimal_token(draw):
    whole = draw(st.integers(0, 10**6))
    frac = draw(st.one_of(st.just(""), st.from_regex(r"\A[0-9]{1,4}\Z")))
    sign = draw(st.sampled_from(["", "-", "+"]))
    text = f"{sign}{whole}.{frac}" if frac or draw(st.booleans()) else f"{sign}{whole}"
    return text, float(text)


@st.composite
def stamp_tokens(draw):
    when = draw(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31, 23, 59, 59)))
    when = when.replace(microsecond=when.microsecond // 1000 * 1000)
    date_tok = when.strftime("%d/%m/%Y")
    time_tok = when.strftime("%H:%M:%S.") + f"{when.microsecond // 1000:03d}"
    micros = (when - EPOCH) // dt.timedelta(microseconds=1)
    return (date_tok, time_tok), micros


@st.composite
def period_token(draw):
    m, s, ms = draw(st.integers(0, 59)), draw(st.integers(0, 59)), draw(st.integers(0, 999))
    return f"{m:02d}:{s:02d}.{ms:03d}", (m * 60 + s) * 1_000_000 + ms * 1000


@st.composite
def report(draw):
    """(line, expected values by field name)."""
    tokens = [draw(TEXT) for _ in range(S.MIN_TOKENS)]  # ignored tokens (10, 31) keep this text
    expected = {}
    for f in S.FIELDS:
        if f.kind == S.INT:
            tokens[f.token], expected[f.name] = draw(int_token())
        elif f.kind == S.XINT:
            tokens[f.token], expected[f.name] = draw(xint_token())
        elif f.kind == S.DOUBLE:
            tokens[f.token], expected[f.name] = draw(decimal_token())
        elif f.kind == S.STAMP:
            (tokens[f.token], tokens[f.token + 1]), expected[f.name] = draw(stamp_tokens())
        elif f.kind == S.PERIOD:
            tokens[f.token], expected[f.name] = draw(period_token())
        else:
            text = draw(st.one_of(TEXT, LONG_TEXT) if f.name == "playerUrl" else TEXT)
            tokens[f.token], expected[f.name] = text, text
    tokens += draw(st.lists(TEXT, max_size=2))
    return " ".join(tokens), expected


def as_python(field: S.Field):
    col = F.col(field.name)
    return F.unix_micros(col).alias(field.name) if field.kind in (S.STAMP, S.PERIOD) else col


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow,
                                                                 HealthCheck.data_too_large])
@given(st.lists(report(), min_size=1, max_size=30))
def test_formatted_reports_parse_back_to_their_values(spark, reports):
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(reports)], "record_id bigint, value string")
    parsed = P.parse_lines(lines, keep=("record_id",)).select("record_id", P.REASON, *[as_python(f) for f in S.FIELDS])
    got = {r["record_id"]: r for r in parsed.collect()}
    assert len(got) == len(reports)
    for i, (_, expected) in enumerate(reports):
        row = got[i]
        assert row[P.REASON] is None
        assert {name: row[name] for name in expected} == expected
