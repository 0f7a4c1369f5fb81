"""Parser and failure routing on hand-built lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxpulse import schema as S
from boxpulse.operators import parse as P

# A well-formed report line, made up for the tests.
GOOD = (
    "0 error live 01/01/2024 00:00:07.179 04:00.655 020000000008 233.252.0.9:1234 655 1 - N 8 0 0 3 4 "
    "15.0 p2 7 A8 192.0.2.8 01/01/2024 00:00:09.179 1.0 udp://233.252.0.9 0 0 1 9 0 - -1 -1 0 3 120 1500 "
    "7 4 0 1 19 -6 4 0 8 0 68 -1 2155"
)


def with_token(line: str, i: int, value: str) -> str:
    tokens = line.split(" ")
    tokens[i] = value
    return " ".join(tokens)


def lines_frame(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "record_id bigint, value string")


def parse_one(spark, value):
    """(typed row or None, reason or None) for one line."""
    parsed = P.parse_lines(lines_frame(spark, [value])).collect()[0]
    return parsed, parsed["reason"]


def test_good_line_types_and_values(spark):
    row, reason = parse_one(spark, GOOD)
    assert reason is None
    assert row["counter"] == 0 and row["msgType"] == "error" and row["mac"] == "020000000008"
    assert row["mesDate"] == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    assert row["mesInterval"] == dt.datetime(1970, 1, 1, 0, 4, 0, 655000)
    assert row["serverDate"] == dt.datetime(2024, 1, 1, 0, 0, 9, 179000)
    assert row["mdiMlr"] == 15.0
    assert row["playerUrl"] == "udp://233.252.0.9"
    assert row["scrambled"] == -1 and row["powerState"] == -1
    assert row["bufUnderruns"] == 4 and row["curBitrate"] == 2155
    assert len([c for c in row.asDict() if c in S.FIELD_NAMES]) == 47


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_session_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        value = P.parse_lines(lines_frame(spark, [GOOD])).select(F.unix_micros("mesDate").alias("m")).first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == int(dt.datetime(2024, 1, 1, 0, 0, 7, 179000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_not_playing_markers(spark):
    line = GOOD
    for i in range(26, 31):
        line = with_token(line, i, "X")
    line = with_token(line, 25, "X")
    row, reason = parse_one(spark, line)
    assert reason is None
    assert [row[n] for n in ("contentType", "transportOuter", "transportInner", "channelId", "playSession")] == [-1] * 5
    assert row["playerUrl"] == "X"


# Each case corrupts one token of the made-up line on purpose.
@pytest.mark.parametrize(
    "change, reason_part",
    [
        ((32, "X"), "scrambled"),
        ((8, "1.5"), "received"),
        ((8, "2147483648"), "received"),
        ((8, "oops"), "received"),
        ((3, "31/02/2016"), "mesDate"),
        ((3, "2016-02-01"), "mesDate"),
        ((4, "24:00:00.000"), "mesDate"),
        ((5, "61:00.000"), "mesInterval"),
        ((17, "abc"), "mdiMlr"),
        ((23, "00:00:09"), "serverDate"),
    ],
)
def test_malformed_tokens_are_rejected(spark, change, reason_part):
    row, reason = parse_one(spark, with_token(GOOD, *change))
    assert reason is not None and reason_part in reason


def test_short_empty_null_and_shifted_lines(spark):
    assert "too few tokens: 50" == parse_one(spark, " ".join(GOOD.split(" ")[:50]))[1]
    assert "too few tokens: 1" == parse_one(spark, "")[1]
    assert "value is NULL" == parse_one(spark, None)[1]
    shifted = GOOD.replace(" ", "  ", 1)
    assert parse_one(spark, shifted)[1] is not None


def test_extra_tokens_and_ignored_tokens_are_harmless(spark):
    line = with_token(with_token(GOOD, 10, "anything"), 31, "at-all") + " extra"
    assert parse_one(spark, line)[1] is None
    assert parse_one(spark, GOOD + " ")[1] is None


def test_signed_and_padded_integers(spark):
    row, reason = parse_one(spark, with_token(with_token(GOOD, 8, "+007"), 9, "-0"))
    assert reason is None and row["received"] == 7 and row["linkFaults"] == 0


@pytest.mark.parametrize(
    "token, failure",
    [("-1", False), ("0", False), ("1", True), ("+3", True), ("007", True), ("99999999999", True), ("x", False), ("1.0", False)],
)
def test_failure_token(spark, token, failure):
    line = with_token(GOOD, 44, token)
    got = P.failure_lines(lines_frame(spark, [line])).count()
    assert got == (1 if failure else 0)


def test_failure_routed_even_when_line_does_not_parse(spark):
    line = with_token(with_token(GOOD, 44, "1"), 8, "oops")
    df = lines_frame(spark, [line, None, " ".join(GOOD.split(" ")[:44])])
    assert [r["record_id"] for r in P.failure_lines(df).collect()] == [0]
    assert P.rejected_lines(df).count() == 3


def test_copies_count_once_and_equal_text_under_new_id_counts_again(spark):
    rows = [(1, GOOD), (1, GOOD), (2, GOOD), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "record_id bigint, value string")
    assert P.parse_messages(df).count() == 2
    assert P.rejected_lines(df).count() == 1
    assert P.row_counts(df).first().asDict() == {"received": 3, "failures": 2, "parsed": 2, "rejected": 1}


def test_raw_feature_vectors_split_each_line_once(spark):
    plan = P.raw_feature_vectors(lines_frame(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_raw_feature_vectors_check_only_listed_tokens(spark):
    broken_elsewhere = with_token(GOOD, 3, "31/02/2016")
    broken_feature = with_token(GOOD, 34, "X")
    df = lines_frame(spark, [broken_elsewhere, broken_feature])
    rows = P.raw_feature_vectors(df).collect()
    assert [r["record_id"] for r in rows] == [0]
    tokens = GOOD.split(" ")
    assert rows[0]["features"] == [float(tokens[i]) for i in S.FEATURE_TOKENS]


def test_parse_and_rejects_cover_every_record_once(spark):
    values = [GOOD, with_token(GOOD, 8, "oops"), "", None, GOOD + " more"]
    df = lines_frame(spark, values)
    good = {r["record_id"] for r in P.parse_messages(df).collect()}
    bad = {r["record_id"] for r in P.rejected_lines(df).collect()}
    assert good.isdisjoint(bad) and good | bad == set(range(len(values)))


def test_a_very_long_line_is_parsed_like_any_other(spark):
    tail = " extra" * 20_000
    lines = lines_frame(spark, [GOOD + tail, with_token(GOOD, 50, "oops") + tail])
    assert [r["record_id"] for r in P.parse_messages(lines).collect()] == [0]
    assert [r["record_id"] for r in P.rejected_lines(lines).collect()] == [1]
