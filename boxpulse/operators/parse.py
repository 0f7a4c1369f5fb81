"""Raw report lines to typed messages, rejects and failure lines.

Parsing is one native projection: the line is split once and every field is
read and checked in the same pass. The projection is wrapped in a one-element
`inline` so the optimizer cannot copy the split into each later filter; the
good rows and the rejects are then plain filters on its output.

A stream record can arrive more than once under the same record_id (a
consumer re-reading after a restart); such copies are identical rows and
count once. The same text under another record_id is a separate record.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse import schema as S
from boxpulse.functions import tokens as tk

REASON = "reason"
_TOKENS = "__tokens"
_LINE = "__line"
_OK = "__ok"
_NAMES = [f"__v{i}" for i in range(len(S.FIELDS))]


def _reason(tokens: Column, checks: list[tuple[S.Field, Column]]) -> Column:
    """The first problem of a line, NULL when it is well-formed (tokens is NULL for a NULL line)."""
    n = F.size(tokens)
    chain = F.when(tokens.isNull(), F.lit("value is NULL"))
    chain = chain.when(n < S.MIN_TOKENS, F.concat(F.lit("too few tokens: "), n.cast("string")))
    for field, ok in checks:
        last = field.token + 1 if field.kind == S.STAMP else field.token
        where = f"token {field.token}" if last == field.token else f"tokens {field.token}-{last}"
        chain = chain.when(~ok, F.lit(f"bad {field.name} ({where})"))
    return chain


# The columns of the parse are the same for every frame. Streams parse a frame per batch, and
# building some hundred expressions takes longer than parsing a small one, so they are kept.

@cache
def _value_columns() -> tuple[Column, ...]:
    return tuple(tk.fast_value(F.col(_TOKENS), f).alias(n) for f, n in zip(S.FIELDS, _NAMES))


@cache
def _fast_ok() -> Column:
    """Whether a line is well-formed.

    The checks read the projected value columns: inside a short-circuit chain a
    repeated cast would not be shared and would run again.
    """
    ok = F.coalesce(F.col(_LINE).rlike(tk.LINE_FORM), F.lit(False))
    for f, n in zip(S.FIELDS, _NAMES):
        if f.kind != S.STRING:
            ok = ok & F.col(n).isNotNull()
    return ok


@cache
def _fields() -> Column:
    """A one-element `inline` of the typed fields and `__ok`, which is true for good lines."""
    return F.inline(F.array(F.struct(*[F.col(n).alias(f.name) for f, n in zip(S.FIELDS, _NAMES)], _fast_ok().alias(_OK))))


@cache
def _reason_column() -> Column:
    """A one-element `inline` of `reason`, worked out from the typed fields of lines that are not good."""
    tokens = F.col(_TOKENS)
    checks = [(f, tk.field_form_ok(tokens, f, F.col(f.name))) for f in S.FIELDS]
    reason = F.when(~F.col(_OK), F.coalesce(_reason(tokens, checks), F.lit("malformed line")))
    return F.inline(F.array(F.struct(reason.alias(REASON))))


def _typed_lines(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Lines split once, with their typed values."""
    split = lines.select(*keep, F.col("value").alias(_LINE), tk.split_line("value").alias(_TOKENS))
    return split.select(*keep, _LINE, _TOKENS, *_value_columns())


def well_formed(lines: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """The typed fields of the well-formed lines only: no reasons are worked out. Copies are not removed here."""
    return _typed_lines(lines, keep).select(*keep, _fields()).where(_OK).drop(_OK)


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("record_id", "value")) -> DataFrame:
    """Every input row with its 47 typed fields and `reason` (NULL when well-formed).

    Typed fields are only meaningful where `reason` is NULL. Columns in `keep`
    pass through unchanged. Copies are not removed here.

    A well-formed line is recognised by one anchored pattern over the whole
    line plus the range checks that a pattern cannot make (32-bit integers,
    real calendar dates); only lines failing that are checked field by field
    to name the first problem. The typed fields are ordinary projected columns
    (split once, shared by common-subexpression elimination, generated as
    separate small methods); a one-element `inline` keeps the optimizer from
    copying the parse into later filters, and a second one keeps the reasons'
    many checks apart from the code that every line runs through.
    """
    typed = _typed_lines(lines, keep).select(*keep, _TOKENS, _fields())
    return typed.select(*keep, *S.FIELD_NAMES, _reason_column())


def spread(lines: DataFrame) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy per-row work.

    Only when the input has fewer partitions than the default parallelism
    (a handful of large files or row groups); a large input read in many
    splits is left as it is, with no extra shuffle.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < slots:
        return lines.repartition(slots)
    return lines


def records(lines: DataFrame, columns: tuple[str, ...] = ("record_id", "value")) -> DataFrame:
    """One row per record: copies under one record_id are identical, so a
    whole-row distinct removes them with a hash aggregate and map-side combine."""
    return lines.select(*columns).distinct()


def parse_messages(lines: DataFrame) -> DataFrame:
    """record_id and the 47 typed fields of every well-formed record.

    Copies are removed on the raw (record_id, value) pairs first; the shuffle
    that does it also spreads the parsing over all shuffle partitions,
    whatever the layout of the input files.
    """
    parsed = parse_lines(records(lines), keep=("record_id",))
    return parsed.where(F.col(REASON).isNull()).select("record_id", *S.FIELD_NAMES)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """record_id, the value as received and the first problem, for every record that does not parse."""
    parsed = parse_lines(spread(lines.select("record_id", "value")), keep=("record_id", "value"))
    # copies are removed last: only the few rejects are shuffled
    return parsed.where(F.col(REASON).isNotNull()).select("record_id", "value", REASON).distinct()


def failure_lines(lines: DataFrame) -> DataFrame:
    """Raw failure records (token 44 above 0), found before any parsing; value unchanged."""
    return records(lines.where(tk.is_failure_line("value")))


def raw_feature_vectors(lines: DataFrame, feature_tokens: tuple[int, ...] = S.FEATURE_TOKENS) -> DataFrame:
    """The k-means vector read straight from the listed tokens, without a full parse.

    A record qualifies when every listed token exists and is a decimal number;
    other tokens are not checked and markers such as -1 stay as values.
    """
    # split in a projection of its own: inside the generator every use of the tokens would split the line again
    split = spread(lines.select("record_id", "value")).select("record_id", tk.split_line("value").alias(_TOKENS))
    reads = [tk.read_double(tk.token(F.col(_TOKENS), i)) for i in feature_tokens]
    ok = F.lit(True)
    for _, good in reads:
        ok = ok & F.coalesce(good, F.lit(False))
    vectors = split.select(
        "record_id", F.inline(F.array(F.struct(F.array(*[v for v, _ in reads]).alias("features"), ok.alias("ok"))))
    )
    return vectors.where("ok").select("record_id", "features").distinct()


def line_flags(lines: DataFrame) -> DataFrame:
    """record_id with its failure and well-formed flags, one row per record.

    The flags depend only on the line, so copies give identical flag rows and
    the de-duplicating shuffle moves a few bytes per record, not the line.
    """
    parsed = parse_lines(spread(lines.select("record_id", "value")), keep=("record_id", "value"))
    return parsed.select(
        "record_id",
        tk.is_failure_line("value").alias("failure"),
        F.col(REASON).isNull().alias("parsed"),
    ).distinct()


def row_counts(lines: DataFrame) -> DataFrame:
    """One row: records received, failure records, parsed and rejected records."""
    flags = line_flags(lines)
    counts = flags.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("failure").alias("failures"),
        F.count_if("parsed").alias("parsed"),
    )
    return counts.select("received", "failures", "parsed", (F.col("received") - F.col("parsed")).alias("rejected"))


def failure_messages(lines: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Parsed fields of records that are failure lines and well-formed (copies not removed)."""
    parsed = parse_lines(spread(lines.where(tk.is_failure_line("value"))), keep=keep)
    return parsed.where(F.col(REASON).isNull())
