"""Strict token parsing as native column expressions.

Every reader here returns a pair (value, ok): the typed value and a boolean
column that is true only when the token has the exact required form. Regular
expressions pin the form (Spark's casts would accept surrounding white space
or lenient dates), and `try_` functions reject out-of-range numbers and
impossible calendar dates without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxpulse import schema as S

# Exact token forms. \A and \z anchor the whole token, also against a trailing newline.
INT_FORM = r"\A[+-]?[0-9]+\z"
DECIMAL_FORM = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
POSITIVE_INT_FORM = r"\A\+?0*[1-9][0-9]*\z"
DATE_FORM = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
TIME_FORM = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"
PERIOD_FORM = r"\A[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"

_MICROS_PER_DAY = 86_400_000_000


def split_line(value: Column | str) -> Column:
    """Tokens of a report line: split on single spaces, empty tokens kept."""
    return F.split(F.col(value) if isinstance(value, str) else value, " ", -1)


def token(tokens: Column, i: int) -> Column:
    """Token i (from 0), NULL when the line is shorter."""
    return F.get(tokens, i)


def read_double(tok: Column) -> tuple[Column, Column]:
    value = tok.try_cast("double")
    ok = tok.rlike(DECIMAL_FORM) & value.isNotNull()
    return value, ok


def _digits(tok: Column, pos: int, length: int) -> Column:
    return F.substring(tok, pos, length).try_cast("long")


def stamp_value(date_tok: Column, time_tok: Column) -> Column:
    """dd/MM/yyyy plus HH:mm:ss.SSS as a UTC instant; NULL for an impossible calendar date.

    Assumes both tokens have the right form . Built from its
    parts with `try_make_timestamp` in UTC, so the session time zone plays no part.
    """
    return F.try_make_timestamp(
        F.substring(date_tok, 7, 4).try_cast("int"),
        F.substring(date_tok, 4, 2).try_cast("int"),
        F.substring(date_tok, 1, 2).try_cast("int"),
        F.substring(time_tok, 1, 2).try_cast("int"),
        F.substring(time_tok, 4, 2).try_cast("int"),
        F.substring(time_tok, 7, 6).try_cast("decimal(8,6)"),
        F.lit("UTC"),
    )


def period_value(tok: Column) -> Column:
    """mm:ss.SSS as that time on 1970-01-01 UTC (assumes the form is right)."""
    micros = _digits(tok, 1, 2) * 60_000_000 + _digits(tok, 4, 2) * 1_000_000 + _digits(tok, 7, 3) * 1_000
    return F.timestamp_micros(micros)


_TOKEN_FORMS = {
    S.INT: INT_FORM, S.XINT: None, S.DOUBLE: DECIMAL_FORM, S.STRING: None, S.PERIOD: PERIOD_FORM,
}


def _bare(form: str) -> str:
    return form.removeprefix(r"\A").removesuffix(r"\z")


def line_form() -> str:
    """One anchored pattern for a whole well-formed line: every token's form, in order.

    Tokens are separated by single spaces and no token pattern can match a
    space, so the match is a single left-to-right pass without backtracking
    across tokens. Whatever follows the last field is taken in one step, so a
    line of any length is matched without recursion.
    """
    forms: dict[int, str] = {}
    for f in S.FIELDS:
        if f.kind == S.STAMP:
            forms[f.token] = _bare(DATE_FORM)
            forms[f.token + 1] = _bare(TIME_FORM)
        elif f.kind == S.XINT:
            forms[f.token] = "(X|" + _bare(INT_FORM) + ")"
        elif _TOKEN_FORMS.get(f.kind):
            forms[f.token] = "(" + _bare(_TOKEN_FORMS[f.kind]) + ")"
    body = " ".join(forms.get(i, "[^ ]*") for i in range(S.MIN_TOKENS))
    return r"(?s)\A" + body + r"( .*)?\z"


LINE_FORM = line_form()


def fast_value(tokens: Column, field: S.Field) -> Column:
    """Typed value of a field, assuming the line already matched LINE_FORM (no regex)."""
    tok = token(tokens, field.token)
    if field.kind == S.INT:
        return tok.try_cast("int")
    if field.kind == S.XINT:
        return F.when(tok == "X", F.lit(-1)).otherwise(tok.try_cast("int"))
    if field.kind == S.DOUBLE:
        return tok.try_cast("double")
    if field.kind == S.STAMP:
        return stamp_value(tok, token(tokens, field.token + 1))
    if field.kind == S.PERIOD:
        return period_value(tok)
    return tok


def field_form_ok(tokens: Column, field: S.Field, value: Column) -> Column:
    """Whether a field is well-formed, given its typed value from `fast_value`.

    The typed value already carries the range checks (NULL when out of range
    or an impossible date), so only the token's form is left to check.
    """
    tok = token(tokens, field.token)
    if field.kind == S.STRING:
        return tok.isNotNull()
    if field.kind == S.STAMP:
        form = tok.rlike(DATE_FORM) & token(tokens, field.token + 1).rlike(TIME_FORM)
    elif field.kind == S.XINT:
        form = (tok == "X") | tok.rlike(INT_FORM)
    elif field.kind == S.DOUBLE:
        form = tok.rlike(DECIMAL_FORM)
    elif field.kind == S.PERIOD:
        form = tok.rlike(PERIOD_FORM)
    else:
        form = tok.rlike(INT_FORM)
    return F.coalesce(form & value.isNotNull(), F.lit(False))


def is_failure_line(value: Column | str) -> Column:
    """True when token 44 is an optionally signed integer above 0, however long.

    Only that token is looked at: a failure line is routed whether or not the
    rest of it parses. NULL lines and short lines are not failures.
    """
    tok = token(split_line(value), S.FAILURE_TOKEN)
    return F.coalesce(tok.rlike(POSITIVE_INT_FORM), F.lit(False))
