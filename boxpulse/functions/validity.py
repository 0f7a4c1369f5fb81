"""When a quality metric is known: its unknown markers are values, never NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxpulse import schema as S


def known_rule(metric: str) -> Column:
    """The validity rule as a predicate; NULL for NULL input.

    In a filter this drops NULL rows too and, written plainly, reaches the
    Parquet reader as a pushed-down predicate on the nested field.
    """
    if metric in S.KNOWN_WHEN_NON_NEGATIVE:
        rule = F.col(metric) >= 0
    elif metric in S.KNOWN_WHEN_POSITIVE:
        rule = F.col(metric) > 0
    elif metric in S.KNOWN_WHEN_OTHER_POSITIVE:
        rule = (F.col(S.KNOWN_WHEN_OTHER_POSITIVE[metric]) > 0) & F.col(metric).isNotNull()
    else:
        raise ValueError(f"no validity rule for metric {metric!r}")
    return rule


def known(metric: str) -> Column:
    """Boolean column, true when `metric` holds a real value in the current row.

    NULL is never known, so the result is false (not NULL) for NULL input.
    """
    return F.coalesce(known_rule(metric), F.lit(False))


def known_value(metric: str) -> Column:
    """The metric where it is known, NULL elsewhere: aggregates then skip unknowns."""
    return F.when(known(metric), F.col(metric))
