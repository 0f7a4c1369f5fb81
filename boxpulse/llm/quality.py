"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Base rules drop very short and very repetitive texts. Every further rule
rejects documents above a cutoff of one metric. The cutoff is chosen per
stratum (language) from labelled good documents: cutoffs are tested from the
laxest to the strictest, and the last one before the first failure holds. A
cutoff passes if an exact binomial test shows that it rejects no more than its
share of `max_false_rejection`. Testing in this fixed order needs no correction
over cutoffs; rules and strata are corrected for by Bonferroni.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.joins import join_small
from boxpulse.llm.blocks import stored, utf8

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Good documents that all rules of a stratum together may reject, and the chance of a wrong guarantee.
MAX_FALSE_REJECTION = 0.05
ERROR_RATE = 0.05
# Cutoffs tried per rule, laxest first.
STEPS = 60

METRICS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def text_metrics(text: bytes) -> tuple[int, ...]:
    """The values of METRICS for one text; all 0 for a text without words."""
    parts = text.split()
    joined = b"".join(parts)
    chars = len(joined) - int(((np.frombuffer(joined, "u1") & 0xC0) == 0x80).sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(parts), chars, sum(joined.count(s) for s in SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated_words(parts))


def repeated_words(parts: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice, first occurrence included."""
    if len(parts) < 4:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(parts))}
    ids, size = np.fromiter(map(number.__getitem__, parts), "i8", len(parts)), len(number)
    windows = ids[:-2] * size + ids[1:-1]
    if size > 1 << 20:  # keep the next product within 64 bits
        windows = np.unique(windows, return_inverse=True)[1]
    _, kind, counts = np.unique(windows * size + ids[2:], return_inverse=True, return_counts=True)
    again = counts[kind] > 1
    covered = np.zeros(len(parts), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def with_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, stratum, METRICS); a null text has no words."""
    names = [c.split()[0] for c in METRICS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_metrics(t) for t in utf8(batch.column(2))], "i8").reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, rows.T)],
                                             ["doc_id", "stratum", *names])

    return docs.select("doc_id", F.col(stratum).cast("string"), "text").mapInArrow(
        run, f"doc_id long, stratum string, {METRICS}")


def rule_values() -> dict[str, Column]:
    """Metrics from 0 to 1 that grow with how poor a text looks."""
    share = lambda part, whole: F.coalesce(F.least(F.try_divide(F.col(part), F.col(whole)), F.lit(1.0)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "long_words": F.least(F.coalesce(F.try_divide("word_chars", "n_words"), F.lit(0.0)) / 40, F.lit(1.0)),
    }


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def at_most(hits: int, trials: int, rate: float) -> float:
    """Exact binomial probability of at most `hits` successes in `trials` at `rate`, for hits below the mean."""
    if hits >= trials * rate:
        return 1.0
    k = np.arange(hits, max(-1, hits - 50 - 12 * int(trials ** 0.5)), -1, dtype="f8")
    first = (lgamma(trials + 1) - lgamma(hits + 1) - lgamma(trials - hits + 1)
             + hits * log(rate) + (trials - hits) * log1p(-rate))
    steps = np.log(k[:-1]) - np.log(trials - k[:-1] + 1) + log1p(-rate) - log(rate)
    return float(np.exp(first + np.concatenate(([0.0], np.cumsum(steps)))).sum())


def safe_step(rejected: np.ndarray, trials: int, rate: float, error: float) -> int:
    """How many of the cutoffs, laxest first, may be tightened before one fails its test."""
    for step, hits in enumerate(rejected):
        if at_most(int(hits), trials, rate) > error:
            return step
    return len(rejected)


def cutoffs(metrics: DataFrame, good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
            error_rate: float = ERROR_RATE) -> DataFrame:
    """(stratum, rule, cutoff) for the rules that may reject documents of a stratum.

    `good` lists the doc_id of documents labelled good; all of them are used.
    A stratum with too few labelled documents gets no cutoff, so nothing is
    rejected there.
    """
    rules = rule_values()
    held_out = metrics.filter(~base_failed()).join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    # step s stands for the cutoff 1 - s / STEPS; a value is rejected from its own step on
    steps = held_out.select("stratum", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.floor((1 - value) * STEPS).cast("int").alias("step"))
        for name, value in rules.items()])).alias("r")).groupBy("stratum", "r.rule", "r.step").count()
    strata = max(1, held_out.select("stratum").distinct().count())
    rate, error = max_false_rejection / len(rules), error_rate / len(rules) / strata

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        count = np.bincount(rows["step"], rows["count"], STEPS + 1)
        rejected = np.concatenate(([0], np.cumsum(count)))[:STEPS]
        last = safe_step(rejected, int(count.sum()), rate, error) - 1
        return pd.DataFrame({"stratum": [key[0]], "rule": [key[1]], "cutoff": [1 - last / STEPS]})[:int(last > 0)]

    return steps.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options) -> DataFrame:
    """Metrics, base_failed and kept for every document.

    `labels` has doc_id and quality (1: good). kept is false if a base rule
    fails or a metric lies above the cutoff of the document's stratum. Null
    strata form a stratum of their own.
    """
    metrics = stored(with_metrics(docs, stratum).withColumn("stratum", F.coalesce("stratum", F.lit(""))), "metrics")
    chosen = stored(cutoffs(metrics, labels.filter("quality = 1"), **options), "cutoffs")
    wide = chosen.groupBy("stratum").pivot("rule", list(rule_values())).agg(F.first("cutoff"))
    wide = wide.select("stratum", *[F.col(r).alias(f"max_{r}") for r in rule_values()])
    above = [F.coalesce(value > F.col(f"max_{name}"), F.lit(False)) for name, value in rule_values().items()]
    rejected = above[0] | above[1] | above[2] | above[3]
    return (join_small(metrics, wide, ["stratum"], "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~rejected))
