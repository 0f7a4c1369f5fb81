"""Ranked lexical search: the best documents for each of many queries, BM25 in whole numbers.

Documents are scored where they lie, a block at a time, term at a time with the
rarest term first. A document gets an accumulator when a term first meets it.
Once all terms still to come cannot lift a new document to the k-th best score
so far, no accumulators are added, and only the documents that have one are
looked up in the longer posting lists. The k-th best score carries over from
block to block, so later blocks keep few accumulators.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.llm.blocks import BLOCK_BYTES, utf8

TOP = 10
# Text of the queries that one pass over the documents answers, in bytes.
PASS_BYTES = 8_000_000
# Groups that the tasks' best documents of a query are first ranked in.
GROUPS = 256
# Lower-cases A-Z and turns every other ASCII character than digits and letters into a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(LETTERS).split()


def counted(text: bytes) -> tuple[Counter, int]:
    """How often each term occurs, and the number of all terms."""
    found = terms(text)
    return Counter(found), len(found)


@dataclass(frozen=True)
class Statistics:
    documents: int              # with at least one term
    words: int                  # terms of all documents, repeats included
    holding: dict[bytes, int]   # documents that hold a query term

    def weight(self, term: bytes) -> int:
        return int(1000 * log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))


def collect_statistics(docs: DataFrame, vocabulary: set[bytes]) -> Statistics:
    """Counts over all documents; of terms, only the queries' are counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words, holding = 0, 0, Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                found, length = counted(text)
                documents += length > 0
                words += length
                holding.update(found.keys() & vocabulary)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *holding], pa.binary()), pa.array([documents, *holding.values()], pa.int64()),
             pa.array([words] + [0] * len(holding), pa.int64())], ["term", "documents", "words"])

    rows = docs.select("text").mapInArrow(run, "term binary, documents long, words long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()
    whole = next((r for r in rows if r["term"] is None), None)
    return Statistics(whole["documents"] if whole else 0, whole["words"] if whole else 0,
                      {bytes(r["term"]): r["documents"] for r in rows if r["term"] is not None})


@dataclass
class Query:
    """A query's terms, rarest first, and the best documents found so far."""

    terms: list[tuple[bytes, int]]
    best: list[tuple] = field(default_factory=list)   # (-score, whether doc_id is null, doc_id), the best first

    def bar(self, top: int) -> int:
        """What a further document must reach."""
        return -self.best[-1][0] if len(self.best) == top else 1


def accumulate(query: Query, postings: dict[bytes, tuple[np.ndarray, np.ndarray]], size: int, top: int) -> np.ndarray:
    """Scores of a block's documents; exact for all that can be among the query's best, 0 or less than due for others."""
    lists = [(places, gains * repeats) for places, gains, repeats in
             ((*postings[term], repeats) for term, repeats in query.terms if term in postings)]
    left = np.cumsum([0, *(int(gains.max()) for _, gains in reversed(lists))])[::-1]
    scores = np.zeros(size, "i8")
    for at, (places, gains) in enumerate(lists):
        bar = query.bar(top)
        if at and size > top:
            bar = max(bar, int(np.partition(scores, size - top)[size - top]))
        if left[at] < bar:
            return update(scores, lists[at:], left[at:], bar)
        scores[places] += gains
    return scores


def update(scores: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, bar: int) -> np.ndarray:
    """Finish the accumulators that exist; those that cannot reach `bar` any more are given up."""
    alive = np.flatnonzero(scores)
    for (places, gains), most in zip(lists, left):
        alive = alive[scores[alive] + most >= bar]
        if not len(alive):
            break
        at = np.minimum(np.searchsorted(places, alive), len(places) - 1)
        met = places[at] == alive
        scores[alive[met]] += gains[at[met]]
    kept = np.zeros_like(scores)
    kept[alive] = scores[alive]
    return kept


def block_postings(texts: list[bytes], vocabulary: set[bytes], known: Statistics) -> dict[bytes, tuple[np.ndarray, np.ndarray]]:
    """Per query term: the block's documents that hold it, ascending, and what it adds to their scores."""
    places: dict[bytes, list[int]] = {}
    times: dict[bytes, list[int]] = {}
    lengths = np.zeros(len(texts), "i8")
    for place, text in enumerate(texts):
        found, lengths[place] = counted(text)
        for term in found.keys() & vocabulary:
            places.setdefault(term, []).append(place)
            times.setdefault(term, []).append(found[term])
    norm = 100 - 75 + 75 * lengths * known.documents // max(known.words, 1)
    out = {}
    for term, held in places.items():
        at, tf = np.array(held), np.array(times[term], "i8")
        out[term] = at, known.weight(term) * (1_000_000_000 * tf // (1000 * tf + 8 * norm[at]))
    return out


def search_pass(docs: DataFrame, queries: list[tuple[int, Counter]], top: int) -> DataFrame:
    """(query, doc_id, score, part): each task's best documents for queries given as (number, terms)."""
    vocabulary = {term for _, found in queries for term in found}
    known = collect_statistics(docs, vocabulary)
    ordered = [(number, sorted(found.items(), key=lambda t: (known.holding.get(t[0], 0), t[0]))) for number, found in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {number: Query(found) for number, found in ordered}
        for batch in batches:
            texts = utf8(batch.column(1))
            ends = np.cumsum([len(t) for t in texts])
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1):
                ids = batch.column(0).take(pa.array(part)).to_pylist()
                postings = block_postings([texts[i] for i in part], vocabulary, known)
                for query in state.values():
                    scores = accumulate(query, postings, len(ids), top)
                    found = np.flatnonzero(scores >= query.bar(top))
                    if len(found):
                        new = ((-int(scores[i]), ids[i] is None, ids[i]) for i in found)
                        query.best = heapq.nsmallest(top, [*query.best, *new], key=lambda d: (d[0], d[1], d[2] or 0))
        rows = [(number, doc_id, -score) for number, query in state.items() for score, _, doc_id in query.best]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "query long, doc_id long, score long").withColumn(
        "part", F.spark_partition_id() % GROUPS)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents with the highest scores above 0 for each item.

    Equal scores are ranked by ascending doc_id, null last. Rows of `items` that
    are equal are one item; an item_id with several texts asks for the terms of
    all of them. Items without terms, and null texts, find nothing. Documents are
    read twice for every `PASS_BYTES` of item text.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").filter("text IS NOT NULL").distinct().groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    passes = ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES)
    found = []
    for number in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        queries = [(at, counted(row["text"].encode())[0]) for at, row in enumerate(part)]
        names = spark.createDataFrame([(at, row["item_id"]) for at, row in enumerate(part)],
                                      f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(search_pass(docs, queries, top).join(F.broadcast(names), "query"))
    if not found:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    ranked = reduce(DataFrame.unionByName, found)
    for group in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
