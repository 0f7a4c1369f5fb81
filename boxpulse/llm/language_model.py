"""Scores of documents by prediction by partial matching over bytes.

The model is a trie of byte contexts with the counts of the byte that follows.
A byte that a context has not seen is coded as an escape to the next shorter
context, where the symbols of the longer one are excluded. The escape estimate
is the number of different symbols seen (method C).

All counts cover all training documents and all contexts. Documents are read in
blocks. A block keeps its text and its distinct words and (context, byte)
pairs, so that no word or context, however frequent, brings more than an entry
per block together. Words and pairs are dealt to buckets, and what a bucket
finds goes back to the blocks that asked. Contexts that end in the same three
bytes share a bucket, so a bucket has all of their longer forms; the shorter
contexts, of which there are few at any size of corpus, go to every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.blocks import blocks, stored, words

# Bytes of context, and those of the longest context that all tasks hold.
ORDER = 5
SHORT = 2
# Text per bucket of words and pairs, and the fewest buckets.
BUCKET_BYTES = 8 << 20
MIN_BUCKETS = 48
# Bytes of text that numpy handles at once.
SLICE_BYTES = 1 << 20
# Distinct pairs of several slices that are kept apart before they are added up.
MERGE_PAIRS = 1_000_000
# Text of a block, whose words and pairs a task holds at once.
BLOCK_BYTES = 10 << 20
# A document's end is a word of its own; UTF-8 has no such byte.
END = b"\xff"
# What stands before the first word.
START = bytes(ORDER - 1) + b" "

WORD_FIELDS = {"block": "long", "bucket": "int", "doc_ids": "binary", "words": "binary", "counts": "binary",
               "pairs": "binary", "seen": "binary"}
TOTAL_FIELDS = {"block": "long", "bucket": "int", "counts": "binary", "scores": "binary", "tokens": "long", "types": "long"}
SCORE_FIELDS = {"doc_id": "long", "held_out": "boolean", "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def arrow_schema(fields: dict[str, str]) -> pa.Schema:
    return pa.schema([(name, ARROW[kind]) for name, kind in fields.items()])


def sql_schema(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


def pack(values: np.ndarray) -> bytes:
    """An array compressed byte place by byte place: the high bytes of sorted or small numbers hardly change."""
    data = values.view("u1").reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), "u1")
    return np.ascontiguousarray(places.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def is_held_out(doc_id: int | None) -> bool:
    """One document in seven is kept out of training, by a checksum of its id."""
    return crc32(str(doc_id).encode()) % 7 == 2


def stream(tokens: list[bytes]) -> bytes:
    """A document as the model reads it: START, then its words, each with a space after it."""
    return START + b" ".join(tokens) + b" "


def groups(streams: Iterator[bytes], size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Lists of neighbouring streams of about `size` bytes."""
    part, held = [], 0
    for one in streams:
        part.append(one)
        held += len(one)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def context_pairs(streams: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of the joined streams: per byte, its stream's number, and itself with the ORDER bytes before it as one number."""
    joined = np.frombuffer(b"".join(streams), "u1")
    ends = np.cumsum(np.fromiter(map(len, streams), "i8", len(streams)))
    for start in range(0, len(joined), SLICE_BYTES):
        end, before = min(start + SLICE_BYTES, len(joined)), min(start, ORDER)
        text = joined[start - before:end].astype("u8")
        pairs = text.copy()
        for back in range(1, ORDER + 1):
            pairs[back:] |= text[:len(text) - back] << np.uint64(8 * back)
        at = np.arange(start, end)
        owner = np.searchsorted(ends, at, side="right")
        own = at - np.concatenate(([0], ends))[owner] >= len(START)
        yield owner[own], pairs[before:][own]


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not keys:
        return np.zeros(0, "u8"), np.zeros(0, "i8")
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype("i8")


def count_pairs(streams: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of all streams with their counts."""
    keys, counts = [], []
    for part in groups(streams):
        for _, pairs in context_pairs(part):
            distinct, times = np.unique(pairs, return_counts=True)
            keys.append(distinct)
            counts.append(times)
            if sum(map(len, keys)) > MERGE_PAIRS + 2 * len(keys[0]):
                keys, counts = ([total] for total in add_up(keys, counts))
    return add_up(keys, counts)


class Trie:
    """Follower counts of the contexts of each length, from those of the longest.

    A trie of some of the contexts takes those of up to SHORT bytes from `short`,
    the pairs of all texts with their counts.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None):
        self.levels = []
        for order in range(ORDER, -1, -1):
            if order == SHORT and short:
                pairs, counts = short
            keys, seen = add_up([pairs & self.mask(order)], [counts])
            contexts, first, symbols = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(seen, first) if len(first) else seen
            self.levels.append({"pairs": keys, "seen": seen.astype("f8"), "contexts": contexts, "total": total.astype("f8"),
                                "symbols": symbols.astype("f8"), "covered": np.zeros(len(contexts))})
        for order, upper, lower in zip(range(ORDER - 1, -1, -1), self.levels, self.levels[1:]):
            # how much of the shorter context's total belongs to symbols that the longer one has seen
            known = lower["seen"][np.searchsorted(lower["pairs"], upper["pairs"] & self.mask(order))]
            place = np.searchsorted(upper["contexts"], upper["pairs"] >> np.uint64(8))
            upper["covered"] = np.bincount(place, known, len(upper["contexts"]))

    @staticmethod
    def mask(order: int) -> np.uint64:
        return np.uint64((1 << 8 * (order + 1)) - 1)

    def score(self, pairs: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each pair after the bytes before it."""
        out = np.zeros(len(pairs))
        left = np.arange(len(pairs))
        covered, excluded = np.zeros(len(pairs)), np.zeros(len(pairs))
        for order, level in zip(range(ORDER, -1, -1), self.levels):
            if not len(level["pairs"]):
                continue
            keys = pairs[left] & self.mask(order)
            at = np.minimum(np.searchsorted(level["contexts"], keys >> np.uint64(8)), len(level["contexts"]) - 1)
            there = level["contexts"][at] == keys >> np.uint64(8)
            total = np.where(there, np.maximum(level["total"][at] - covered[left], 0), 0)
            symbols = np.where(there, level["symbols"][at] - excluded[left], 0)
            spot = np.minimum(np.searchsorted(level["pairs"], keys), len(level["pairs"]) - 1)
            hit = level["pairs"][spot] == keys
            # a context that is unknown, or whose symbols are all excluded, is passed for nothing
            new = symbols > 0
            out[left] += np.log10(np.where(hit, level["seen"][spot], np.where(new, symbols, 1)) / np.where(new, total + symbols, 1))
            covered[left] = np.where(there, level["covered"][at], 0)
            excluded[left] = np.where(there, level["symbols"][at], 0)
            left = left[~hit]
        out[left] -= np.log10(np.maximum(1, 256 - excluded[left]))
        return out

    def score_streams(self, streams: list[bytes]) -> np.ndarray:
        """log10 probability of each stream after its START."""
        sums = np.zeros(len(streams))
        for owner, pairs in context_pairs(streams):
            different, place = np.unique(pairs, return_inverse=True)
            sums += np.bincount(owner, self.score(different)[place], len(streams))
        return sums


def word_buckets(vocabulary: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, vocabulary), "i8", len(vocabulary)) % buckets


def pair_buckets(pairs: np.ndarray, buckets: int) -> np.ndarray:
    """By the last SHORT + 1 bytes of the context."""
    ends = pairs >> np.uint64(8) & Trie.mask(SHORT)
    return ((ends * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)).astype("i8")


def read_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Per block of documents one row with its ids, its text and the counts of its short contexts, and one row per bucket.

    A bucket's row has its distinct words and pairs with their training counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for at, (ids, texts) in enumerate(blocks(batches, BLOCK_BYTES)):
            yield pa.RecordBatch.from_pylist(read_block(part + at, np.asarray(ids, "i8"), texts, buckets),
                                             arrow_schema(WORD_FIELDS))

    return docs.select("doc_id", "text").mapInArrow(run, sql_schema(WORD_FIELDS))


def read_block(block: int, ids: np.ndarray, texts: list[bytes], buckets: int) -> list[dict]:
    trained: Counter[bytes] = Counter()
    streams: dict[bool, list[bytes]] = {True: [], False: []}
    for at, (doc_id, text) in enumerate(zip(ids.tolist(), texts)):
        tokens, held_out = [*words(text), END], is_held_out(doc_id)
        if held_out:
            for word in tokens:
                trained.setdefault(word, 0)
        else:
            trained.update(tokens)
        texts[at] = stream(tokens)
        streams[held_out].append(texts[at])
    pairs, seen = count_pairs(iter(streams[False]))
    short = add_up([pairs & Trie.mask(SHORT)], [seen])
    others, _ = count_pairs(iter(streams[True]))
    pairs, seen = add_up([pairs, others], [seen, np.zeros(len(others), "i8")])
    rows = [{"block": block, "bucket": -1, "doc_ids": ids.tobytes(), "pairs": pack(short[0]), "seen": pack(short[1]),
             "words": pack(np.frombuffer(b"".join(text[len(START):] for text in texts), "u1"))}]
    vocabulary, counts = list(trained), np.fromiter(trained.values(), "i8", len(trained))
    bucket, place = word_buckets(vocabulary, buckets), pair_buckets(pairs, buckets)
    by_bucket, by_place = np.argsort(bucket, kind="stable"), np.argsort(place, kind="stable")
    word_ends = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
    pair_ends = np.searchsorted(place[by_place], np.arange(buckets + 1))
    for at in np.flatnonzero(np.diff(word_ends) + np.diff(pair_ends)).tolist():
        own, held = by_bucket[word_ends[at]:word_ends[at + 1]], by_place[pair_ends[at]:pair_ends[at + 1]]
        rows.append({"block": block, "bucket": at, "words": b" ".join(vocabulary[i] for i in own),
                     "counts": pack(counts[own]), "pairs": pack(pairs[held]), "seen": pack(seen[held])})
    return rows


def short_contexts(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of SHORT bytes of context with their training counts: three bytes each, so their number is bounded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            pairs, seen = add_up([unpack(row["pairs"], "u8") for row in rows], [unpack(row["seen"], "i8") for row in rows])
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view("i8")), pa.array(seen)], ["pair", "seen"])

    table = found.filter("bucket < 0").select("pairs", "seen").mapInArrow(run, "pair long, seen long").groupBy("pair").agg(
        F.sum("seen").alias("seen")).toArrow()
    return table["pair"].to_numpy().view("u8"), table["seen"].to_numpy()


def add_buckets(found: DataFrame, short: Broadcast) -> DataFrame:
    """Per bucket and block, in the block's order: the training counts of its words and the scores of its pairs."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        total: dict[bytes, int] = {}
        for row in rows:
            for word, count in zip(row["words"].split(), unpack(row["counts"], "i8").tolist()):
                total[word] = total.get(word, 0) + count
        pairs = [unpack(row["pairs"], "u8") for row in rows]
        distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
        seen = np.bincount(place, np.concatenate([unpack(row["seen"], "i8") for row in rows]), len(distinct))
        scores = Trie(distinct[seen > 0], seen[seen > 0], short.value).score(distinct).astype("f4")[place]
        ends = np.cumsum([len(own) for own in pairs])
        out = [{"block": row["block"], "bucket": row["bucket"], "scores": pack(scores[end - len(own):end]),
                "counts": pack(np.fromiter(map(total.__getitem__, row["words"].split()), "i8"))}
               for row, own, end in zip(rows, pairs, ends.tolist())]
        out.append({"tokens": sum(total.values()), "types": sum(c > 0 for c in total.values())})
        return pa.Table.from_pylist(out, arrow_schema(TOTAL_FIELDS))

    return found.filter("bucket >= 0").select("block", "bucket", "words", "counts", "pairs", "seen").groupBy(
        "bucket").applyInArrow(run, sql_schema(TOTAL_FIELDS))


def sum_pairs(streams: list[bytes], scores: np.ndarray, buckets: int) -> np.ndarray:
    """The sum of each stream's pair scores; `scores` has those of the distinct pairs, bucket by bucket."""
    parts, first = [], 0
    for part in groups(iter(streams)):
        for owner, pairs in context_pairs(part):
            distinct, place = np.unique(pairs, return_inverse=True)
            parts.append((owner.astype("i4") + first, distinct, place.astype("i4")))
        first += len(part)
    every = np.unique(np.concatenate([distinct for _, distinct, _ in parts]))
    score = np.empty(len(every))
    score[np.argsort(pair_buckets(every, buckets), kind="stable")] = scores
    sums = np.zeros(len(streams))
    for owner, distinct, place in parts:
        sums += np.bincount(owner, score[np.searchsorted(every, distinct)][place], len(streams))
    return sums


def score_blocks(found: DataFrame, totals: DataFrame, buckets: int, tokens: int, types: int) -> DataFrame:
    """Each block's documents under the total counts of its words and the scores of its pairs."""
    def run(rows: pa.Table) -> pa.Table:
        head, *dealt = rows.sort_by("bucket").to_pylist()
        text = unpack(head["words"], "u1").tobytes()
        every = text.split()
        number = {word: i for i, word in enumerate(dict.fromkeys(every))}
        counts = np.empty(len(number), "i8")
        counts[np.argsort(word_buckets(list(number), buckets), kind="stable")] = np.concatenate(
            [unpack(row["counts"], "i8") for row in dealt])
        numbers = np.fromiter(map(number.__getitem__, every), "i4", len(every))
        ends = np.flatnonzero(numbers == number[END]) + 1
        starts = np.concatenate(([0], ends[:-1]))
        del every
        odds = np.log10((counts + 1) / (tokens + types + 1))
        streams = [START + part + END + b" " for part in text.split(END + b" ")[:-1]]
        ids = np.frombuffer(head["doc_ids"], "i8")
        return pa.table({
            "doc_id": ids, "held_out": [is_held_out(i) for i in ids.tolist()], "n_tokens": ends - starts,
            "n_known": np.add.reduceat((counts > 0).astype("i8")[numbers], starts),
            "base_score": np.add.reduceat(odds[numbers], starts),
            "score": sum_pairs(streams, np.concatenate([unpack(row["scores"], "f4") for row in dealt]), buckets)})

    own = found.filter("bucket < 0").select("block", "bucket", "doc_ids", "words")
    back = totals.filter("block IS NOT NULL").select("block", "bucket", "counts", "scores")
    return own.unionByName(back, allowMissingColumns=True).groupBy("block").applyInArrow(run, sql_schema(SCORE_FIELDS))


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Scores are log10 probabilities of the lower-cased words and the end:
    base_score under add-one word frequencies, score under the context trie.
    A null text has its end as its only token. A row without doc_id is left out.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, size // BUCKET_BYTES)
    found = stored(read_blocks(docs.filter("doc_id IS NOT NULL"), buckets), "words")
    short = docs.sparkSession.sparkContext.broadcast(short_contexts(found))
    totals = stored(add_buckets(found, short), "totals")
    tokens, types = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    return score_blocks(found, totals, buckets, tokens, types).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
