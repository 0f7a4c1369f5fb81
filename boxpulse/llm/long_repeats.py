"""Removal of long passages that an earlier document has, by a logarithmic family of suffix indexes.

A passage repeats if MIN_BYTES bytes of it also start in a document with a
smaller doc_id. Each such string is filed under one of its own KEY_BYTES-byte
parts, the one with the least hash, so equal strings share a key, and a run of
neighbouring strings has one key in common.

1. Each batch of documents gets sorted key arrays. They are merge-scanned
   against the levels of the index; a key in two documents makes both
   candidates there. Levels of equal size are merged, so that n batches leave
   about log n levels.
2. The passages around candidate keys are compared exactly: equal passages
   first, then the rest by suffix arrays cut at MIN_BYTES bytes.

Keys or passages that many documents of one block share are settled within the
block, so even the most frequent ones bring only an entry per block together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.blocks import blocks, stored, utf8

MIN_BYTES = 50
KEY_BYTES = 20
# Batches of one run, text per bucket of keys, and the fewest buckets.
BATCHES = 2
BUCKET_BYTES = 8 << 20
MIN_BUCKETS = 48
# Positions hashed at once, and strings sorted at once.
SLICE = 1 << 20
SORT_ROWS = 1 << 19

ENTRY_FIELDS = {"bucket": pa.int32(), "keys": pa.binary(), "docs": pa.binary(), "base": pa.int64(), "many": pa.binary(),
                "level": pa.int32(), "doc_id": pa.int64(), "code": pa.int64()}
ENTRY_SCHEMA = "bucket int, keys binary, docs binary, base long, many binary, level int, doc_id long, code long"
PASSAGE_FIELDS = {"bucket": pa.int32(), "keys": pa.binary(), "docs": pa.binary(), "starts": pa.binary(),
                  "counts": pa.binary(), "text": pa.binary(), "doc_id": pa.int64(), "start": pa.int32(), "count": pa.int32()}
PASSAGE_SCHEMA = ("bucket int, keys binary, docs binary, starts binary, counts binary, text binary, "
                  "doc_id long, start int, count int")


def least_hashes(text: np.ndarray) -> np.ndarray:
    """For each start of a MIN_BYTES-byte string, the least hash of the KEY_BYTES-byte strings in it."""
    factor, hashes, size = 0x9E3779B97F4A7C15, text.astype("u8") + np.uint64(1), 1
    powers = {1: factor}
    while size * 2 <= KEY_BYTES:
        hashes = hashes[:-size] * np.uint64(powers[size]) + hashes[size:]
        size *= 2
        powers[size] = powers[size // 2] ** 2 % 2 ** 64
    rest = KEY_BYTES - size
    # two overlapping halves cover the string
    hashes = hashes[:len(hashes) - rest] * np.uint64(0xD6E8FEB86659FD93) + hashes[rest:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    width, size = MIN_BYTES - KEY_BYTES + 1, 1
    while size * 2 <= width:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    rest = width - size
    return np.minimum(hashes[:len(hashes) - rest], hashes[rest:])


def runs(texts: list[bytes], buckets: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one key: text number, first start in the text, number of starts, code.

    A code has the bucket in its upper and the key in its lower 32 bits.
    """
    joined = np.frombuffer(b"".join(texts), "u1")
    ends = np.cumsum(np.fromiter(map(len, texts), "i8", len(texts)))
    begins = np.concatenate(([0], ends))
    found = []
    for at in range(0, len(joined) - MIN_BYTES + 1, SLICE):
        least = least_hashes(joined[at:at + SLICE + MIN_BYTES - 1])
        start = np.arange(at, at + len(least))
        owner = np.repeat(np.arange(len(texts)), np.diff(np.clip(begins, at, at + len(least))))
        fits = start + MIN_BYTES <= ends[owner]
        edge = np.ones(len(least) + 1, bool)
        edge[1:-1] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (fits[1:] != fits[:-1])
        first = np.flatnonzero(edge)
        count, first = np.diff(first), first[:-1]
        keep = fits[first]
        first, count = first[keep], count[keep]
        code = (least[first] >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | least[first] & np.uint64(0xFFFFFFFF)
        found.append((owner[first], start[first] - begins[owner[first]], count, code.astype("i8")))
    if not found:
        return tuple(np.zeros(0, "i8") for _ in range(4))
    return tuple(np.concatenate(part) for part in zip(*found))


def table(fields: dict[str, pa.DataType], rows: list[dict], **columns: np.ndarray) -> pa.Table:
    """Rows, and further rows given as columns."""
    schema = pa.schema(list(fields.items()))
    size = len(next(iter(columns.values())))
    more = [pa.array(columns[name], kind) if name in columns else pa.nulls(size, kind) for name, kind in fields.items()]
    return pa.concat_tables([pa.Table.from_pylist(rows, schema), pa.Table.from_arrays(more, schema=schema)])


def entry(bucket: int, keys: np.ndarray, docs: np.ndarray, many: np.ndarray, level: int) -> dict:
    """Sorted keys of a bucket, a document of each, and whether more documents have it."""
    base = int(docs.min())
    near = docs - base
    return {"bucket": bucket, "keys": keys.astype("u4").tobytes(), "base": base, "many": np.packbits(many).tobytes(),
            "docs": near.astype("u4" if near.max() < 1 << 32 else "i8").tobytes(), "level": level}


def read_entry(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.frombuffer(row["keys"], "u4")
    docs = np.frombuffer(row["docs"], "u4" if len(row["docs"]) == 4 * len(keys) else "i8").astype("i8") + row["base"]
    return keys, docs, np.unpackbits(np.frombuffer(row["many"], "u1"), count=len(keys)).astype(bool)


def key_arrays(docs: DataFrame, buckets: int) -> DataFrame:
    """The sorted keys of each block by bucket; (doc_id, code) rows for keys that documents of one block share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            owner, _, _, code = runs(texts, buckets)
            order = np.argsort(code, kind="stable")
            code, doc = code[order], np.asarray(ids, "i8")[owner[order]]
            first = np.flatnonzero(np.diff(code, prepend=-1))
            size = np.diff(first, append=len(code))
            many = (np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)) if len(first) else first > 0
            shared = np.repeat(many, size)
            keys, owners = code[first], doc[first]
            cuts = np.searchsorted(keys >> 32, np.arange(buckets + 1))
            rows = [entry(b, keys[x:y] & 0xFFFFFFFF, owners[x:y], many[x:y], -1)
                    for b, (x, y) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if x < y]
            out = table(ENTRY_FIELDS, rows, doc_id=doc[shared], code=code[shared],
                        bucket=(code[shared] >> 32).astype("i4"))
            yield from out.combine_chunks().to_batches()

    return docs.select("doc_id", "text").mapInArrow(run, ENTRY_SCHEMA)


class RepeatIndex:
    """Levels of sorted keys. Level i holds 2^i batches."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.levels: dict[int, DataFrame] = {}

    def add(self, docs: DataFrame, keep: bool = True) -> DataFrame:
        """(doc_id, code) of the keys that the batch shares with the index or within itself.

        Without `keep` the batch is only looked up.
        """
        top = 0
        while top in self.levels:
            top += 1
        entries = key_arrays(docs, self.buckets)
        for level in self.levels.values():
            entries = entries.unionByName(level)

        def scan(rows: pa.Table) -> pa.Table:
            given = rows.filter(pc.is_valid(rows["doc_id"]))
            rows = rows.filter(pc.is_null(rows["doc_id"])).to_pylist()
            if not rows:
                return given
            parts = [read_entry(row) for row in rows]
            keys, docs, many = (np.concatenate(p) for p in zip(*parts))
            level = np.repeat([row["level"] for row in rows], [len(p[0]) for p in parts])
            order = np.argsort(keys, kind="stable")
            keys, docs, many, level = keys[order], docs[order], many[order], level[order]
            first = np.flatnonzero(np.diff(keys.astype("i8"), prepend=-1))
            size = np.diff(first, append=len(keys))
            shared = np.repeat(size > 1, size) & ~many
            bucket = rows[0]["bucket"]
            merged = []
            joins = level < top
            if keep and joins.any():  # the batch and the levels below `top` form a new level
                held, place = np.unique(keys[joins], return_index=True)
                known = np.logical_or.reduceat(many | np.repeat(size > 1, size), first)
                merged = [entry(bucket, held, docs[joins][place], known[np.searchsorted(keys[first], held)], top)]
            new = table(ENTRY_FIELDS, merged, doc_id=docs[shared], code=keys[shared].astype("i8") | bucket << 32)
            return pa.concat_tables([given, new])

        scanned = stored(entries.groupBy("bucket").applyInArrow(scan, ENTRY_SCHEMA), "repeats")
        if keep:
            self.levels = {size: level for size, level in self.levels.items() if size > top}
            self.levels[top] = scanned.filter("level IS NOT NULL")
        return scanned.filter("doc_id IS NOT NULL").select("doc_id", "code")


def passages(docs: DataFrame, buckets: int) -> DataFrame:
    """The passages at the candidate keys (`codes`) of each document, by bucket.

    Passages that equal one of a smaller doc_id in the same block need no
    further comparison: they come out as (doc_id, start, count) rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(2)
            first = 0
            for ids, texts in blocks(iter([batch])):
                lists = [codes[first + i].values.to_numpy() for i in range(len(texts))]
                first += len(texts)
                yield from compare_block(np.asarray(ids, "i8"), texts, lists, buckets).combine_chunks().to_batches()

    return docs.select("doc_id", "text", "codes").mapInArrow(run, PASSAGE_SCHEMA)


def compare_block(ids: np.ndarray, texts: list[bytes], codes: list[np.ndarray], buckets: int) -> pa.Table:
    owner, start, count, code = runs(texts, buckets)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    wanted = np.zeros(len(owner), bool)
    for at, (x, y) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        wanted[x:y] = np.isin(code[x:y], codes[at])
    doc, start, count, code, owner = ids[owner[wanted]], start[wanted], count[wanted], code[wanted], owner[wanted]
    order = np.argsort(doc, kind="stable")
    least: dict[bytes, int] = {}
    sent = defaultdict(list)
    given = np.zeros(len(doc), bool)
    for at, d, o, s, c, k in zip(order.tolist(), *(a[order].tolist() for a in (doc, owner, start, count, code))):
        passage = texts[o][s:s + c + MIN_BYTES - 1]
        if least.setdefault(passage, d) < d:
            given[at] = True
        else:
            sent[k >> 32].append((k & 0xFFFFFFFF, d, s, c, passage))
    rows = []
    for bucket, found in sent.items():
        keys, docs, starts, counts, parts = zip(*found)
        rows.append({"bucket": bucket, "keys": np.array(keys, "u4").tobytes(), "docs": np.array(docs, "i8").tobytes(),
                     "starts": np.array(starts, "i4").tobytes(), "counts": np.array(counts, "i4").tobytes(), "text": b"".join(parts)})
    return table(PASSAGE_FIELDS, rows, doc_id=doc[given], start=start[given], count=count[given],
                 bucket=(code[given] >> 32).astype("i4"))


def earliest(texts: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each MIN_BYTES-byte string of each text, the smallest doc_id of all texts with that string.

    The strings are sorted as suffixes cut at MIN_BYTES bytes.
    """
    joined = np.frombuffer(b"".join(texts), "u1")
    sizes = np.fromiter(map(len, texts), "i8", len(texts))
    counts = sizes - MIN_BYTES + 1
    begins = np.cumsum(sizes) - sizes
    at = np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    strings = np.lib.stride_tricks.sliding_window_view(joined, MIN_BYTES)[at]
    suffixes = np.ascontiguousarray(strings).view(f"S{MIN_BYTES}").ravel()
    order = np.argsort(suffixes, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], suffixes[order][1:] != suffixes[order][:-1])))
    least = np.minimum.reduceat(np.repeat(docs, counts)[order], first)
    out = np.empty(len(order), "i8")
    out[order] = np.repeat(least, np.diff(first, append=len(order)))
    return np.split(out, np.cumsum(counts)[:-1])


def compare_bucket(rows: pa.Table) -> pa.Table:
    """(doc_id, start, count): runs of starts whose strings a smaller doc_id has."""
    given = rows.filter(pc.is_valid(rows["doc_id"])).select(["doc_id", "start", "count"])
    least: dict[bytes, int] = {}
    entries, variants = [], defaultdict(dict)
    for row in rows.filter(pc.is_null(rows["doc_id"])).to_pylist():
        at = 0
        for key, doc, start, count in zip(*(np.frombuffer(row[c], t).tolist() for c, t in (
                ("keys", "u4"), ("docs", "i8"), ("starts", "i4"), ("counts", "i4")))):
            text = row["text"][at:at + count + MIN_BYTES - 1]
            at += len(text)
            least[text] = min(doc, least.get(text, doc))
            variants[key][text] = None
            entries.append((text, doc, start, count))
    found: dict[bytes, np.ndarray] = {}
    pending: list[bytes] = []
    size = 0
    groups = [list(texts) for texts in variants.values() if len(texts) > 1]
    for at, texts in enumerate(groups):
        pending += texts
        size += sum(map(len, texts)) - (MIN_BYTES - 1) * len(texts)
        if size > SORT_ROWS or at + 1 == len(groups):
            found.update(zip(pending, earliest(pending, np.array([least[t] for t in pending], "i8"))))
            pending, size = [], 0
    out = []
    for text, doc, start, count in entries:
        if least[text] < doc:
            out.append((doc, start, count))
        elif text in found:
            edges = np.flatnonzero(np.diff(found[text] < doc, prepend=False, append=False)).tolist()
            out += [(doc, start + x, y - x) for x, y in zip(edges[::2], edges[1::2])]
    columns = np.array(out, "i8").reshape(-1, 3)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("count", pa.int32())])
    new = pa.table([pa.array(columns[:, i], schema.field(i).type) for i in range(3)], schema=schema)
    return pa.concat_tables([given.cast(schema), new])


def cut(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[bytes, int]:
    """The bytes that no repeated string covers, and the number of removed spans."""
    change = np.zeros(len(text) + 1, "i8")
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + MIN_BYTES - 1, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, "u1")[~covered].tobytes(), int((np.diff(covered, prepend=False) & covered).sum())


def repeated_passages(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, start, count): `count` neighbouring starts of strings that a smaller doc_id has."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, size // BUCKET_BYTES)
    index, found = RepeatIndex(buckets), None
    for batch in range(batches):
        part = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        codes = index.add(part, keep=batch + 1 < batches)
        found = codes if found is None else found.union(codes)
    codes = found.groupBy("doc_id").agg(F.collect_set("code").alias("codes"))
    candidates = docs.join(codes.hint("shuffle_hash"), "doc_id")
    return passages(candidates, buckets).groupBy("bucket").applyInArrow(compare_bucket, "doc_id long, start int, count int")


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every document without the passages that an earlier one has.

    kept is the remaining bytes; a null text counts as empty. Cuts may split a
    character, so kept is binary. A row without doc_id is left out. Rows that
    repeat a doc_id are treated alike.
    """
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    spans = repeated_passages(docs, batches).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts, starts, counts = utf8(batch.column(1)), batch.column(2), batch.column(3)
            kept = [cut(text, starts[i].values.to_numpy(), counts[i].values.to_numpy().astype("i8")) if starts[i].is_valid
                    else (text, 0) for i, text in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([len(t) - len(k) for t, (k, _) in zip(texts, kept)], pa.int64()),
                 pa.array([n for _, n in kept], pa.int64()), pa.array([k for k, _ in kept], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "starts", "counts").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
