"""SimHash near-duplicates: 64-bit fingerprints, exact search within a bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.blocks import stored, utf8, words
from boxpulse.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Fingerprints that one task compares with each other.
TILE_ROWS = 2048
# Rows of a numpy comparison step.
STRIP = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the shingles' XXH64 values.

    Repeated shingles count each time; a text with fewer words has one
    shingle, its whole word sequence; a text without words has fingerprint 0.
    """
    parts = words(text)
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(parts) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist())], "<u8")
    counts = np.zeros(64, "i8")
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype="u4")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a signed long; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(radius: int, rows: int, tile_rows: int = TILE_ROWS) -> list[int]:
    """Bit masks such that two fingerprints within `radius` agree under at least one of them.

    The 64 bits are cut into radius + e blocks; a distance of at most
    `radius` leaves e of them equal. e grows with the table, so that the
    fingerprints that agree by chance still fill only a tile.
    """
    same = 1
    while same < 8 and rows / 2 ** (64 * same / (radius + same)) > tile_rows:
        same += 1
    cuts = [round(64 * i / (radius + same)) for i in range(radius + same + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, same)]


def tile_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as few as connect them) between fingerprints of one tile within `radius` bits.

    Rows are ordered by population count, so strips whose counts differ by
    more than the radius are never compared.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints, ids = prints[order], ids[order]
    ones = np.bitwise_count(prints).astype("i4")
    linked = np.zeros(len(prints), bool)
    for at in range(0, len(prints), STRIP):
        strip = prints[at:at + STRIP]
        last = np.searchsorted(ones, ones[at + len(strip) - 1] + radius, side="right")
        near = np.bitwise_count(strip[:, None] ^ prints[None, at:last]) <= radius
        near[np.arange(len(strip)), np.arange(len(strip))] = False
        linked[at:at + len(strip)] |= near.any(axis=1)
        linked[at:last] |= near.any(axis=0)
    prints, ids = prints[linked], ids[linked]
    left, right = [], []
    while len(prints):
        root, front = ids[0], prints[:1]
        prints, ids = prints[1:], ids[1:]
        while len(front) and len(prints):
            hit = np.zeros(len(prints), bool)
            for at in range(0, len(front), STRIP):
                hit |= (np.bitwise_count(front[at:at + STRIP, None] ^ prints[None, :]) <= radius).any(axis=0)
            left.append(np.full(hit.sum(), root))
            right.append(ids[hit])
            front, prints, ids = prints[hit], prints[~hit], ids[~hit]
    none = np.empty(0, "i8")
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links(prints: DataFrame, radius: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `radius` bits of each other.

    `prints` has one row (id, fingerprint) per distinct fingerprint. Tiles
    are sets of fingerprints that agree under one mask; a tile larger than
    `tile_rows` is cut into shards and each pair of shards compared on its own.
    """
    rows = prints.count()
    masks = block_masks(radius, rows, tile_rows)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    slots = max(1, ceil(rows / tile_rows * 4))
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*[
        (F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m))), F.lit(slots)) * len(masks) + i)
        for i, m in enumerate(signed)])).alias("tile"))
    large = keyed.groupBy("tile").count().filter(F.col("count") > tile_rows).select(
        "tile", F.ceil(F.col("count") / (tile_rows / 2)).cast("int").alias("shards"))
    shard = F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")
    dealt = keyed.join(large, "tile", "left").withColumn("shards", F.coalesce("shards", F.lit(1))).select(
        "id", "fingerprint", "tile", shard.alias("own"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("other"))
    dealt = dealt.select("id", "fingerprint", "tile", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def run(tile: pa.Table) -> pa.Table:
        a, b = tile_links(tile["fingerprint"].to_numpy().view("u8"), tile["id"].to_numpy(), radius)
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("tile", "x", "y").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents link when their fingerprints differ in at most `max_distance`
    bits; component_id is the smallest doc_id reachable over links. Documents
    with equal fingerprints are compared once, through their smallest doc_id.
    A row without doc_id is left out.
    """
    prints = stored(with_fingerprints(docs.filter("doc_id IS NOT NULL"), shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    components = connected_components(links(distinct, max_distance, tile_rows))
    named = distinct.join(components, distinct["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hexadecimal(column: str) -> F.Column:
    """A signed long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group, all columns kept.

    A row without doc_id stays. Rows that share a doc_id go only if each of them
    has a near duplicate with a smaller one, so no text is lost with another.
    """
    found = near_duplicates(docs, **options).groupBy("doc_id").agg(F.max("component_id").alias("component_id")).filter(
        "component_id <> doc_id").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
