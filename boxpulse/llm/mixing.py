"""Mix sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order, again from the start when
it runs out, in packets of a few words, at most a sixteenth of its target. A packet's virtual finish time is the
words its source has sent so far, divided by the source's target. Packets are
taken in the order of their finish times until the total budget is reached, so
every source ends within about a packet of its target, whatever the length of
its documents. All sums over an order are built from sums over small buckets of that
order, so no source, however large, is sorted by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxpulse.llm.blocks import stored

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
# Words of a packet: a share of its source's target, so that small sources come near theirs too, up to a limit.
PACKETS = 16
PACKET_WORDS = 256
# The virtual time until which packets queue.
LAST_MOMENT = 2
# Rows of a bucket on average, and the fewest buckets.
BUCKET_ROWS = 20_000
MIN_BUCKETS = 64


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): the sum of all sizes shared by weight.

    Sources by code point, null last, have the weights in turn. A target stops
    at `max_copies` times its source's size; what is left over is shared by
    weight among the others until none is above. In the order of size per
    weight the capped sources come first, so one pass over the table of
    sources finds them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * max_copies
    order = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shares = weighted.withColumn("level", left / weight_left).withColumn("capped", limit <= F.col("level") * F.col("weight"))
    # the level of the first source that is not capped holds for all after it
    level = F.first(F.when(~F.col("capped"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    return shares.select("source", "source_size",
                         F.when(F.col("capped"), limit).otherwise(level * F.col("weight")).cast("double").alias("target"))


def running_total(df: DataFrame, group: list[str], bucket: Column, order: list[Column], value: str, name: str) -> DataFrame:
    """`df` with the sum of `value` up to and including each row, per group, in (bucket, order)."""
    dealt = df.withColumn("__bucket", bucket)
    sums = dealt.groupBy(*group, "__bucket").agg(F.sum(value).alias("__sum"))
    earlier = W.partitionBy(*group).orderBy("__bucket").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.select(*[F.col(g).alias(f"__{g}") for g in group], F.col("__bucket").alias("__b"),
                       F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in group],
                  F.col("__bucket") == F.col("__b"))
    within = W.partitionBy(*group, "__bucket").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    return dealt.join(sums, same).withColumn(name, F.col("__before") + F.sum(value).over(within)).drop(
        "__bucket", "__b", "__before", *[f"__{g}" for g in group])


# What tells rows apart besides their number: a hash of id, source and text, in 96 bits.
KEY = ["key", "check"]


def row_key() -> list[Column]:
    return [F.xxhash64("doc_id", "source", "text").alias("key"), F.hash("text", "source", "doc_id").alias("check")]


def mix(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken, key, check, number) for every row.

    taken is how many words of the document the mix takes, repeats counted, and
    copies how many copies these fill; the last copy may be cut. Every row is a
    document of its own, also if its doc_id is null or repeated; `number` tells rows
    with the same id, source and text apart. Documents without words are taken
    once. The same seed gives the same mix.
    """
    rows = docs.select("doc_id", "source", word_count().alias("size"), *row_key()).groupBy("doc_id", "source", "size", *KEY).count()
    sizes = stored(rows.select("doc_id", "source", "size", *KEY, F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("number"))
                   .withColumn("place", F.xxhash64(F.lit(seed), *KEY, "number")), "sizes")
    buckets = max(MIN_BUCKETS, sizes.count() // BUCKET_ROWS)
    targets = stored(target_sizes(sizes, weights, max_copies), "targets")
    share = F.least((F.col("place") / 2.0 ** 64 + 0.5) * buckets, F.lit(buckets - 1.0)).cast("long")
    order = [F.col(c) for c in ("place", *KEY, "number")]
    sent = running_total(sizes, ["source"], share, order, "size", "sent")
    sent = sent.join(F.broadcast(targets) if targets.count() <= 1_000_000 else targets,
                     sent["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    # copy c, packet p: words of the document up to the packet's end, and of the source before the document
    packets = sent.withColumn("packet", F.greatest(F.lit(1), F.least(F.lit(PACKET_WORDS), F.floor(F.col("target") / PACKETS))).cast("long"))
    packets = packets.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))).alias("copy")).select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.col("packet"))).alias("start"))
    end = F.least(F.col("start") + F.col("packet"), F.col("size"))
    before = F.col("copy") * F.col("source_size") + F.col("sent") - F.col("size")
    packets = packets.withColumns({"words": end - F.col("start"),
                                   "finish": F.coalesce(F.try_divide(before + end, F.col("target")), F.lit(0.0))})
    # Words are sent evenly over the times up to 1, by when the sources reach their targets. Packets long after
    # that are not taken, and a large source with a small target has many of them.
    packets = packets.filter(F.col("finish") <= LAST_MOMENT)
    queued = running_total(packets, [], F.floor(F.col("finish") * buckets).cast("long"),
                           [F.col("finish"), *order, F.col("copy"), F.col("start")], "words", "total")
    budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    taken = queued.filter(F.col("total") <= budget).groupBy(*KEY, "number").agg(F.sum("words").alias("words"))
    return sent.join(taken, [*KEY, "number"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("words", F.lit(0)).alias("taken"), *KEY, "number").withColumn(
        "copies", F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.try_divide("taken", "size"))).cast("int"))


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its `count`-th word and the white space after it."""
    starts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(starts, F.lit(1), (count + blank).cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns and the number of the copy.

    The last copy of a document may end early; other columns stay as they are,
    but for one that is called `copy`, which gives way to that number.
    """
    names = [*KEY, "number"]
    plan = mix(docs, **options).filter("copies > 0").select(
        *[F.col(c).alias(f"__{c}") for c in names], F.col("copies").alias("__copies"), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    kept = docs.select("*", *[c.alias(f"__{name}") for c, name in zip(row_key(), KEY)])
    equal = W.partitionBy("__key", "__check").orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    kept = kept.withColumn("__number", F.row_number().over(equal))
    copies = kept.join(plan.hint("shuffle_hash"), [f"__{c}" for c in names]).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "copy"], "__size", "__taken",
        F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy"))
    left = F.col("__taken") - (F.col("copy") - 1) * F.col("__size")
    text = F.when(left < F.col("__size"), first_words(F.col("text"), left)).otherwise(F.col("text"))
    return copies.withColumn("text", text).drop("__size", "__taken")
