"""URL filter: rules for hosts and paths, and character models for URLs that no rule fits.

One Markov model is learnt from the URLs that rules accept, one from those that
they reject. A character's probability after the longest context is smoothed
with that after the next shorter one, and so on (Witten and Bell). In the
logarithm of the two models' ratio this comes to a sum over all short substrings
of a URL, each with a value of its own, so judging URLs is one join with the
table of values. The sum per character is compared with a cutoff that
separates accepted from rejected URLs best among those held out of training.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.functions.joins import join_small
from boxpulse.llm.blocks import stored

# (host and path, verdict)
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Longest substring: a character after a context of one character less.
LONGEST = 5
# URLs that the models learn from, for each verdict; a fifth more sets the cutoff.
SAMPLE = 20_000
# Long URLs are cut up in pieces of so many characters.
PIECE = 1000
START, END = "\x02", "\x03"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without "://"."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(rule, verdict) of the longest rule whose host is the URL's or a parent domain and whose path begins the URL's."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def substrings(urls: DataFrame) -> DataFrame:
    """`urls` with a row for every substring `gram` of up to LONGEST characters of `host` and `path`.

    The text has a mark at either end. `single` tells substrings of one character.
    """
    text = F.concat(F.lit(START), "host", "path", F.lit(END))
    cut = urls.withColumn("__text", text).withColumn("__size", F.length("__text")).withColumn(
        "__from", F.explode(F.sequence(F.lit(1), F.col("__size"), F.lit(PIECE))))
    # a piece also holds the context of its first character
    before = F.least(F.col("__from") - 1, F.lit(LONGEST - 1))
    pieces = cut.withColumn("__piece", F.substring("__text", F.col("__from") - before, before + PIECE)).withColumn("__before", before)
    at = pieces.withColumn("__at", F.explode(F.sequence(F.col("__before") + 1, F.length("__piece"))))
    long = at.withColumn("__long", F.explode(F.sequence(F.lit(1), F.least(F.col("__at"), F.lit(LONGEST)))))
    return long.select(*urls.columns, F.substring("__piece", F.col("__at") - F.col("__long") + 1, F.col("__long")).alias("gram"),
                       (F.col("__long") == 1).alias("single"))


def gram_values(urls: DataFrame) -> DataFrame:
    """(gram, value): what each substring adds to the logarithm of accepted over rejected probability.

    As the last character of a gram: how much more likely it is than the context
    alone would have it. As a context of the next character: how much room it
    leaves for characters never seen after it. The room without any context is left
    out: it adds the same to every character.
    """
    counts = substrings(urls).filter(F.col("gram") != START).groupBy("gram").agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    context = F.expr("left(gram, length(gram) - 1)")
    follow = counts.groupBy(context.alias("context")).agg(
        *[F.sum(c).alias(f"{c}_all") for c in "ar"], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in "ar"])
    # what a context leaves to the next shorter one; all of it if the model never saw the context
    room = follow.select("context", *[F.when(F.col(f"{c}_all") == 0, 1.0).otherwise(
        F.col(f"{c}_kinds") / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))).alias(f"{c}_room") for c in "ar"],
        *[F.greatest(F.col(f"{c}_all") + F.col(f"{c}_kinds"), F.lit(1)).alias(f"{c}_total") for c in "ar"])
    shares = counts.join(room, context == room["context"]).select(
        "gram", *[F.struct((F.col(c) / F.col(f"{c}_total")).alias("share"), F.col(f"{c}_room").alias("room")).alias(c) for c in "ar"])
    # every gram with those it ends in, the shortest first
    tails = shares.select("gram", F.explode(F.sequence(F.lit(1), F.length("gram"))).alias("size")).withColumn(
        "tail", F.expr("right(gram, size)"))
    chains = tails.join(shares.withColumnRenamed("gram", "tail"), "tail").groupBy("gram").agg(
        F.array_sort(F.collect_list(F.struct("size", "a", "r"))).alias("chain"))

    def gain(c: str) -> Column:
        # unseen characters share what the empty context leaves as one of 256
        shorter = F.aggregate(F.slice("chain", F.lit(1), F.size("chain") - 1), F.lit(1 / 256),
                              lambda p, s: s[c]["share"] + s[c]["room"] * p)
        last = F.element_at("chain", -1)[c]
        return F.log1p(last["share"] / (last["room"] * shorter))

    gains = chains.select("gram", (gain("a") - gain("r")).alias("gain"))
    rooms = room.filter("context <> ''").select(F.col("context").alias("gram"), (F.log("a_room") - F.log("r_room")).alias("left"))
    return gains.join(rooms, "gram", "full").select(
        "gram", (F.coalesce("gain", F.lit(0.0)) + F.coalesce("left", F.lit(0.0))).alias("value"))


def with_scores(urls: DataFrame, values: DataFrame) -> DataFrame:
    """`urls` and the `score` of each, per character after the start mark; equal rows become one with their number, `copies`."""
    grams = substrings(urls)
    started = F.count_if(F.col("gram") == START)
    return join_small(grams, values, ["gram"], "left").groupBy(*urls.columns).agg(
        (F.coalesce(F.sum("value"), F.lit(0.0)) / (F.count_if("single") - started)).alias("score"), started.alias("copies"))


def best_cutoff(scored: DataFrame) -> float | None:
    """The score from which on URLs are accepted, with the least sum of both error rates; None without both kinds."""
    counts = scored.groupBy("score").agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    below, everything = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def share_below(kind: str) -> Column:
        return F.coalesce(F.sum(kind).over(below), F.lit(0)) / F.nullif(F.sum(kind).over(everything), F.lit(0))

    # halfway to the next lower score
    cutoff = (F.col("score") + F.coalesce(F.lag("score").over(Window.orderBy("score")), "score")) / 2
    rates = counts.select(cutoff.alias("cutoff"), (share_below("a") - share_below("r")).alias("errors"))
    best = rates.filter("errors IS NOT NULL").orderBy("errors", "cutoff").first()
    return best["cutoff"] if best else None


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, sample: int = SAMPLE) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    The verdict is that of the longest rule that fits, else of the character
    models; only then there is a score. Repeated rows stay repeated. A null URL
    has an empty host and path and is judged like any other. Where the rules
    accept or reject too few URLs to learn from, URLs that no rule fits are allowed.
    """
    host, path = host_and_path()
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "found.*")
    ruled, open_urls = urls.filter("rule IS NOT NULL"), urls.filter("rule IS NULL")

    sizes = dict(ruled.groupBy("verdict").count().collect())
    place = F.xxhash64("host", "path") / 2.0 ** 64 + 0.5
    drawn = reduce(lambda a, b: a | b, [(F.col("verdict") == v) & (place < 1.2 * sample / n) for v, n in sizes.items()], F.lit(False))
    known = stored(ruled.filter(drawn).select("host", "path", (F.col("verdict") == "allow").alias("accepted")).distinct(), "known_urls")
    held_out = F.pmod(F.xxhash64(F.lit(1), "host", "path"), F.lit(6)) == 0
    values = stored(gram_values(known.filter(~held_out)), "url_grams")
    cutoff = best_cutoff(with_scores(known.filter(held_out), values))

    if cutoff is None:
        judged = open_urls.select("page_id", "host", "path", "rule", F.lit("allow").alias("verdict"), F.lit(None).cast("double").alias("score"))
    else:
        scored = with_scores(open_urls.select("page_id", "host", "path"), values)
        judged = scored.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                               F.when(F.col("score") >= cutoff, "allow").otherwise("block").alias("verdict"), "score",
                               F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
    return ruled.withColumn("score", F.lit(None).cast("double")).unionByName(judged)
