"""Licence texts and notices in documents, by the Dice coefficient of word bigrams.

Compared are the whole text, its paragraphs and its lines, and runs of words
wherever they begin and end, normalised to lower-case words. A Dice coefficient
of t needs numbers of bigrams within a factor of (2 - t) / t of each other, so
most templates are ruled out by size, and a text must have t / (2 - t) of a
template's bigrams to contain it. The best run begins and ends where a row of
template bigrams does: a further one only adds to the coefficient.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.license_templates import TEMPLATES

MIN_DICE = 0.85
# Words of a run for each different bigram that it may have; licence texts repeat few.
RUN_WORDS = 2


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a text, in the form that `bigrams` gives them."""
    words = re.sub(r"[^\w]+|_", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def bigrams(words: Column) -> Column:
    """Bigrams of an array of at least two words."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def find_runs(docs: DataFrame, templates: list[tuple[str, str]], min_dice: float) -> DataFrame:
    """(doc_id, license, dice, n_passages) of runs of words; of runs that overlap, the one that shares most with its template counts."""
    ratio = (2 - min_dice) / min_dice
    known = [(name, grams, ceil(len(grams) / ratio - 1e-9), int(RUN_WORDS * ratio * len(grams)))
             for name, grams in ((name, template_bigrams(text)) for name, text in templates)]
    every = sorted({gram for _, grams, _, _ in known for gram in grams})
    lookup = docs.sparkSession.createDataFrame(known, "license string, template array<string>, need int, longest int")

    clean = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    words = docs.filter("doc_id IS NOT NULL").select("doc_id", F.inline(F.array(F.struct(F.split(clean, " ").alias("words")))))
    # generators compute the bigrams once for all that follows
    grams = words.filter("size(words) > 1").select("doc_id", F.inline(F.array(F.struct(bigrams(F.col("words")).alias("grams")))))
    common = grams.select("doc_id", "grams", F.inline(F.array(F.struct(
        F.array_distinct(F.filter("grams", lambda g: g.isin(every))).alias("common")))))
    found = common.filter(F.size("common") >= min(need for _, _, need, _ in known)).join(
        F.broadcast(lookup), (F.size("common") >= F.col("need")) & (F.size(F.array_intersect("common", "template")) >= F.col("need")))
    at = F.filter(F.transform("grams", lambda g, i: F.when(g.isin(every) & F.array_contains("template", g), i)), lambda i: i.isNotNull())
    places = found.select("doc_id", "license", "grams", "template", "need", "longest", F.inline(F.array(F.struct(at.alias("at")))))

    def item(k: Column) -> Column:
        return F.get("at", k)

    # (place, number) of the first bigram of each row that enough others follow closely
    firsts = F.filter(F.transform("at", lambda p, k: F.struct(p.alias("p"), k.alias("k"))), lambda s: (
        (s.k == 0) | (item(s.k - 1) < s.p - 1)) & (item(s.k + F.col("need") - 1) - s.p < F.col("longest")))
    starts = places.select("*", F.explode(firsts).alias("first"))
    lasts = F.filter("at", lambda e, k: (k >= F.col("first.k") + F.col("need") - 1) & (e - F.col("first.p") < F.col("longest"))
                     & ((k == F.size("at") - 1) | (item(k + 1) > e + 1)))
    runs = starts.select("doc_id", "license", "grams", "template", F.col("first.p").alias("start"), F.explode(lasts).alias("end"))
    own = runs.select("doc_id", "license", "template", "start", "end", F.inline(F.array(F.struct(
        F.array_distinct(F.slice("grams", F.col("start") + 1, F.col("end") - F.col("start") + 1)).alias("own")))))
    shared = F.size(F.array_intersect("own", "template"))
    dice = 2 * shared / (F.size("own") + F.size("template"))
    # a short notice may be the beginning of its sibling's, so the number of shared bigrams comes first
    alike = own.select("doc_id", F.struct((-shared).alias("less"), (-dice).alias("below"), "license", "start", "end").alias("run")).filter(
        F.col("run.below") <= -min_dice)
    ranked = alike.groupBy("doc_id").agg(F.array_sort(F.collect_set("run")).alias("runs"))
    apart = F.aggregate("runs", F.slice("runs", 1, 0), lambda kept, run: F.when(
        F.exists(kept, lambda k: (k.start <= run.end) & (run.start <= k.end)), kept).otherwise(F.concat(kept, F.array(run))))
    return ranked.select("doc_id", F.inline(apart)).groupBy("doc_id", "license").agg(
        (-F.min("below")).alias("dice"), F.count("*").alias("n_passages"))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """(doc_id, license, dice, n_passages): the licences found in each document, with the best coefficient.

    Documents without a licence, without text or without doc_id give no row.
    A passage counts for the template most like it; ties go to the smaller
    identifier. n_passages is the number of lines, paragraphs and whole texts, or
    of separate runs of words if those are more. A full text of a GNU licence is
    known by its introduction, and its appendix holds the notice as well.
    """
    known = [(number, name, template_bigrams(text)) for number, (name, text) in enumerate(templates)]
    ratio = (2 - min_dice) / min_dice
    longest = max(len(grams) for _, _, grams in known) * ratio
    every = sorted({gram for _, _, grams in known for gram in grams})
    lookup = docs.sparkSession.createDataFrame(
        [(gram, number, name, len(grams)) for number, name, grams in known for gram in grams],
        "gram string, template int, license string, template_size int")

    clean = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " "))
    lines = F.split(clean, "\n")
    # paragraphs and whole texts differ from lines only where they span several
    spans = F.filter(F.concat(F.split(clean, r"\n *\n"), F.array(clean)), lambda p: p.contains("\n"))
    passages = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.posexplode(F.array_distinct(F.concat(lines, spans))).alias("at", "passage"))
    words = passages.filter("instr(trim(passage), ' ') > 0").select(
        "doc_id", "at", F.inline(F.array(F.struct(F.split(F.trim(F.regexp_replace("passage", r"\s+", " ")), " ").alias("words")))))
    # a generator computes the bigrams once for all that follows
    grams = words.select("doc_id", "at", F.inline(F.array(F.struct(F.array_distinct(bigrams(F.col("words"))).alias("grams")))))
    # enough bigrams of a passage must occur in some template: t / (2 - t) of them at least
    shared = F.size(F.filter("grams", lambda g: g.isin(every)))
    likely = grams.filter((F.size("grams") <= longest) & (shared * ratio >= F.size("grams")))
    # the table of templates is a constant of this module or an argument, a few thousand bigrams
    common = (likely.select("doc_id", "at", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
              .join(F.broadcast(lookup), "gram")
              .filter(F.col("size").between(F.col("template_size") / ratio, F.col("template_size") * ratio))
              .groupBy("doc_id", "at", "size", "template", "license", "template_size").count())
    dice = 2 * F.col("count") / (F.col("size") + F.col("template_size"))
    best = common.withColumn("dice", dice).filter(F.col("dice") >= min_dice).groupBy("doc_id", "at").agg(
        F.min(F.struct((-F.col("dice")).alias("below"), F.col("license"))).alias("best"))
    passages = best.groupBy("doc_id", F.col("best.license").alias("license")).agg(
        (-F.min("best.below")).alias("dice"), F.count("*").alias("n_passages"))
    return passages.unionByName(find_runs(docs, templates, min_dice)).groupBy("doc_id", "license").agg(
        F.max("dice").alias("dice"), F.max("n_passages").alias("n_passages"))
