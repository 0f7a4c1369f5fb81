"""Toxicity by a classifier chain over categories.

The categories are predicted one after the other. Each linear model sees which
of the chosen words a text has, and the probabilities of the categories before
it. In training those are out-of-fold predictions, so a later model learns how
far the earlier ones can be trusted on texts they have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.blocks import stored, utf8, with_text_result

# Labelled documents used for training at most, chosen by a hash of doc_id.
TRAIN_ROWS = 20_000
# Words and word beginnings that the models may weigh, the most telling first.
VOCABULARY = 256
# Standard deviations by which such a word must be more frequent in toxic texts.
MIN_SCORE = 3
# Bytes of the beginnings that stand for inflected and compound words.
STEMS = (4, 5, 6, 7, 8)
FOLDS = 3
THRESHOLD = 0.5
# Bytes that words consist of; A-Z become a-z, other ASCII characters separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

# Two kinds of abuse told apart among documents labelled toxic: names for people, and words of contempt.
KINDS = {
    "insult": ["clown", "idiot", "loser", "moron", "scum"],
    "contempt": ["disgusting", "pathetic", "stupid", "trash", "worthless"],
}


def text_words(text: bytes) -> set[bytes]:
    """The different words of a text, and the beginnings of longer ones with a hyphen."""
    found = set(text.translate(FOLD).split())
    return found.union(*({w[:size] + b"-" for w in found if len(w) > size} for size in STEMS))


@dataclass
class Chain:
    """Weights per word and category, category biases, and weights of earlier categories' probabilities."""

    categories: list[str]
    words: dict[bytes, int]
    weights: np.ndarray
    bias: np.ndarray
    links: np.ndarray

    def predict(self, found: list[list[int]]) -> np.ndarray:
        """Probabilities (texts x categories), given the numbers of the known words that each text has."""
        sums = np.array([self.weights[row].sum(axis=0) for row in found]).reshape(-1, len(self.categories)) + self.bias
        out = np.zeros_like(sums)
        for k in range(len(self.categories)):
            out[:, k] = sigmoid(sums[:, k] + out[:, :k] @ self.links[k, :k])
        return out

    def find(self, text: bytes) -> list[int]:
        return [self.words[w] for w in text_words(text) & self.words.keys()]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 12) -> np.ndarray:
    """Logistic regression (last weight: bias) by Newton's method.

    One more row without words and without the label keeps texts of which
    nothing is known on the clean side, also where there are no labels.
    """
    x, y = np.vstack([x, np.zeros((1, x.shape[1]), "f4")]), np.append(y, 0)
    x = np.hstack([x, np.ones((len(x), 1), "f4")])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w.astype("f4")


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray, words: dict[bytes, int], categories: list[str]) -> Chain:
    """Fit the links in order; rows of one fold are predicted by models of the others."""
    n, width = x.shape
    chain = Chain(categories, words, np.zeros((width, len(categories)), "f4"), np.zeros(len(categories), "f4"),
                  np.zeros((len(categories), len(categories)), "f4"))
    earlier = np.zeros((n, 0), "f4")
    for k in range(len(categories)):
        seen, y = np.hstack([x, earlier]), labels[:, k]
        w = fit_linear(seen, y)
        chain.weights[:, k], chain.links[k, :k], chain.bias[k] = w[:width], w[width:-1], w[-1]
        if k + 1 < len(categories):
            held_out = np.zeros(n, "f4")
            for f in range(FOLDS):
                v = fit_linear(seen[fold != f], y[fold != f])
                held_out[fold == f] = sigmoid(seen[fold == f] @ v[:-1] + v[-1])
            earlier = np.hstack([earlier, held_out[:, None]])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], max_rows: int = TRAIN_ROWS,
          vocabulary: int = VOCABULARY) -> Chain:
    """Train on at most `max_rows` labelled documents.

    `categories` gives each category, in chain order, as a 0/1 expression over
    the columns of `labels` and `text`. The driver receives at most
    `vocabulary` words and, per training document, the numbers of those it
    has. Without labelled documents no text is toxic.
    """
    chosen = labels.filter("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    marks = [F.coalesce(c.cast("int"), F.lit(0)).alias(f"y{i}") for i, c in enumerate(categories.values())]
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *marks),
                    "toxicity")
    any_mark = F.greatest(F.lit(0), F.lit(0), *[F.col(f"y{i}") for i in range(len(categories))]).alias("y")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, y = utf8(batch.column(0)), batch.column(1).to_pylist()
            every, marked = Counter(), Counter()
            for text, mark in zip(texts, y):
                seen = text_words(text)
                every.update(seen)
                if mark:
                    marked.update(seen)
            yield pa.RecordBatch.from_arrays([pa.array(list(every), pa.binary()), pa.array(every.values(), pa.int64()),
                                              pa.array([marked[w] for w in every], pa.int64())], ["word", "n", "m"])

    totals = sample.agg(F.count("*"), F.sum(any_mark)).first()
    n, m = totals[0], totals[1] or 0
    rate = (m + 1) / (n + 2)
    # how many standard deviations a word's share of marked texts lies above that of all texts
    score = (F.col("m") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    words = (sample.select("text", any_mark).mapInArrow(count, "word binary, n long, m long")
             .groupBy("word").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).filter((F.col("n") >= 3) & (score >= MIN_SCORE))
             .orderBy(score.desc(), "word").limit(vocabulary).select("word").collect())
    number = {bytes(row[0]): i for i, row in enumerate(words)}
    finder = Chain([], number, np.zeros(0), np.zeros(0), np.zeros(0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([finder.find(t) for t in utf8(batch.column(1))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found, *batch.columns[2:]],
                                             ["doc_id", "found", *batch.schema.names[2:]])

    marked = "".join(f", y{i} int" for i in range(len(categories)))
    data = sample.mapInArrow(rows, f"doc_id long, found array<int>{marked}").toPandas().sort_values("doc_id")
    x = np.zeros((len(data), len(number)), "f4")
    for i, found in enumerate(data["found"]):
        x[i, found] = 1
    labels_matrix = data[[f"y{i}" for i in range(len(categories))]].to_numpy("f4").reshape(len(data), len(categories))
    return fit_chain(x, labels_matrix, np.arange(len(data)) % FOLDS, number, list(categories))


def abuse_categories() -> dict[str, Column]:
    """The kinds of abuse in toxic texts, then toxicity itself."""
    kinds = {name: (F.col("toxic") == 1) & F.lower("text").rlike(rf"\b({'|'.join(words)})\b") for name, words in KINDS.items()}
    return {**kinds, "toxic": F.col("toxic") == 1}


def score(docs: DataFrame, chain: Chain, name: str = "toxicity") -> DataFrame:
    """`docs` with a column `name`: a struct of the chain's probabilities. A null text counts as empty."""
    def compute(texts: list[bytes]) -> pa.Array:
        odds = chain.predict([chain.find(t) for t in texts]).astype("f8")
        return pa.StructArray.from_arrays([pa.array(c) for c in odds.T], chain.categories)

    return with_text_result(docs, name, f"struct<{', '.join(f'{c}: double' for c in chain.categories)}>", compute)


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **options) -> DataFrame:
    """(doc_id, probabilities per category) of the documents that the chain finds toxic."""
    chain = train(docs, labels, abuse_categories(), **options)
    return score(docs.select("doc_id", "text"), chain).select("doc_id", "toxicity.*").filter(F.col("toxic") > threshold)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **options) -> DataFrame:
    """The documents that the chain does not find toxic, all columns kept."""
    chain = train(docs, labels, abuse_categories(), **options)
    return score(docs, chain, "__odds").filter(F.col("__odds.toxic") <= threshold).select(docs.columns)
