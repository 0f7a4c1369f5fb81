"""Corpus jobs over a folder of stored tables: documents, labels, benchmark, pages and embeddings.

Every function takes a session and the folder, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.llm import (
    decontamination,
    language_model,
    lexical_search,
    licenses,
    long_repeats,
    mixing,
    quality,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences the documents name or contain, with the best Dice coefficient of each."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at target weights takes."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", simhash.hexadecimal("fingerprint").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document under the 32k SentencePiece model in `tokenizer_dir` (default: TOKENIZER_DIR)."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(table(spark, folder, "documents"), model)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Each document's text with personal data and secrets replaced, and how many were found of each kind.

    Without a `key` it is the session's, or a random one.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key or surrogates.secret_key(spark)).select("doc_id", "surrogates.*")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the classifier chain finds toxic, with the probability of each category."""
    return toxicity.toxic_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics of each document and whether it is kept."""
    found = quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under word frequencies and under the byte-context model."""
    return language_model.score_documents(table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one has in passages of 50 bytes or more, and a digest of what is left."""
    found = long_repeats.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so, if there is one."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened values on the eight components with the largest variance."""
    return whitening.whitened_components(table(spark, folder, "embeddings"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
