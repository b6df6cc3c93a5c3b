"""The text operators applied to the tables of a folder, with production settings.

Each function takes ``(spark, data_dir)`` and returns one row per document, page, piece or
finding; texts and spans stay with the operators, the results carry ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (bpe, collocations, decontamination, exact_dedup, html_extraction, language, licenses, lm_scoring,
                         near_dedup, packing, repetition, toxicity, url_filter)
from vitrine.llm.shared import table


def _fold(folds: int) -> Column:
    """A fixed fold number of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and signatures in every document."""
    return licenses.licenses(table(spark, data_dir, "documents")).drop("matches")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is never learned from."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.learn(docs, table(spark, data_dir, "labels"), _fold(5) != 0)
    return toxicity.toxicity(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.main_text(table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in packed sequences of 1024."""
    return packing.pack(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the documents is never learned from."""
    scored = lm_scoring.score_texts(table(spark, data_dir, "documents"), _fold(7) != 2)
    return scored.withColumn("held_out", _fold(7) == 2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), words_per_shingle=3, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is never learned from."""
    docs = table(spark, data_dir, "documents")
    found = language.languages(docs, language.learn(docs, _fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text up to white space."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which listed rule."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in rearranged passages."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the tokens of every document, and the digest of what they decode to."""
    coded = bpe.decode(bpe.encode(table(spark, data_dir, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in every document: their number, the one that repeats most often,
    and digests of all runs and of the text without the repeats."""
    most = F.aggregate("runs", F.expr("cast(null as struct<start: long, length: long, period: long>)"), lambda best, r: F.when(
        best.isNull() | (r["length"].cast("decimal(19)") * best["period"] > best["length"].cast("decimal(19)") * r["period"]), r)
        .otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return repetition.repetitions(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(table(spark, data_dir, "documents"))
