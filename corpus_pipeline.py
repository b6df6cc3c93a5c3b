"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns what
the next one works on, with the columns of ``documents``; the last returns packed pieces.

Every stage takes null and empty texts, texts of any length, repeated rows and empty tables.
Documents without a text are neither toxic nor leaked nor near copies; all but one go as exact
copies of each other. Rows without an id stay, since no decision can name them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from vitrine.llm.shared import table, written


def _one_of_each(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is kept, and those without an id. Rows that
    repeat an id that stays are one document: one of them stays. The texts move once, by id,
    at every size; repeated rows then lie side by side."""
    stay = docs.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stay.unionByName(docs.filter("doc_id is null")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that are predicted to be toxic."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text up to white space."""
    return _one_of_each(docs, written(exact_dedup.exact_duplicates(docs).filter("kept").select("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return _one_of_each(docs, written(near_dedup.near_duplicates(docs).filter("kept").select("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the remaining documents in sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
