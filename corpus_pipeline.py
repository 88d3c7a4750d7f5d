"""Preparing a corpus for training: each stage takes documents and passes on what it keeps.

``run`` applies the stages to the table ``documents`` and returns the encoded mix. Between stages the
documents are stored as Parquet in the session's checkpoint folder, so a lost executor costs no more
than the stage it was busy with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoflow.llm import byte_bpe, language, mixing, near_text, secretscan
from glucoflow.session import stored
from glucoflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear."""
    return language.with_known_language(docs, *language.fit_languages(docs))


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, and one row of those that are equal.

    Rows are told apart by id and text, so documents without an id, or with one that another text
    has too, are judged by themselves.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    kept = near_text.near_copies(keyed, "__key").where("kept").select("__key").distinct()
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key", "doc_id"]).drop("__key")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mask; every document stays."""
    masked = secretscan.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights in the mix."""
    return mixing.repeat_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document of the mix, with its source."""
    return byte_bpe.encode(docs, extra=("source",)).select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_class),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``: ``(doc_id, source, n_tokens, ids)`` for each row of the mix."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
