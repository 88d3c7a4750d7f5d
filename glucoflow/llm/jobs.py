"""Whole-table jobs of ``(spark, data_dir)``: each applies one operator to the table it is made for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoflow.llm import byte_bpe, language, licenses, mixing, near_text, near_vectors, quality_model, quality_rules, secretscan, token_counts, urls
from glucoflow.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")

#: Site rules: host, beginning of the path, verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def id_fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those found by pattern."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    found = secretscan.secret_spans(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(of("random")).cast("long").alias("n_random"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: token count, digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks=ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.size(F.filter("starts", lambda s: s < 0)).cast("long").alias("n_inside_character"),
        "ids",
    )
    decoded = byte_bpe.decode(encoded, ranks=ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "n_inside_character")


def token_sizes(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document, by source weights 5, 2, 1."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("virtual_pass")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never learns from the fifth of them held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    weights = quality_model.fit_quality(docs, labels.where(~held_out))
    scores = quality_model.score_quality(docs, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document and the number of documents linked to it."""
    return near_text.near_copies(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, urls.SCHEMA)
    return urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, and where the fixed phrases stand."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    starts = F.transform("phrases", lambda x: x.start.cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("phrases", lambda x: x.label))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that never learns from the quarter held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    names, model = language.fit_languages(docs.where(~held_out))
    return language.identify(docs, names, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every embedding among those of its label, and the number of vectors linked to it."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts that they rest on."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
