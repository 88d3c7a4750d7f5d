"""URL filters: rules on a host and the beginning of a path, found by joining on short hashes.

Each URL is expanded into host suffixes and path prefixes. Their hashes' first bytes are equi-joined
with those of the rules, and the full digest and the path then confirm a match. Only the numbers of
host labels and path folders that some rule has are expanded, so long URLs don't make many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucoflow.session import cut_lineage, small_side

SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to its last ``/``."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _folders(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The rows of ``pages`` with ``(host, path, rule, verdict)``; ``rules`` has ``(host, path, verdict)``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. Of several, the
    longest wins, then ``allow`` before ``block``. Without a rule the verdict is ``default``, also for a
    URL that is null or has no ``://``. Columns of ``pages`` named like a result are replaced.
    """
    rules = rules.select("verdict", F.concat("host", "path").alias("rule"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.concat("host", _folder(F.col("path"))).alias("key"))
    rules = cut_lineage(rules.distinct().select("*", F.size(F.split("rule_host", r"\.")).alias("labels"), _folders(F.col("rule_path")).alias("folders"), F.sha2("key", 256).alias("digest")))
    levels = [(r.labels, r.folders) for r in rules.select("labels", "folders").distinct().collect()]
    parts = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    suffix = lambda n: F.substring_index("host", ".", -n)
    expressions = F.array(*[F.concat(suffix(n), F.regexp_extract("path", rf"(?s)^((?:[^/]*/){{{m}}})", 1)) for n, m in levels]) if levels else F.array().cast("array<string>")
    urls = parts.where("host <> ''").select("host", "path").distinct()
    digests = urls.withColumn("expression", F.explode(F.array_distinct(expressions))).withColumn("found", F.sha2("expression", 256))
    short = small_side(rules.withColumn("short", F.substring("digest", 1, 8)))
    matched = digests.withColumn("short", F.substring("found", 1, 8)).join(short, "short").where("found = digest AND startswith(path, rule_path) AND (host = rule_host OR endswith(host, concat('.', rule_host)))")
    best = matched.groupBy(F.col("host").alias("h"), F.col("path").alias("p")).agg(F.max(F.struct(F.length("rule"), F.when(F.col("verdict") == "allow", 1).otherwise(0), "rule", "verdict")).alias("best"))
    return parts.join(best, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left").select(
        *[F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
