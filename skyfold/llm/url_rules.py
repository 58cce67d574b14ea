"""URL filter rules, looked up by their rarest literal token.

A rule names a host and a path and holds for that host, all its subdomains and
every path that starts with the rule's path; an empty host means all hosts, and
``*`` in a rule matches any run of characters.  Running every rule's regular expression on every URL would cost
rules x URLs.  Instead each rule is filed under one literal token that a URL
must contain for the rule to fit (a host label or a whole path segment), the
one that the fewest URLs have.  A URL's own tokens then fetch its few candidate
rules by an equi-join, and only those candidates run their expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# The token every URL has; rules without a literal token are filed under it.
ANY_TOKEN = "*"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


# Language sections kept or refused by top-level domain.
SECTION_RULES = (UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/"),
                 UrlRule(BLOCK, "example.com", "/de/"), UrlRule(ALLOW, "org", "/fr/"))


def rule_table(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    """The rules as a table of verdict, host and path."""
    rows = [F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host).alias("host"), F.lit(r.path).alias("path"))
            for r in rules]
    table = spark.range(1).select(F.inline(F.array(*rows))) if rows else None
    return table if rows else spark.createDataFrame([], "verdict string, host string, path string")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def _tokens(host: Column, segments: Column) -> Column:
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    return F.array_distinct(F.concat(F.array(F.lit(ANY_TOKEN)), labels,
                                     F.transform(segments, lambda x: F.concat(F.lit("path:"), x))))


def _literal_tokens() -> Column:
    """Tokens a URL must have for the rule to fit: a path's last piece may be half a segment, so it is no token."""
    parts = F.split("path", "/")
    closed = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.filter(_tokens(F.col("host"), closed), lambda t: (t == ANY_TOKEN) | (t != "host:") & ~F.contains(t, F.lit("*")))


def _expression() -> Column:
    quoted = F.regexp_replace(F.concat("host", "path"), r"([^\p{L}\p{N}*])", r"\\$1")
    above = F.when(F.col("host") == "", r"(?s)^[^/]*").otherwise(r"(?s)^(?:[^/]*\.)?")
    return F.concat(above, F.replace(quoted, F.lit("*"), F.lit(".*")))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """Every row of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    The longest fitting rule decides, of equally long ones a blocking rule.
    Without a fitting rule, and for null URLs and text that is no URL, ``rule``
    is null and the verdict is ``default``.  Repeated rows stay repeated, and
    columns of ``urls`` that have one of the four added names are replaced.

    Each distinct (host, path) is judged once, so a URL that fills much of the
    table costs one lookup.
    """
    host, path = url_parts(F.col(url))
    rows = urls.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    distinct = rows.select("host", "path").distinct()
    tokens = distinct.select("host", "path", F.explode(_tokens(F.col("host"), F.split("path", "/"))).alias("token"))

    written = rules.select("verdict", "host", F.concat("host", "path").alias("rule"), _expression().alias("expression"),
                           F.explode(_literal_tokens()).alias("token"))
    seen = (tokens.join(written.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("seen")))
    rarest = Window.partitionBy("rule", "verdict").orderBy(F.coalesce("seen", F.lit(0)), "token")
    index = (written.join(seen, "token", "left").withColumn("_nth", F.row_number().over(rarest))
             .where("_nth = 1").select("token", "rule", "verdict", "expression"))

    fits = F.regexp_like(F.concat("host", "path"), F.col("expression"))
    longest = F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("_best")
    judged = tokens.join(index, "token").where(fits).groupBy("host", "path").agg(longest)
    return (rows.join(judged, ["host", "path"], "left")
            .select(*[rows[c] for c in rows.columns], F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the section rules for the URL of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SECTION_RULES)).select("page_id", "host", "path", "rule", "verdict")
