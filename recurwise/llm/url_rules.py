"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule lists a canonical URL: a host and the beginning of a path. It fits the
host, all its subdomains and every path that begins with the rule's; of
several fitting rules the longest decides. Each URL is looked up under every
parent domain and folder that rules can have. A Bloom filter of the listed
URLs turns nearly all of these lookups away; the rest are joined with the
list, which removes false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.bloom import bloom_filter, possible_hits
from recurwise.llm.tables import cut_lineage

#: The standard list: rule (host and path) and verdict.
STANDARD_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query, fragment or the end, ASCII capitals lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a query, fragment or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Per page row: page_id, host, path, rule and verdict.

    ``rules`` has ``rule`` (host and path in one string) and ``verdict``. A URL
    that no rule fits has a null rule and the default verdict; so has a null
    URL or one without ``://``. Repeated rows are each returned; of a rule
    listed twice with different verdicts, "block" decides. Only ``page_id`` and
    ``url`` are read.
    """
    listed = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    listed = listed.select("rule", "verdict", F.regexp_extract("rule", r"(?s)^([^/]*)", 1).alias("rule_host"), F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("rule_path"))
    listed = cut_lineage(listed.withColumn("listed", F.concat("rule_host", F.lit("\n"), _folder(F.col("rule_path")))))
    deepest = listed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    labels, folders = deepest[0] or 0, deepest[1] or 0

    # Identical rows are looked up once; their number is restored at the end.
    urls = pages.groupBy("page_id", "url").agg(F.count("*").alias("copies"))
    urls = urls.select("page_id", "copies", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.groupBy("page_id", "host", "path").agg(F.sum("copies").alias("copies"))
    host_parts, path_parts = F.split("host", r"\."), F.split("path", "/")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.lit(max(1, labels)), F.size(host_parts))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    above = F.transform(F.sequence(F.lit(1), F.least(F.lit(max(1, folders)), F.size(path_parts))), lambda n: F.array_join(F.slice(path_parts, F.lit(1), n), "/"))
    above = F.transform(above, lambda p: F.when(p == F.col("path"), _folder(F.col("path"))).otherwise(F.concat(p, F.lit("/"))))
    above = F.array_union(F.array(F.lit("")), above)  # rules without a path fit every path
    lookups = F.flatten(F.transform(parents, lambda h: F.transform(above, lambda p: F.concat(h, F.lit("\n"), p))))
    asked = urls.select("page_id", "host", "path", F.explode(F.array_distinct(lookups)).alias("listed"))
    hits = possible_hits(asked, "listed", bloom_filter(listed, "listed")).join(listed, "listed").where(F.col("path").startswith(F.col("rule_path")))
    best = hits.groupBy("page_id", "host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))

    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("page_id", "host", "path")]
    out = urls.alias("u").join(best.alias("b"), same, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return out.select("u.page_id", "u.host", "u.path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard rules' verdict on every URL of the ``pages`` table."""
    rules = spark.createDataFrame(STANDARD_RULES, "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
