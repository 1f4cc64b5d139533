"""Allow and block lists for URLs, by a sorted sweep over prefix intervals.

A rule names a host, which stands for all its subdomains too, and the start of
a path. With the host's labels in reverse order, everything that a rule covers
begins with the rule's own key, so that it is an interval in sorted order, and
intervals of two rules are nested or apart. A URL has one key for each domain
that its host belongs to. In a sweep over all sorted keys, the rules around a
URL's key are on the stack of the last rule that began before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.sources.tables import load

DEFAULT_VERDICT = "allow"
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, in lower-case ASCII; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Sort key of a domain and a path: reversed labels, each closed by a dot, then the path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."), path)


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules around it and itself: (key, stack of key, rule, verdict, length)."""
    rule = F.concat("host", "path")
    found = F.struct(_key(F.split("host", r"\."), F.col("path")).alias("key"), rule.alias("rule"), "verdict", F.length(rule).alias("length"))
    found = rules.select(found.alias("found")).groupBy("found.key").agg(F.min("found").alias("found"))
    starts = found.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("start"))
    around = found.select(F.col("key").alias("start"), "found")
    return starts.join(around, "start").groupBy("key").agg(F.collect_list("found").alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The given rows with host, path, rule and verdict of their ``url``.

    ``rules`` has verdict, host and path. Of the rules that fit, the longest
    wins, then the one first in the alphabet; without one, rule is null and the
    verdict DEFAULT_VERDICT. Rules that are equal but for their verdict block if
    one of them does. A URL that is null or has no :// has an empty host and
    path. Repeated rows are judged alike, and an empty table gives no rows.

    The sweep runs in as many parts as there are shuffle partitions. Each part
    takes URLs by hash, so a common host is spread over all parts, and its own
    copy of the rule list, which does not grow with the pages.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, n, F.size(labels)), F.col("path")))
    keys = urls.where("host != ''").select(
        F.pmod(F.xxhash64("url"), F.lit(parts)).alias("part"), F.explode(domains).alias("key"), "url"
    )
    stacks = _rule_stacks(rules).select(F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"), "key", "stack")
    sweep = Window.partitionBy("part").orderBy("key", F.col("url").isNotNull())
    events = stacks.unionByName(keys, allowMissingColumns=True)
    events = events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("url is not null and stack is not null")
    fitting = events.select("url", F.explode("stack").alias("found"), "key").where("startswith(key, found.key)")
    best = fitting.groupBy("url").agg(F.min(F.struct(-F.col("found.length"), "found.rule", "found.verdict")).alias("best"))
    best = best.select(F.col("url").alias("judged_url"), "best.rule", "best.verdict")
    rows = pages.select(F.struct(*pages.columns).alias("row"), F.col("url").alias("own_url"))
    joined = rows.join(best, rows.own_url == best.judged_url, "left")
    added = {"host": host_of(F.col("own_url")), "path": path_of(F.col("own_url")), "rule": F.col("rule"), "verdict": F.coalesce("verdict", F.lit(DEFAULT_VERDICT))}
    fields = [F.col("row")[c].alias(c) for c in pages.columns if c.lower() not in added]
    return joined.select(*fields, *(column.alias(name) for name, column in added.items()))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of RULES on the pages table."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(load(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
