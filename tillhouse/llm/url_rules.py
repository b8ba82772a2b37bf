"""URL rules by sort-merge range join.

A canonical key is the host's labels in reverse, then the path. A rule covers a host and its subdomains and the paths
that start with its own, so in key order it is an interval; rules nest, they never cross. One sorted sweep over rules
and urls keeps the innermost open rule: a rule's start makes it current, its end brings back the rule around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Host, path and verdict of each rule.
WEB_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of rules: host, path, verdict."""
    rows = [F.struct(*(F.lit(x).alias(c) for c, x in zip(("host", "path", "verdict"), rule))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """Reversed labels, a zero byte, then the path; binary, so that it sorts by bytes."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ".").cast("binary"), F.lit(b"\x00"), path.cast("binary"))


def rule_events(rules: DataFrame) -> DataFrame:
    """Starts and ends of the rules' intervals: key, step (0 for an end, 1 for a start) and the rule then current.

    Takes host, path and verdict. Of rules with the same host and path one stays, ``block`` before ``allow``. The rule
    around another is found by an equality join on its path's prefixes, whatever the number of rules.
    """
    rule = F.struct("host", "path", "verdict")
    own = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select("host", "path", rule.alias("rule"))
    cuts = F.filter(F.sequence(F.lit(0), F.char_length("path")), lambda n: n < F.char_length("path"))
    inner = own.select("host", F.col("path").alias("inner"), F.explode(cuts).alias("n")).withColumn("path", F.expr("left(inner, n)"))
    around = inner.join(own, ["host", "path"]).groupBy("host", "inner").agg(F.max_by("rule", "n").alias("around"))
    nested = own.join(around.withColumnRenamed("inner", "path"), ["host", "path"], "left").withColumn("key", _key(F.col("host"), F.col("path")))
    start = nested.select("key", F.lit(1).alias("step"), "rule")
    end = nested.select(F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(0).alias("step"), F.col("around").alias("rule"))
    return start.union(end)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", buckets: int | None = None) -> DataFrame:
    """Adds host, path, rule (like ``example.org/es/``; null if none fits) and verdict to ``pages`` (page_id, url).

    Of the rules that fit, the one with the most labels wins, then the one with the longest path; without one the verdict
    is ``default``. A null url or one without ``://`` has an empty host and path and no rule. Repeated rows and ids are
    judged one by one. Each url asks once for its host and once for each parent domain. Urls are dealt over ``buckets``
    by row, so no host gathers in one task, and every bucket sweeps all rules.
    """
    spark = pages.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn("row", F.monotonically_increasing_id())
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    asked = urls.select("page_id", "host", "path", "row", F.posexplode(domains).alias("dropped", "domain")).select(
        F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("bucket"),
        _key(F.col("domain"), F.col("path")).alias("key"),
        F.lit(2).alias("step"),
        F.struct("page_id", "host", "path", "row", "dropped").alias("url"),
    )
    swept = rule_events(rules).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"), "key", "step", F.struct("rule").alias("current")
    )
    sweep = Window.partitionBy("bucket").orderBy("key", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        asked.unionByName(swept, allowMissingColumns=True)
        .withColumn("rule", F.last("current", ignorenulls=True).over(sweep)["rule"])
        .where("url is not null")
        .groupBy("bucket", "url.row")
        .agg(
            F.first("url.page_id").alias("page_id"),
            F.first("url.host").alias("host"),
            F.first("url.path").alias("path"),
            F.min_by("rule", F.when(F.col("rule").isNotNull(), F.col("url.dropped"))).alias("rule"),
        )
        .select(
            "page_id", "host", "path",
            F.concat("rule.host", "rule.path").alias("rule"),
            F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
        )
    )
