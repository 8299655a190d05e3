"""Judging URLs by host and path rules with a sort-merge range join.

A host is written label by label from the right (``com.example.www.``), so a
rule for a host and its subdomains covers one interval of sorted keys, and
intervals either nest or are disjoint. URLs and rules are sorted together by
key and swept in order: the rule host opened last, with the hosts it is nested
in, is the stack of rules that can still be active. Of the active ones whose
path fits, the longest wins.

The sweep is cut into ranges of about equal row counts, taken from a bounded
hash sample of the keys; each range starts with the stack that the ranges
before it leave open. Equal keys are ordered by row, so one hot host or URL
spreads over many ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys sampled to choose the range borders.
SAMPLE = 4096


def url_host(url: Column) -> Column:
    """Text after the first :// up to / ? # or the end, A-Z lower-cased; '' if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ? # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """com.example.www. for www.example.com, and '' for no host."""
    return F.when(host == "", "").otherwise(F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit(".")))


def rule_table(spark, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(verdict, host, path) tuples as a table."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules])))


def _stacks(rules: DataFrame) -> DataFrame:
    """(key, stack): for each rule host, all rules of it and of the hosts above it."""
    keyed = rules.where("host is not null and path is not null and verdict is not null").distinct().withColumn("key", host_key(F.col("host")))
    entry = F.struct((F.length("host") + F.length("path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict", "key", "path")
    own = keyed.groupBy("key").agg(F.collect_list(entry).alias("rules"))
    labels = F.split("key", r"\.")
    above = own.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                       lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("over"))
    return above.join(own.select(F.col("key").alias("over"), "rules"), "over").groupBy("key").agg(F.flatten(F.collect_list("rules")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow", ranges: int | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule (host and path; null if none fits), verdict.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest host and path wins, then the smaller text. Null URLs and
    URLs without :// have an empty host and path, which no rule fits. Rules with
    a null part are ignored, as are other columns of both tables.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("key", host_key(F.col("host"))).withColumn("tie", F.xxhash64("page_id", "path"))
    stacks = _stacks(rules)
    sample = rows.select("key", "tie").orderBy(F.xxhash64("key", "tie")).limit(SAMPLE).collect()
    sample = sorted({(r.key.encode(), r.tie, r.key) for r in sample})
    borders = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []
    borders = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(t).cast("long").alias("tie")) for _, t, k in sorted(set(borders))])
    # A rule opens before every URL with its key.
    opens = stacks.withColumn("tie", F.lit(-(1 << 63)).cast("long"))
    place = F.size(F.filter(borders, lambda b: b <= F.struct("key", "tie"))) if sample else F.lit(0)
    rows, opens = rows.withColumn("range", place), opens.withColumn("range", place)
    last = opens.groupBy("range").agg(F.max_by("stack", "key").alias("stack"))
    every = spark.range(ranges + 1).select(F.col("id").cast("int").alias("range")).join(last, "range", "left")
    before = F.last("stack", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    carried = every.select("range", before.alias("stack")).where("stack is not null").select(
        "range", F.lit("").alias("key"), F.lit(-(1 << 63)).cast("long").alias("tie"), "stack", F.lit(0).alias("step"))
    events = (rows.withColumn("step", F.lit(2))
              .unionByName(carried, allowMissingColumns=True)
              .unionByName(opens.withColumn("step", F.lit(1)), allowMissingColumns=True))
    sweep = Window.partitionBy("range").orderBy("key", "tie", "step").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.filter(F.last("stack", ignorenulls=True).over(sweep),
                    lambda r: F.col("key").startswith(r["key"]) & F.col("path").startswith(r["path"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["size"].alias("size"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    judged = events.withColumn("best", best).where("step = 2")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
