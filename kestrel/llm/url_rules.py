"""Allow and block rules over URLs, applied as a sort-merge range join.

A host is written with its labels reversed ("org.example."), so that a rule's host and all its
subdomains are one interval of sorted keys, and intervals either nest or lie apart.  A sweep
over the interval ends keeps the stack of rules that are open there; sorted URLs then take the
stack of the last end before them, and the longest rule whose path fits decides.

URLs and ends are range-partitioned together.  A host with a large share of all URLs spreads
over several partitions, because the URL's id continues the sort key; each partition takes its
first stack from the partitions before it.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.columns import ascii_lower, read_corpus, stored

#: Host, path and verdict of the default rules.
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower
    case; empty for null or a text without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse, each closed by a dot: ``www.example.org`` -> ``org.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """The open rules from each interval end on: ``key`` and ``stack``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  An interval begins at its host's key and
    ends where the closing dot would turn into the next character.  Which rules are open at an
    end follows from the hosts above it, so every end finds its stack by joining its host's
    parents, and nothing is gathered beyond the rules of one line of hosts.
    """
    named = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        host_key(ascii_lower(F.col("host"))).alias("from"), "path", "verdict",
        F.concat(ascii_lower(F.col("host")), "path").alias("rule"),
    ).dropDuplicates(["rule"])
    held = named.groupBy("from").agg(F.collect_list(F.struct("rule", "path", "verdict")).alias("own"))
    labels = F.split(F.expr("substr(from, 1, length(from) - 1)"), r"\.", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    open_at = (
        held.select(F.col("from").alias("host"), F.explode(above).alias("from"))
        .join(held, "from").groupBy("host").agg(F.flatten(F.collect_list("own")).alias("stack"))
    )
    parents = F.when(F.size(labels) > 1, F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."))))
    outer = (
        held.select(F.col("from").alias("host"), F.explode_outer(parents).alias("from"))
        .join(held, "from", "left").groupBy("host").agg(F.flatten(F.collect_list("own")).alias("stack"))
    )
    after = F.expr("concat(substr(host, 1, length(host) - 1), '/')")  # '/' is the character after '.'
    return open_at.select(F.col("host").alias("key"), "stack").unionByName(outer.select(after.alias("key"), "stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null) and
    ``verdict`` to every page; columns of ``pages`` with these names are replaced.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path; the
    longest wins, and where none fits the verdict is ``otherwise``.  A null URL, or one without
    ``://``, has an empty host and path and fits no rule.  Repeated pages are judged alike, as
    are repeated rules; without rules every page gets ``otherwise``.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(*own, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    page = F.struct(*[F.col(c) for c in own], "host", "path")
    ends = rule_stacks(rules)
    kind = ends.schema["stack"].dataType
    # an end sorts before the URLs that share its key
    rows = urls.select(
        host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url"), F.xxhash64(id_col, url_col).alias("tie"),
        F.lit(None).cast(kind).alias("stack"), page.alias("page"),
    ).unionByName(ends.select("key", F.lit(0).alias("is_url"), F.lit(0).cast("long").alias("tie"), "stack"), allowMissingColumns=True)
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(
        rows.repartitionByRange(parts, "key", "is_url", "tie").withColumn("part", F.spark_partition_id()), "url-sweep")
    # the last stack of each partition is what the partitions behind it start with
    carried = (
        placed.where("is_url = 0").groupBy("part").agg(F.max_by("stack", "key").alias("last"))
        .join(pages.sparkSession.range(parts).select(F.col("id").cast("int").alias("part")), "part", "right")
        .withColumn("first", F.last("last", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
        .select("part", "first")
    )
    swept = placed.withColumn("open", F.last("stack", ignorenulls=True).over(Window.partitionBy("part").orderBy("key", "is_url", "tie")))
    judged = swept.where("is_url = 1").join(F.broadcast(carried), "part", "left")  # one row for each partition
    fits = F.filter(F.coalesce("open", "first"), lambda r: F.col("page.path").startswith(r["path"]) & (F.col("page.host") != ""))
    best = F.array_max(F.transform(fits, lambda r: F.struct(
        F.char_length(r["rule"]).alias("size"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return judged.withColumn("best", best).select(
        "page.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(read_corpus(spark, base, "pages", "page_id", "url"), rules).drop("url")
