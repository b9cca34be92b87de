"""Allow and block rules for URLs, by host and path prefix.

A rule's canonical key is its host with the labels reversed, then its path:
``example.com`` and ``/en/`` give ``com.example./en/``. Everything below a rule
starts with its key, so a rule is an interval of keys, and any two rules are
nested or apart. A URL asks once for each host that contains its own. Rules and
questions are sorted together by key; sweeping over them, the rule that holds at
a question is the one whose start or end was passed last, where the end of a
rule brings back the rule around it. Tasks sweep one key range each and hand the
rule in force at its end to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gpumeter.llm.frames import read_table
from gpumeter.session import materialize

#: Host, path and verdict of the rules for crawled pages.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Verdict where no rule fits.
DEFAULT = "allow"

#: Sorts after every character of a key, and so after all keys that a rule covers.
_LAST = "\U0010ffff"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _keys(host: Column, path: Column, depth: Column) -> Column:
    """Canonical keys of a URL for its last 1, 2, ... ``depth`` host labels."""
    labels = F.reverse(F.split(host, r"\."))
    ends = F.sequence(F.lit(1), F.least(F.size(labels), depth))
    return F.transform(ends, lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."), path))


def _boundaries(rules: DataFrame) -> DataFrame:
    """Start and end of each rule's interval, with the rule that holds from there on (null: none)."""
    own = rules.select(
        F.element_at(_keys(F.col("host"), F.col("path"), F.lit(1 << 30)), -1).alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("holds"),
    ).groupBy("key").agg(F.max("holds").alias("holds"))
    prefixes = own.select(F.col("key").alias("inner"), F.explode(F.transform(F.sequence(F.lit(1), F.length("key") - 1), lambda n: F.substring("key", F.lit(1), n))).alias("key"))
    around = prefixes.join(own, "key").groupBy(F.col("inner").alias("key")).agg(F.max("holds").alias("around"))
    ends = own.select("key").join(around, "key", "left").select(F.concat("key", F.lit(_LAST)).alias("key"), F.col("around").alias("holds"))
    return own.unionByName(ends).select("key", F.lit(0).alias("kind"), F.struct("holds").alias("state"))


def match(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct (``host``, ``path``) of ``urls``: adds ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; of two equal rules, the one
    with the later verdict in the alphabet holds. URLs that no rule fits, and URLs
    without a host, are left out. No rules give no rows.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND host <> ''")
    depth = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0))).first()[0]
    if not depth:
        return urls.select("host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    asked = urls.where("host <> ''").select("host", "path").distinct()
    asked = asked.select("host", "path", F.explode(_keys(F.col("host"), F.col("path"), F.lit(depth))).alias("key"))
    none = F.lit(None).cast("struct<holds:struct<length:int,rule:string,verdict:string>>")
    events = _boundaries(rules).withColumns({"host": F.lit(None).cast("string"), "path": F.lit(None).cast("string")})
    events = events.unionByName(asked.select("key", F.lit(1).alias("kind"), none.alias("state"), "host", "path"))
    swept = materialize(events.repartitionByRange("key", "kind", "host").withColumn("range", F.spark_partition_id()))

    last = swept.where("kind = 0").groupBy("range").agg(F.max_by("state", "key").alias("state"))
    ranges = swept.groupBy("range").agg(F.count(F.lit(1)).alias("n")).join(last, "range", "left")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("range", F.last("state", ignorenulls=True).over(before).alias("carried"))

    so_far = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = swept.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("kind = 1").join(carried, "range")
    found = found.withColumn("holds", F.when(F.col("state").isNull(), F.col("carried.holds")).otherwise(F.col("state.holds"))).where("holds IS NOT NULL")
    return found.groupBy("host", "path").agg(F.max("holds").alias("holds")).select("host", "path", "holds.rule", "holds.verdict")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the rule that decides about it (null: none) and the verdict."""
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    rows = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return pages.join(match(pages, rules), ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(DEFAULT)).alias("verdict"))
