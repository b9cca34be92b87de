"""Credentials in texts: known patterns, and long tokens that look random.

A token of 20 or more characters is tested against ordinary text: are its
characters spread more evenly over the alphabet of its encoding, and does it
switch between digits, capitals and small letters more often? Tokens whose
neighbouring characters depend on each other are left alone. What counts as a
discovery is decided over all tokens of the same encoding and length class, so
that the expected share of false ones stays bounded however many are tested.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gpumeter.llm.frames import read_table
from gpumeter.session import materialize

#: Pattern, the group whose length counts, and its least length, by kind of secret.
PATTERNS: dict[str, tuple[str, int, int]] = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Kind of the spans that only the randomness tests find.
RANDOM = "random"

_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Characters of each encoding, the narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}

#: Chance that two characters of ordinary text are equal, and that its next character is of another class.
TEXT_COINCIDENCE, TEXT_SWITCH = 0.065, 0.15

#: Expected share of false discoveries among all.
FALSE_DISCOVERIES = 0.001

#: Bins of p-values to a factor of ten, and the last bin.
_STEPS, _LAST = 4, 80


def _parts(text: Column, kind: int, pattern: str, group: int) -> Column:
    """All matches from left to right as ``kind``, ``gap`` (characters since the match before), ``size`` and the text of one group as ``value``.

    Their places are sums of gaps and sizes, which are added up later.
    """
    found = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    parts = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("size"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), parts).otherwise(F.array().cast("array<struct<kind:int,gap:int,size:int,value:string>>"))


def _evidence(token: Column) -> Column:
    """Class (encoding and length) and bin of the p-value of one token, as a struct ``group``, ``bin``."""
    n = F.length(token).cast("double")
    encoding = F.when(token.rlike("^[0-9a-f]+$"), "hex").when(token.rlike("^[A-Z2-7]+=*$"), "base32").otherwise("base64")

    def evenness(alphabet: str) -> Column:
        """How far the chi-squared statistic lies below that of ordinary text, in standard deviations."""
        k = len(alphabet)
        counts = F.transform(F.split(F.lit(alphabet), ""), lambda c: F.length(token) - F.length(F.replace(token, c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        usual = k * (1 + (n - 1) * TEXT_COINCIDENCE) - n
        return (usual - (squares * k / n - n)) / F.sqrt(2.0 * (k - 1) + 4 * F.greatest(usual - (k - 1), F.lit(0.0)))

    even = F.when(encoding == "hex", evenness(ENCODINGS["hex"])).when(encoding == "base32", evenness(ENCODINGS["base32"])).otherwise(evenness(ENCODINGS["base64"]))
    runs = sum((F.regexp_count(token, F.lit(c)) for c in ("[0-9]+", "[a-z]+", "[A-Z]+", "[^0-9a-zA-Z]+")), F.lit(0))
    switching = (runs - 1 - (n - 1) * TEXT_SWITCH) / F.sqrt((n - 1) * TEXT_SWITCH * (1 - TEXT_SWITCH))

    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    # Sums of the codes give their spread and their serial correlation without a second look at each.
    mean, last = total(codes) / n, F.length(token)
    neighbours = total(F.zip_with(codes, F.slice(codes, 2, last), lambda a, b: F.coalesce(a * b, F.lit(0.0))))
    products = neighbours - mean * (2 * n * mean - F.element_at(codes, 1) - F.element_at(codes, last)) + (n - 1) * mean * mean
    spread = total(F.transform(codes, lambda c: c * c)) - n * mean * mean
    dependent = F.when(spread > 0, F.abs(products / spread) * F.sqrt(n) > 3.3).otherwise(True)

    z = (even + switching) / math.sqrt(2)
    # An upper bound of the normal distribution's tail, as a power of ten.
    tail = (z * z / 2 + math.log(math.sqrt(2 * math.pi)) - F.log(4 / (3 * z + F.sqrt(z * z + 8)))) / math.log(10)
    kept = F.when((z > 0) & ~dependent, F.least(F.floor(tail * _STEPS), F.lit(_LAST))).otherwise(0)
    length = F.when(n < 32, "20").when(n < 64, "32").otherwise("64")
    return F.struct(F.concat_ws("-", encoding, length).alias("group"), kept.cast("int").alias("bin"))


def _least_bins(found: DataFrame) -> dict[str, int]:
    """The first bin of discoveries for each class of tokens (Benjamini-Hochberg over binned p-values)."""
    counts = found.select(F.explode("tokens").alias("t")).groupBy("t.group", "t.bin").count()
    up = Window.partitionBy("group").orderBy(F.desc("bin"))
    ranked = counts.withColumns({"at_least": F.sum("count").over(up), "all": F.sum("count").over(Window.partitionBy("group"))})
    discovered = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / _STEPS) * F.col("all") <= FALSE_DISCOVERIES * F.col("at_least"))
    return {r["group"]: r["least"] for r in discovered.groupBy("group").agg(F.min("bin").alias("least")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in each document's ``text``: ``doc_id``, ``base`` (known patterns) and ``spans`` (all).

    Both are arrays of ``from``, ``kind`` (position in ``PATTERNS``, then random
    tokens), ``to``, in this order. A null text counts as an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = [_parts(text, kind, pattern, group) for kind, (pattern, group, _) in enumerate([*PATTERNS.values(), (_TOKEN, 0, 0)])]
    # Rows are numbered before they are divided, as ids may be null or repeated.
    rows = docs.select("doc_id", F.concat(*parts).alias("parts"), F.monotonically_increasing_id().alias("row"))
    rows = rows.select("row", "doc_id", F.posexplode_outer("parts").alias("place", "part"))
    so_far = Window.partitionBy("row", "part.kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("to", F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(so_far).cast("int"))
    kind, size, value = (F.col(f"part.{c}") for c in ("kind", "size", "value"))
    long_enough = reduce(Column.__or__, ((kind == i) & (F.length(value) >= least) for i, (_, _, least) in enumerate(PATTERNS.values())))
    start = (F.col("to") - size).alias("from")
    known = F.when(size.isNotNull() & long_enough, F.struct(start, kind.alias("kind"), F.col("to")))
    # The evidence is worked out once for each token.
    rows = rows.select("row", "doc_id", known.alias("known"), F.when(size.isNotNull() & (kind == len(PATTERNS)), F.struct(start, "to", value.alias("value"))).alias("token"))
    token = F.when(F.col("token").isNotNull(), F.struct("token.from", "token.to", _evidence(F.col("token.value")).alias("e")))
    rows = rows.select("row", "doc_id", "known", token.alias("token"))
    tokens = F.collect_list(F.when(F.col("token").isNotNull(), F.struct("token.from", "token.to", "token.e.group", "token.e.bin")))
    found = materialize(rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list("known")).alias("base"), tokens.alias("tokens")).drop("row"))

    least = _least_bins(found)

    def discovered(t: Column) -> Column:
        return reduce(Column.__or__, ((t["group"] == group) & (t["bin"] >= b) for group, b in least.items()), F.lit(False))

    random = F.filter("tokens", lambda t: discovered(t) & ~F.exists("base", lambda b: (b["from"] < t["to"]) & (t["from"] < b["to"])))
    random = F.transform(random, lambda t: F.struct(t["from"].alias("from"), F.lit(len(PATTERNS)).alias("kind"), t["to"].alias("to")))
    return found.select("doc_id", "base", F.sort_array(F.concat("base", random)).alias("spans"))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in (*PATTERNS, RANDOM)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["from"], s["to"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the pattern spans, and all spans as ``kind:start:end``."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
