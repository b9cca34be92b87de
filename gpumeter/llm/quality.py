"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and its outcome kept as one bit, with
the measurements behind it. A policy is a versioned set of rules; applying one,
or comparing many, reads the ledger and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.llm.frames import BLANKS, read_table

#: Words in a window whose repetition counts.
WINDOW = 8

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Each rule's condition for failing, over the measurements. A rule's bit is its position here: only append.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "3 * n_capitals > word_chars",
    "word_length": "word_chars > 15 * n_words OR word_chars < 2 * n_words",
}

#: Rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def bits(policy: str) -> int:
    """The policy's rules as a mask for ``failures``."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(hashes: Column, windows: Column) -> Column:
    """Words inside windows that occur twice or more; ``windows`` has the hash of the window starting at each word.

    Equal windows stand next to each other once sorted. Their starts, in order,
    cover ``WINDOW`` words each, less what the next one covers again.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered)
    again = F.filter(
        F.zip_with(ordered, before, lambda a, b: F.struct(a.i.alias("i"), b.i.alias("last"), F.coalesce(a.h == b.h, F.lit(False)).alias("same"))),
        lambda p: p.same,
    )
    starts = F.sort_array(F.array_distinct(F.concat(F.transform(again, lambda p: p.i), F.transform(again, lambda p: p.last))))
    after = F.concat(F.slice(starts, 2, F.size(hashes)), F.array(F.size(hashes) + WINDOW))
    covered = F.zip_with(starts, after, lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)


def measure(docs: DataFrame) -> DataFrame:
    """The ledger: ``doc_id``, the measurements of its ``text``, and ``failures`` with a bit for each failed rule.

    A null text counts as an empty one, and fails ``few_words``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spaced = F.trim(F.translate(text, BLANKS[1:], " " * (len(BLANKS) - 1)))
    hashes = F.transform(F.array_remove(F.split(spaced, " +"), ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.select(
        "doc_id",
        _without(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        _without(text, _LETTERS).cast("long").alias("n_capitals"),
        (F.length(text) - _without(text, BLANKS)).cast("long").alias("word_chars"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        hashes.alias("hashes"),
    )
    positions = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("windows", F.transform(positions, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.select(
        "doc_id",
        F.size("hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _repeated_words(F.col("hashes"), F.col("windows"))).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_capitals",
    )
    failures = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())), F.lit(0))
    return df.withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    return F.col("failures").bitwiseAND(F.lit(bits(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, the documents that fail it, and those that the policy would keep without it.

    One row per rule: ``rule``, ``failed``, ``failed_alone``. An empty ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(F.lit(bits(policy)))
    groups = ledger.groupBy(failed.alias("failed")).count()
    rules = [(i, rule) for i, rule in enumerate(RULES) if rule in POLICIES[policy]]
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(1 << i)) != 0, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == 1 << i, F.col("count"))), F.lit(0)).alias("failed_alone"),
        )
        for i, rule in rules
    ]
    return groups.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, whether it fails the base policy, and whether the current policy keeps it."""
    ledger = measure(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("base")).alias("base_failed"), (passes("base") & passes("v1")).alias("kept"), "failures"
    )
