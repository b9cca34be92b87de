"""Lines that repeat across documents, exactly or with a few characters changed.

Lines within ``EDITS`` edits of each other are found by their segments: cut the
shorter one into ``EDITS + 1`` pieces, and at least one piece is found unchanged
in the other, at a place that the lengths nearly fix. Lines that share a piece
are candidates. Where many do, the rest of each line must still be within the
same number of edits, so the rest is cut again, until at most two lines are left
or at most one character remains. This keeps frequent pieces from pairing everything
with everything. Candidates are verified by their edit distance. Lines that differ
in one character at the same place are all linked to each other; such links are
counted from the number of lines, not written out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.llm.components import connected
from gpumeter.llm.frames import few, read_table, store, with_keys
from gpumeter.session import materialize

#: Lines this close to each other count as the same.
EDITS = 1

#: Shorter lines are the same only if they are equal.
LEAST_CHARS = 20

#: Most bytes of line marks that are sent to every executor.
BROADCAST_BYTES = 32 << 20

#: A document is a copy of another one if so much of its text, in characters of whole lines, comes first there.
COPY_SHARE = 0.5


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line`` (trimmed) and its hash ``id`` for every line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", F.trim("line").alias("line")).where("line <> ''")
    return lines.withColumn("id", F.xxhash64("line", F.length("line")))


def _pieces(text: Column, longer: int) -> Column:
    """Pieces by which ``text`` finds lines that are ``longer`` characters shorter, as ``start``, ``size`` and ``piece``."""
    length = F.length(text) - longer
    size, rest = F.floor(length / (EDITS + 1)).cast("int"), (length % (EDITS + 1)).cast("int")
    found = []
    for i in range(EDITS + 1):
        # The last pieces are one character longer if the length does not divide evenly.
        own = size + F.when(rest > EDITS - i, 1).otherwise(0)
        start = size * i + F.greatest(rest - (EDITS + 1 - i), F.lit(0))
        for shift in range(max(-i, longer - (EDITS - i)), min(i, longer + EDITS - i) + 1):
            found.append(F.struct((start + shift).alias("start"), own.alias("size"), F.lit(i).alias("piece"), F.lit(longer).alias("longer")))
    return F.array(*found)


def _key(text: Column, *more: Column) -> Column:
    piece = F.col("p")
    return F.xxhash64(*more, F.length(text) - piece["longer"], piece["piece"], F.substring(text, piece["start"] + 1, piece["size"]))


def _without_piece(text: Column) -> Column:
    piece = F.col("p")
    return F.concat(F.substring(text, F.lit(1), piece["start"]), F.substring(text, piece["start"] + piece["size"] + 1, F.length(text)))


def _ended(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs and variants, as in ``candidates``, of groups whose lines have at most one character left, or two in longer lines."""
    same = rows.where("longer = 0")
    groups = materialize(same.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Two groups have one line in common at most, so that two lines name a group, by whatever pieces it was found.
    named = groups.where("n > 2").groupBy("low", "high").agg(F.min("key").alias("key"), F.first("n").alias("n"))
    variants = same.join(named, "key").select("id", "low", (F.col("n") - 1).alias("others"))
    # A longer line is linked to the line that it becomes without one of its characters.
    less = F.array_distinct(F.array(F.expr("substring(rest, 2)"), F.expr("left(rest, length(rest) - 1)")))
    longer = rows.where("longer = 1").select("key", F.col("id").alias("other"), F.explode(less).alias("rest"))
    pairs = longer.join(same.select("key", "rest", "id"), ["key", "rest"]).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
    return pairs.unionByName(groups.where("n = 2").select(F.col("low").alias("a"), F.col("high").alias("b"))), variants


def _all_rounds(found: list[DataFrame]) -> DataFrame:
    """The rows that several rounds ``found``, in as many parts as a shuffle has: their number does not grow with the rounds."""
    parts = int(found[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reduce(DataFrame.unionByName, found).coalesce(parts)


def candidates(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs of different lines that may be within ``EDITS`` edits, variants, and the ``id`` and ``line`` of all lines in them.

    Pairs have ``a`` and ``b``. Variants are three or more lines that differ in
    one character at the same place: ``id``, ``low`` (the smallest of their
    ids) and the number of ``others``. No pair is among the variants too.
    """
    lines = lines.where(F.length("line") >= LEAST_CHARS)
    every = F.concat(*[_pieces(F.col("line"), longer) for longer in range(EDITS + 1)])
    keyed = lines.select("id", "line", F.explode(every).alias("p")).withColumn("key", _key(F.col("line")))
    groups = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.min("p.longer").alias("longer")).where("a <> b AND longer = 0")
    groups = store(groups.select("key"))
    found = with_keys(keyed, groups, "key").select("key", "id", "line", F.col("p.longer").alias("longer"), _without_piece(F.col("line")).alias("rest"))
    found = materialize(found.dropDuplicates(["key", "id"]))
    texts = found.select("id", "line").dropDuplicates(["id"])

    rows, pairs, ended = found.drop("line"), [], []
    while True:
        groups = rows.groupBy("key").agg(
            F.min("id").alias("a"), F.max("id").alias("b"), F.min("longer").alias("least"), F.count(F.lit(1)).alias("n"), F.min(F.length("rest") - F.col("longer")).alias("left")
        )
        groups = materialize(groups.where("a <> b AND least = 0"))
        pairs.append(groups.where("n = 2").select("a", "b"))
        more = groups.where("n > 2").select("key", (F.col("left") <= EDITS).alias("done"))
        held = rows.join(more, "key").select("key", "id", "longer", "rest", "done")
        if more.where("NOT done").isEmpty():
            last, variants = _ended(materialize(_all_rounds([*ended, held]).drop("done")))
            return _all_rounds(pairs).unionByName(last).distinct(), materialize(variants), texts
        pieces = reduce(lambda other, d: F.when(F.col("longer") == d, _pieces(F.col("rest"), d)).otherwise(other), range(1, EDITS + 1), _pieces(F.col("rest"), 0))
        # Lines of a group that is done stay as they are, the others are cut again: one join serves both.
        cut = held.select("*", F.explode(F.when(F.col("done"), F.slice(pieces, 1, 1)).otherwise(pieces)).alias("p"))
        key, rest = _key(F.col("rest"), F.col("key")), _without_piece(F.col("rest"))
        cut = cut.select(F.when(F.col("done"), F.col("key")).otherwise(key).alias("key"), "id", "longer", F.when(F.col("done"), F.col("rest")).otherwise(rest).alias("rest"), "done")
        cut = materialize(cut.dropDuplicates(["key", "id", "done"]))
        ended.append(cut.where("done"))
        rows = cut.where("NOT done").drop("done")


def similar_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Different lines within ``EDITS`` edits of each other: pairs ``a`` and ``b``, and variants as in ``candidates``."""
    pairs, variants, texts = candidates(lines)
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}")), side)
    return pairs.where(F.levenshtein("line_a", "line_b", EDITS) >= 0).select("a", "b"), variants


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (with ``doc_id`` and ``text``) that is not blank, with its class.

    Columns: ``doc_id``, ``line_no``, ``chars``, ``class_id`` (common to lines
    that are equal or linked), ``n_lines`` (in the class), ``n_links`` (to
    different lines) and ``kept``: true for the first line of each class by
    ``doc_id`` and place, and for all lines without a ``doc_id``.
    """
    lines = split_lines(docs)
    links, variants = similar_lines(lines)
    links = materialize(links)
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).cast("long").alias("others"))
    degree = ends.unionByName(variants.select("id", "others")).groupBy("id").agg(F.sum("others").alias("n_links"))
    near = store(connected(links.unionByName(variants.select(F.col("low").alias("a"), F.col("id").alias("b")))).withColumnRenamed("node", "id").join(degree, "id"))
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("line_no")
    rows = lines.select("doc_id", "line_no", F.length("line").alias("chars"), "id").join(few(near), "id", "left")
    rows = materialize(rows.select("doc_id", "line_no", "chars", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), place.alias("place")))
    classes = store(rows.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_lines"), F.min("place").alias("first")).where("n_lines > 1"))
    rows = rows.join(few(classes), "class_id", "left")
    kept = F.coalesce(F.col("place") == F.col("first"), F.lit(True))
    return rows.select("doc_id", "line_no", "chars", "class_id", F.coalesce("n_lines", F.lit(1)).alias("n_lines"), "n_links", kept.alias("kept"))


def _copies(lines: DataFrame) -> DataFrame:
    """``doc_id`` and ``group`` of documents that are copies of each other, line by line.

    ``lines`` are all lines, with ``first_in``, the document that has the first line of their class.
    """
    shared = lines.groupBy("doc_id", "first_in").agg(F.sum("chars").alias("chars"))
    most = shared.groupBy("doc_id").agg(F.sum("chars").alias("all"), F.max(F.struct("chars", "first_in")).alias("most"))
    most = materialize(most.select("doc_id", "all", "most.chars", "most.first_in"))
    links = most.where((F.col("chars") >= COPY_SHARE * F.col("all")) & (F.col("doc_id") != F.col("first_in"))).select("doc_id", "chars", "first_in")
    # A short text that a long one contains is no copy of it.
    links = links.join(most.select(F.col("doc_id").alias("first_in"), "all"), "first_in").where(F.col("chars") >= COPY_SHARE * F.col("all"))
    links = links.select(F.col("doc_id").alias("a"), F.col("first_in").alias("b"))
    return connected(links).select(F.col("node").alias("doc_id"), F.col("root").alias("group"))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line.

    Documents of which at least ``COPY_SHARE`` comes first in one other, and makes up as much of that one, are copies of it. Copies count as one
    document: all of them lose the same lines, and stay copies for a search for duplicate documents. Null and empty texts, and rows without a ``doc_id``, stay as they are.
    """
    lines = materialize(repeated_lines(docs).where("doc_id IS NOT NULL"))
    first = store(lines.where("kept AND n_lines > 1").select("class_id", F.col("doc_id").alias("first_in")))
    lines = lines.join(few(first), "class_id", "left").withColumn("first_in", F.coalesce("first_in", "doc_id"))
    copies = store(_copies(lines))
    first_in = copies.select(F.col("doc_id").alias("first_in"), F.col("group").alias("first_group"))
    repeated = lines.where("n_lines > 1").join(few(copies), "doc_id", "left").join(few(first_in), "first_in", "left")
    repeated = repeated.withColumn("own", F.coalesce("first_group", "first_in") == F.coalesce("group", "doc_id"))
    by_class = repeated.groupBy("doc_id", "class_id").agg(F.sort_array(F.collect_set("line_no")).alias("places"), F.first("own").alias("own"))
    dropped = F.when(F.col("own"), F.expr("slice(places, 2, size(places))")).otherwise(F.col("places"))
    by_doc = by_class.groupBy("doc_id").agg(F.sort_array(F.flatten(F.collect_list(dropped))).alias("dropped")).where("size(dropped) > 0")
    # One character for each line up to the last dropped one, 1 if it is dropped: long texts need no search per line.
    marks = F.transform("dropped", lambda line, i: F.concat(F.repeat(F.lit("0"), line - F.coalesce(F.get("dropped", i - 1), F.lit(-1)) - 1), F.lit("1")))
    by_doc = materialize(by_doc.select("doc_id", F.array_join(marks, "").cast("binary").alias("_dropped")))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: F.substring("_dropped", i + 1, F.lit(1)) != F.lit(b"1")), "\n")
    held = by_doc.select(F.sum(F.length("_dropped") + 16)).first()[0] or 0
    by_doc = F.broadcast(by_doc) if held <= BROADCAST_BYTES else by_doc
    return docs.join(by_doc, "doc_id", "left").withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(left)).select(docs.columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document with its class of equal or nearly equal lines."""
    return repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
