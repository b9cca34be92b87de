"""Near-duplicate documents by weighted MinHash signatures.

Documents are bags of five-word shingles. Their similarity is the weighted
Jaccard index: shared shingles, with repetitions, over all. Signatures come from
throwing hashed darts at each shingle's region (its weight by the unbounded axis
of ranks) and keeping the earliest dart for each coordinate; two documents agree
on a coordinate as often as they are similar. Only as many darts are thrown as
fill the coordinates, whatever the document's length.

Equal runs of coordinates put documents into the same bucket. Each bucket
compares its members with one of them, a different one in each bucket, and never
with each other, so that thousands of copies cost as many comparisons as there
are copies. Buckets that then still hold several classes are divided into finer
ones, where several bands must agree: members meet ever closer texts there, and
those of different classes are compared in the same way. Members of buckets that
held several classes are then searched for links between classes by their rarest
shingles: similar texts have one of those in common, so that no link is left out
because neither text was ever compared with the other. Texts with such a shingle are first
compared with the one that has most in common with all, which leaves few pairs to
the full search. Pairs are checked on their shingles before they link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gpumeter.llm.components import connected
from gpumeter.llm.frames import count_stored, few, read_table, store
from gpumeter.llm.wordhash import Words, mix, words
from gpumeter.session import materialize

SHINGLE_WORDS = 5

#: Least similarity of near-duplicates.
SIMILARITY = 0.8

#: Coordinates of a signature: bands, and coordinates in each. At the least similarity, 99.99% of pairs share a bucket.
BANDS, ROWS = 24, 5

#: Bands that must agree together in the finer buckets: one, and those so many places after it.
FINER = ((1,), (5,), (7,), (1, 2), (1, 2, 3), (1, 2, 3, 4, 5))

#: Pairs whose signatures differ in more coordinates are not checked further. Two bits are compared of each, so
#: 15% differ at the least similarity; this is 4 standard deviations more.
MOST_DIFFERING = 34


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each shingle; repeated ones differ by their count. Shorter texts are one shingle."""
    row, out = w.grams(*range(1, SHINGLE_WORDS))
    short = np.flatnonzero(np.bincount(w.row, minlength=w.n_rows)[w.row] < SHINGLE_WORDS)
    if len(short):
        first = np.flatnonzero(np.diff(w.row[short], prepend=-1))
        row = np.concatenate([row, w.row[short][first]])
        place = mix(w.hash[short] + np.arange(len(short), dtype=np.uint64) - np.repeat(first, np.diff(np.append(first, len(short)))).astype(np.uint64))
        out = np.concatenate([out, np.add.reduceat(place, first)])
    order = np.lexsort((out, row))
    row, out = row[order], out[order]
    start = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(out, prepend=np.uint64(0)) != 0) | (np.arange(len(out)) == 0))
    nth = np.arange(len(out)) - np.repeat(start, np.diff(np.append(start, len(out))))
    return row, np.where(nth > 0, mix(out + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), out)


def signatures(row: np.ndarray, elements: np.ndarray, n_rows: int) -> np.ndarray:
    """One signature for each row from its elements of weight 1; rows without elements get zeros.

    Darts hit an element at exponentially distributed distances along its ranks.
    Those below the row's horizon are thrown; if that leaves a coordinate
    empty, the horizon is doubled.
    """
    k = BANDS * ROWS
    out = np.zeros((n_rows, k), np.uint64)
    counts = np.bincount(row, minlength=n_rows)
    horizon = k * (np.log(k) + 3) / np.maximum(counts, 1)
    pending = counts > 0
    while pending.any():
        use = np.flatnonzero(pending[row])
        at, seed, rank = row[use], elements[use], np.zeros(len(use))
        hits, ranks, darts = [], [], []
        while len(at):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            inside = rank < horizon[at]
            at, seed, rank = at[inside], seed[inside], rank[inside]
            dart = mix(seed ^ np.uint64(0xA0761D6478BD642F))
            hits.append(at * k + (dart % np.uint64(k)).astype(np.int64))
            ranks.append(rank)
            darts.append(dart)
        hits, ranks, darts = map(np.concatenate, (hits, ranks, darts))
        order = np.argsort(-ranks, kind="stable")
        filled = np.zeros(n_rows * k, np.uint64)
        filled[hits[order]] = darts[order] | np.uint64(1)
        filled = filled.reshape(n_rows, k)
        full = pending & (filled != 0).all(axis=1)
        out[full] = filled[full]
        pending &= ~full
        horizon[pending] *= 2
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket hashes (64 bits each) and two bits of each coordinate; both null for texts without words.

    The first two numbers of ``marks`` hold one bit of each coordinate, half of them each, and the last two another.
    """
    places = np.uint64(1) << np.arange(BANDS * ROWS // 2, dtype=np.uint64)
    for batch in batches:
        bands, marks = [], []
        for w in words(batch.column("text")):
            found = signatures(*shingles(w), w.n_rows)
            some = found.any(axis=1)
            band = np.zeros((w.n_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                band = mix(band * np.uint64(0xD6E8FEB86659FD93) + found[:, i::ROWS])
            bits = np.stack([(found >> np.uint64(k)) & np.uint64(1) for k in (24, 25)], axis=1)
            mark = (bits.reshape(w.n_rows, 4, -1) * places).sum(axis=2, dtype=np.uint64)
            bands += [list(b) if s else None for b, s in zip(band.view(np.int64), some, strict=True)]
            marks += [list(m) if s else None for m, s in zip(mark.view(np.int64), some, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))], names=["digest", "bands", "marks"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for w in words(batch.column("text")):
            row, out = shingles(w)
            sets += [np.sort(s).tobytes() for s in np.split(out, np.searchsorted(row, np.arange(1, w.n_rows)))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a set, with the set's size."""
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            part = batch.slice(start, 100)
            sets = [np.frombuffer(x.as_buffer(), np.int64) for x in part.column("shingles")]
            sizes = np.array([len(x) for x in sets])
            node = np.repeat(part.column("node").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets))], names=["node", "size", "shingle"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose shingles are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(shared >= SIMILARITY * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _both_sides(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Pairs ``a``, ``b`` with column ``name`` of both nodes."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("node").alias(side), F.col(name).alias(f"{name}_{side}")), side)
    return pairs


def _led(members: DataFrame) -> DataFrame:
    """Members (``node``, ``root``, ``bucket``) of buckets with several ``root``s, with their bucket's ``leader`` and its ``led_root``.

    A bucket's hash decides which of its members leads it.
    """
    number = F.struct(F.col("node").bitwiseXOR(F.col("bucket")).alias("number"), F.col("root").alias("led_root"))
    leaders = members.groupBy("bucket").agg(F.min(number).alias("leader"), F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    found = members.join(few(store(leaders.select("bucket", "leader.*"))), "bucket")
    return found.withColumn("leader", F.col("number").bitwiseXOR(F.col("bucket"))).drop("number")


def _finer_buckets(steps: tuple[int, ...]) -> Column:
    """Buckets of texts that agree in a band and in those ``steps`` after it, one for each first band."""
    around = F.concat("bands", "bands")
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda first: F.xxhash64(*[F.element_at(around, first + k) for k in (0, *steps)]))


def _differing(a: str, b: str) -> Column:
    """Number of coordinates in which the marks of two signatures differ."""
    other = [F.col(a)[i].bitwiseXOR(F.col(b)[i]) for i in range(4)]
    return F.bit_count(other[0].bitwiseOR(other[2])) + F.bit_count(other[1].bitwiseOR(other[3]))


def _sets(asked: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the nodes in ``asked``."""
    asked = store(asked.select("node").distinct().join(nodes.select("node", "digest"), "node"))
    found = texts.join(few(asked), "digest").mapInArrow(_shingle_sets, "node bigint, shingles binary")
    return materialize(found.groupBy("node").agg(F.first("shingles").alias("shingles")))


def _similar_pairs(led: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of members of ``led`` and their leaders whose shingles are similar enough."""
    pairs = led.where("root <> led_root").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    pairs = store(_both_sides(pairs, nodes, "marks").where(_differing("marks_a", "marks_b") <= MOST_DIFFERING).select("a", "b"))
    sets = _sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, texts)
    return store(_both_sides(pairs, sets, "shingles").mapInArrow(_similar, "a bigint, b bigint"))


def _rarest(members: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The rarest shingles that ``members`` (``node``, ``root``) have in common with other classes.

    Each has its ``rank`` in its text, whose ``size`` is its number of shingles. Those of
    one class only come first, then rarer ones before others: the same order in all texts.
    Texts that share enough shingles share one of these, if each leaves out fewer than it must
    share. ``common`` tells how many members have a shingle of the text, on average.
    """
    each = _sets(members, nodes, texts).mapInArrow(_each_shingle, "node bigint, size bigint, shingle bigint")
    held = each.join(few(members), "node").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), (F.min("root") < F.max("root")).alias("shared"))
    ranked = each.join(few(store(held.where("n > 1"))), "shingle", "left").withColumn("n_shared", F.when(F.col("shared"), F.col("n")))
    order = Window.partitionBy("node").orderBy(F.col("n_shared").asc_nulls_first(), "shingle")
    ranked = ranked.withColumns({"rank": F.row_number().over(order), "common": F.avg(F.coalesce("n", F.lit(1))).over(Window.partitionBy("node"))})
    first = F.col("rank") <= F.col("size") - F.ceil(SIMILARITY * F.col("size") - 1e-6) + 1
    return store(ranked.where(F.col("n_shared").isNotNull() & first).select("shingle", "node", "size", "rank", "common"))


def _led_by_most_common(members: DataFrame, rarest: DataFrame) -> DataFrame:
    """``members`` with a shingle of ``rarest``, and as their leader the one of them that has most in common with all.

    In a large group of loose copies that is the text they were made from, or close to it,
    and most texts that are similar to any other are similar to this one.
    """
    keys = rarest.join(few(members), "node")
    middle = F.max(F.struct("common", F.col("node").alias("leader"), F.col("root").alias("led_root"))).alias("middle")
    leaders = keys.groupBy("shingle").agg(middle, F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return keys.join(few(store(leaders.select("shingle", "middle.leader", "middle.led_root"))), "shingle")


def _between_classes(members: DataFrame, nodes: DataFrame, texts: DataFrame, rarest: DataFrame | None = None) -> DataFrame:
    """All pairs of ``members`` (``node``, ``root``) of different classes that may be similar, as ``_led`` gives them.

    They are found by their ``_rarest`` shingles, which may come from a time when the classes
    were smaller. What two texts have before the first shingle in common is in one of them only,
    so its rank tells how similar they can be at most. Within the largest class of those with a
    shingle nothing is paired, so that thousands of copies stay cheap.
    """
    rarest = _rarest(members, nodes, texts) if rarest is None else rarest
    keys = store(rarest.join(few(members), "node"))
    by_class = keys.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = by_class.groupBy("shingle").agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    others = keys.join(largest, "shingle").where("root <> largest").select("shingle", "node", "root", "size", "rank")
    leaders = keys.select("shingle", *[F.col(name).alias(led) for name, led in (("node", "leader"), ("root", "led_root"), ("size", "led_size"), ("rank", "led_rank"))])
    both = (F.col("size") + F.col("led_size")) / (1 + SIMILARITY)
    enough_left = F.least(F.col("size") - F.col("rank"), F.col("led_size") - F.col("led_rank")) + 1 >= SIMILARITY * both - 1e-6
    few_apart = F.col("rank") + F.col("led_rank") - 2 <= (1 - SIMILARITY) * both + 1e-6
    return others.join(leaders, "shingle").where((F.col("root") != F.col("led_root")) & enough_left & few_apart)


def _rooted(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``members`` with the ``root`` of their class in ``classes``, or their own number if they are in none."""
    return members.join(few(classes), "node", "left").withColumn("root", F.coalesce("root", "node"))


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``node``, ``root``) after more ``links`` between nodes, in them or not."""
    for side in ("a", "b"):
        roots = few(classes).select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        links = links.join(roots, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    moved = store(connected(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))))
    above = few(moved).select(F.col("node").alias("root"), F.col("root").alias("above"))
    known = classes.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
    return known.unionByName(moved).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every distinct text of ``docs``: ``digest`` (MD5 of the text) and ``root``.

    Texts without a near-duplicate are left out, and so are texts without words.
    ``root`` is the same number for all texts of a class.
    """
    texts = docs.where("text IS NOT NULL").select(F.md5(F.col("text").cast("binary")).alias("digest"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(_sign, "digest string, bands array<bigint>, marks array<bigint>").where("bands IS NOT NULL")
    nodes = signed.groupBy("digest").agg(F.first("bands").alias("bands"), F.first("marks").alias("marks"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    led = store(_led(nodes.select("node", F.col("node").alias("root"), F.explode("bands").alias("bucket"))))
    classes = store(connected(_similar_pairs(led, nodes, texts)))

    # In buckets that still hold several classes, members may be similar to others than the leader.
    members = _rooted(led.select("node", "bucket"), classes)
    mixed = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("n > 2 AND low <> high")
    open_nodes = store(members.join(mixed.select("bucket"), "bucket").select("node", "root").distinct())
    if count_stored(open_nodes):
        rows = nodes.select("node", "bands").join(few(open_nodes), "node")
        finer = _led(rows.select("node", "root", F.explode(F.concat(*map(_finer_buckets, FINER))).alias("bucket")))
        classes = store(_joined(classes, _similar_pairs(finer, nodes, texts)))
        rest = store(_rooted(open_nodes.select("node"), classes))
        rarest = _rarest(rest, nodes, texts)
        classes = store(_joined(classes, _similar_pairs(_led_by_most_common(rest, rarest), nodes, texts)))
        rest = store(_rooted(open_nodes.select("node"), classes))
        classes = _joined(classes, _similar_pairs(_between_classes(rest, nodes, texts, rarest), nodes, texts))
    return classes.join(nodes.select("node", "digest"), "node").select("digest", "root")


def classify(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` of every row of ``docs`` (with ``doc_id`` and ``text``).

    ``class_id`` is the smallest ``doc_id`` among the exact and near copies of
    the row's text, and the document with that id is kept. Rows with a common
    ``doc_id`` are one document. Texts without words are never copies.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False))
    rows = materialize(docs.select("doc_id", F.when(has_words, F.md5(F.col("text").cast("binary"))).alias("digest")))
    texts = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    near = store(near_duplicates(docs).join(texts.select("digest", "first"), "digest"))
    classes = near.join(near.groupBy("root").agg(F.min("first").alias("class_id")), "root").select("digest", "class_id")
    copied = texts.where("n > 1").join(classes, "digest", "left_anti").select("digest", F.col("first").alias("class_id"))
    found = rows.join(classes.unionByName(copied), "digest", "left")
    class_id = F.when(F.col("class_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return found.select("doc_id", class_id.alias("class_id"), F.col("doc_id").eqNullSafe(class_id).alias("kept"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of its exact and near copies; one document of each class is kept."""
    return classify(read_table(spark, tables_dir, "documents"))
