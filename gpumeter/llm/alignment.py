"""Alignment of two tokenizers over a corpus: which ids stand for the same stretches of text.

Where tokens of both tokenizers end at the same byte, a text is cut into groups; all ids
of one side are linked to all of the other within a group. How many documents hold a pair
linked is counted outside memory: workers write pair-document records as sorted, compressed
runs, dealt by the first side's id. Tasks merge the runs of one part through a heap and
count each pair on the way. Records are sorted by the first side, so each of its ids brings
its pairs, and their highest count, together. Then the runs are read once more, and each
record adds its pair's count to its document.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gpumeter.llm import tokens
from gpumeter.llm.frames import read_table
from gpumeter.session import materialize
from gpumeter.sources.store import new_location

#: Parts by the first side's id, a power of two.
PARTS = 16

#: Records that one task merges, about; larger parts are divided by document.
TASK_RECORDS = 4_000_000

#: Ids of both sides have so many bits.
_BITS = 16

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class Side:
    """One tokenizer: its vocabulary, and the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.vocabulary = tokens.Vocabulary(encode)
        self.sizes = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def spelled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of ``ids`` one after the other, and where each id ends."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())], ends


@cache
def byte_level(definition: str) -> Side:
    """A byte-level tokenizer, given as JSON. Its special tokens count as plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters stand for their own byte, those from U+0100 on for the others, in order.
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = [b""] * tokenizer.get_vocab_size()
    for piece, i in json.loads(definition)["model"]["vocab"].items():
        pieces[i] = bytes(byte[c] for c in piece)
    return Side(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], pieces)


@cache
def sentence_pieces(model: bytes) -> Side:
    """A sentencepiece model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        plain = b"" if processor.is_control(i) or processor.is_unknown(i) else piece.replace(_SPACE, " ").encode()
        pieces.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else plain)

    def encode(words: list[str]) -> list[list[int]]:
        found = processor.encode([w.removeprefix(" ") for w in words], num_threads=1)
        # Words after a line break have no space of their own, so that the one put before them goes.
        return [ids if w.startswith(" ") else ids[1:] for w, ids in zip(words, found, strict=True)]

    return Side(encode, pieces)


def _kept(texts: pa.Array, sides: list[tuple[Side, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which texts are more than a space and spelled exactly by the ids of both sides."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    starts = ends - np.diff(ends, prepend=0)
    offset = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offset : offset + ends[-1]]
    kept = ends - starts > 1
    for side, ids, at in sides:
        spelled, ended = side.spelled(ids)
        ended = np.concatenate([[0], ended])[at]
        if len(spelled) == len(data) and (ended[1:] == ends).all():
            wrong = np.concatenate([[0], np.cumsum(spelled != data)])
            kept &= wrong[ends] == wrong[starts]
        else:
            kept &= [spelled[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(ended, ended[1:], starts, ends, strict=False)]
    return kept


def _distinct(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, and the sum of ``times`` of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


_NUMBERS = [str(i).encode() for i in range(1 << _BITS)]
_DIGITS = np.frombuffer(b"".join(n.ljust(6, b"0") for n in _NUMBERS), np.uint8).reshape(-1, 6)
_N_DIGITS = np.array([len(n) for n in _NUMBERS])


def _written(ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``a1,a2|b1;a3|b2,b3;`` for all groups, and where each group ends.

    ``place`` is twice an id's group, and one more on the second side.
    """
    order = np.argsort(place, kind="stable")
    ids, place = ids[order], place[order]
    last = np.concatenate([place[1:] != place[:-1], [True]])[: len(place)]
    size = _N_DIGITS[ids]
    text = _DIGITS[ids]
    text[np.arange(len(ids)), size] = np.where(~last, ord(","), np.where(place % 2 == 0, ord("|"), ord(";")))
    return text[np.arange(6) <= size[:, None]], np.cumsum(size + 1)[last & (place % 2 == 1)]


class Aligned:
    """Groups and links of consecutive texts that the ids of both sides spell, or that have no ids."""

    def __init__(self, sides: list[tuple[Side, np.ndarray, np.ndarray]]):
        (a, self.a, self.at_a), (b, self.b, self.at_b) = sides
        end_a, end_b = np.cumsum(a.sizes[self.a]), np.cumsum(b.sizes[self.b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        self.group_a, self.group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        #: Number of the first group of each text, and the end.
        self.groups = np.searchsorted(common, np.concatenate([[0], end_a])[self.at_a], "right")

    def digests(self) -> list[str]:
        text, ends = _written(np.concatenate([self.a, self.b]), np.concatenate([2 * self.group_a, 2 * self.group_b + 1]))
        at, text = np.concatenate([[0], ends])[self.groups], text.tobytes()
        return [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(at[:-1], at[1:], strict=True)]

    def n_links(self) -> np.ndarray:
        links = np.bincount(self.group_a, minlength=self.groups[-1]) * np.bincount(self.group_b, minlength=self.groups[-1])
        return np.diff(np.concatenate([[0], np.cumsum(links)])[self.groups])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that each text links, as sorted records, and how often it does."""
        # Equal ids of a group are counted before they meet the other side.
        (a, n_a), (b, n_b) = (_distinct((g << _BITS) | ids, np.ones(len(ids), np.int64)) for g, ids in ((self.group_a, self.a), (self.group_b, self.b)))
        group = a >> _BITS
        held = np.bincount(b >> _BITS, minlength=self.groups[-1])
        size = held[group]
        left = np.repeat(np.arange(len(a)), size)
        right = np.arange(len(left)) + np.repeat((np.cumsum(held) - held)[group] - np.cumsum(size) + size, size)
        row = np.searchsorted(self.groups, group[left], "right") - 1
        a, b = a[left] & (1 << _BITS) - 1, b[right] & (1 << _BITS) - 1
        return _distinct(_record(a, b, row), n_a[left] * n_b[right])


def _record(a: np.ndarray, b: np.ndarray, row: np.ndarray) -> np.ndarray:
    """One number for a pair and a row: the part of ``a`` first, then the rest of ``a``, ``b`` and the row."""
    side = (a % PARTS) * ((1 << _BITS) // PARTS) + a // PARTS
    return (side.astype(np.uint64) << np.uint64(48)) | (b.astype(np.uint64) << np.uint64(32)) | row.astype(np.uint64)


def _compressed(values: np.ndarray) -> bytes:
    """Sorted or small numbers, as zstd of the bytes of their differences: all lowest bytes, then the next ones."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _values(run: pa.Scalar) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(run.as_buffer()), np.uint8)
    return np.cumsum(np.ascontiguousarray(raw.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


_FOUND = "doc_id {}, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, part int, records long, pairs binary, times binary"


def _align(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Every document's numbers (``part`` is null), and runs of records whose rows count from ``row``."""
    names = [c.split()[0] for c in _FOUND.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_side, second_side = byte_level(definition), sentence_pieces(model)
        for batch in batches:
            for first, texts, found in tokens.encode(batch.column("text"), first_side.vocabulary, second_side.vocabulary):
                sides = [(side, *ids) for side, ids in zip((first_side, second_side), found, strict=True)]
                kept = _kept(texts, sides)
                sides = [(side, ids[np.repeat(kept, np.diff(at))], np.concatenate([[0], np.cumsum(np.diff(at) * kept)])) for side, ids, at in sides]
                own = Aligned(sides)
                numbers = [np.diff(own.at_a), np.diff(own.at_b), np.diff(own.groups), own.n_links()]
                rows = batch.column("row").slice(first, len(texts))
                none = [pa.nulls(len(texts), t) for t in (pa.int32(), pa.int64(), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), rows, *map(pa.array, numbers), pa.array(own.digests(), pa.string()), *none], names=names)
                pairs, times = own.pairs()
                cuts = np.searchsorted(pairs, np.arange(PARTS + 1, dtype=np.uint64)[:-1] << np.uint64(60))
                runs = [(i, len(p), _compressed(p), _compressed(t.astype(np.uint64))) for i, (p, t) in enumerate(zip(np.split(pairs, cuts[1:]), np.split(times, cuts[1:]), strict=True)) if len(p)]
                if runs:
                    part, records, pairs, times = zip(*runs, strict=True)
                    none = [pa.nulls(len(runs), t) for t in (batch.column("doc_id").type, *[pa.int64()] * 4, pa.string())]
                    yield pa.RecordBatch.from_arrays(
                        [none[0], pa.array([rows[0].as_py()] * len(runs)), *none[1:], pa.array(part, pa.int32()), pa.array(records, pa.int64()), pa.array(pairs, pa.binary()), pa.array(times, pa.binary())],
                        names=names,
                    )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(task, _FOUND.format(docs.schema["doc_id"].dataType.simpleString()))


def _count(runs: pa.Table) -> pa.Table:
    """How many documents of the ``runs`` hold each pair."""

    def counted(run: pa.Scalar) -> Iterator[tuple[int, int]]:
        pair = _values(run) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
        return zip(pair[first].tolist(), np.diff(first, append=len(pair)).tolist(), strict=True)

    merged = heapq.merge(*map(counted, runs.column("pairs")))
    pairs = [(pair, sum(n for _, n in same)) for pair, same in groupby(merged, key=itemgetter(0))]
    pair, n = np.array(pairs, np.int64).reshape(-1, 2).T
    keys = [pa.array(np.full(len(pair), runs.column(c)[0].as_py(), t)) for c, t in (("part", np.int32), ("slice", np.int64))]
    return pa.table([*keys, pair, n], names=["part", "slice", "pair", "n"])


def _contribute(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the pairs of the ``runs`` add to each document."""
    counts = counts.sort_by("pair")
    pair, total, best = (counts.column(c).to_numpy() for c in ("pair", "total", "best"))
    found = []
    for first, run, times in zip(*(runs.column(c) for c in ("row", "pairs", "times")), strict=True):
        records, times = _values(run), _values(times).astype(np.int64)
        at = np.searchsorted(pair, (records >> np.uint64(32)).astype(np.int64))
        row = (records & np.uint64(0xFFFFFFFF)).astype(np.int64)
        sums = np.zeros((2, row.max() + 1), np.int64)
        np.add.at(sums[0], row, np.where(total[at] == best[at], times, 0))
        np.add.at(sums[1], row, times * total[at])
        used = np.flatnonzero(sums[1])
        found.append(pa.table([used + first.as_py(), *sums[:, used]], names=["row", "n_best", "count_sum"]))
    return pa.concat_tables(found)


def align(docs: DataFrame, byte_tokenizer: str | Path, piece_model: str | Path) -> DataFrame:
    """How two tokenizers divide every row of ``docs`` (``doc_id``, ``text``), and how usual its links are.

    ``byte_tokenizer`` is the JSON file of a byte-level tokenizer, ``piece_model`` a
    sentencepiece model that puts a space before texts; both have at most 65,536 ids. Both encode the text after a space. Columns: ``doc_id``, ``n_a`` and ``n_b`` (ids of
    each), ``n_groups``, ``n_links``, ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``), ``n_best``
    (links whose pair no other pair of the first id surpasses in the number of documents)
    and ``count_sum`` (of the pairs' documents over all links). Null and empty texts, and
    those that a tokenizer doesn't spell exactly, have zeros and an empty digest. Rows with
    the same id, or none, are documents of their own.
    """
    spark = docs.sparkSession
    path = new_location(spark, "aligned-tokens")
    _align(docs, Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes()).write.parquet(path)
    found = spark.read.parquet(path)

    parts = found.where("part IS NOT NULL").groupBy("part").agg(F.ceil(F.sum("records") / TASK_RECORDS).alias("slices"))
    runs = found.where("part IS NOT NULL").join(F.broadcast(parts), "part").select("part", F.pmod(F.xxhash64("row"), "slices").alias("slice"), "row", "pairs", "times")
    held = runs.select("part", "slice", "pairs").groupBy("part", "slice").applyInArrow(_count, "part int, slice long, pair long, n long")
    held = materialize(held)
    counts = held.groupBy("pair").agg(F.sum("n").alias("total"))
    counts = counts.withColumn("best", F.max("total").over(Window.partitionBy(F.shiftrightunsigned("pair", _BITS))))
    counts = held.select("part", "slice", "pair").join(counts, "pair")
    added = runs.groupBy("part", "slice").cogroup(counts.groupBy("part", "slice")).applyInArrow(_contribute, "row long, n_best long, count_sum long")
    added = added.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    numbers = found.where("part IS NULL").select("doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    none = F.lit(0).cast("long")
    return numbers.join(added, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
    )


def document_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's alignment between the byte-level and the sentencepiece tokenizer in the folder ``tokenizers``.

    The folder defaults to the one that ``TOKENIZER_DIR`` names.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    return align(read_table(spark, tables_dir, "documents"), folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model")
