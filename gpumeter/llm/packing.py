"""Packing documents into training sequences of one length, related documents together.

Documents become token ids, and each goes to a shard of bounded size, with others that
share a rare trait of their vocabulary. A shard holds an inverted index of its documents.
A sequence starts with a seed document; the unused documents that BM25 ranks highest for
the seed's most telling ids fill it up. The last one is cut where the sequence ends, and
its rest is the next seed. So only the last sequence of a shard can have room left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, compress
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gpumeter.llm import tokens
from gpumeter.llm.frames import read_table
from gpumeter.llm.wordhash import mix
from gpumeter.sources.store import new_location

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Ids in a full sequence.
LENGTH = 2048

#: Id after each document.
END = 1

#: Ids of an average shard: large enough that one sequence with room left hardly counts.
SHARD_IDS = 1_000_000

#: Traits of the vocabulary by which documents are dealt to shards.
TRAITS = 4096

#: Ids of a seed that are looked up in the index, the most telling ones.
QUERY_IDS = 50

#: Saturation of repeated ids and weight of a document's length in BM25.
K1, B = 1.2, 0.75

#: How some tokenizers that ignore case split words.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Words of letters that stay letters, one for one, in lower case.
LETTERS = "^ [A-Za-zÀ-ÖØ-öø-įı-ɏ]+$"

#: Words of letters that are encoded as one text.
JOINED_WORDS = 1000

_PIECES = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def vocabulary(definition: str) -> tokens.Vocabulary:
    """The vocabulary of a tokenizer given as JSON; workers keep it between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)

    def encode(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    return tokens.Vocabulary(_joined(tokenizer, suffix, encode) if suffix and encodes_parts(definition) else encode)


def _joined(tokenizer: Tokenizer, suffix: str, encode: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], list[list[int]]]:
    """``encode`` for a tokenizer that splits words by ``WORD_PARTS`` and marks the last id of each with ``suffix``.

    Words of letters only are encoded many at a time, as one text, which takes a third of the time.
    They need no splitting but at spaces, and the marked ids tell where each ends.
    """
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    by_spaces = Tokenizer(tokenizer.model)
    by_spaces.normalizer = normalizers.Lowercase()
    by_spaces.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True

    def encode_joined(words: list[str]) -> list[list[int]]:
        plain = pc.match_substring_regex(pa.array(words, pa.large_string()), LETTERS).to_pylist()
        letters = list(compress(words, plain))
        texts = ["".join(letters[i : i + JOINED_WORDS]) for i in range(0, len(letters), JOINED_WORDS)]
        ids = list(chain.from_iterable(e.ids for e in by_spaces.encode_batch_fast(texts, add_special_tokens=False)))
        ends = (np.flatnonzero(last[np.array(ids, np.int64)]) + 1).tolist()
        if len(ends) != len(letters):
            # The vocabulary lacks some letters, and leaves them out.
            return encode(words)
        joined = map(ids.__getitem__, map(slice, [0, *ends], ends))
        others = iter(encode([w for w, p in zip(words, plain, strict=True) if not p]))
        return [next(joined if p else others) for p in plain]

    return encode_joined


def encodes_parts(definition: str) -> bool:
    """Whether a tokenizer given as JSON ignores case and splits words by ``WORD_PARTS``, but for special tokens like ``<|end|>``."""
    found = json.loads(definition)
    normalizer, splitter = found.get("normalizer") or {}, found.get("pre_tokenizer") or {}
    steps = [step["type"] for step in normalizer.get("normalizers", [])]
    first = splitter.get("pretokenizers", [{}])[0]
    by_parts = first.get("pattern") == {"Regex": WORD_PARTS} and first.get("behavior") == "Removed" and first.get("invert") is True
    return steps == ["NFC", "Replace", "Lowercase"] and by_parts and all("<|" in t["content"] and " " not in t["content"] for t in found["added_tokens"])


def tokenize(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` (16 bits each, ``END`` last), their number ``n`` and the document's ``trait``."""

    parts = encodes_parts(definition)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, own, ((ids, at),) in tokens.encode(batch.column("text"), vocabulary(definition), parts=parts):
                ids = np.insert(ids, at[1:], END).astype(np.uint16)
                at = at + np.arange(len(at))
                # The id with the least hash: documents with much vocabulary in common often share it.
                least = np.minimum.reduceat(mix(ids.astype(np.uint64) + np.uint64(1)), at[:-1])
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(2 * at), pa.py_buffer(ids)])
                columns = [batch.column("doc_id").slice(first, len(own)), packed.cast(pa.binary()), pa.array(np.diff(at)), pa.array((mix(least) % np.uint64(TRAITS)).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n", "trait"])

    schema = docs.select("doc_id", F.lit(b"").alias("ids"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("trait")).schema
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(task, schema)


def _sharded(encoded: DataFrame) -> DataFrame:
    """``encoded`` with a ``shard`` of about ``SHARD_IDS`` ids each.

    Traits lie one after the other on a line as long as all ids together, and documents lie
    at random within their trait; the line is cut into equal parts. A trait that a third of all documents share is thus spread over many shards.
    """
    line = Window.orderBy("trait")
    traits = encoded.groupBy("trait").agg(F.sum("n").alias("size"))
    traits = traits.select("trait", "size", (F.sum("size").over(line) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy()).alias("all"))
    place = F.pmod(F.xxhash64("ids", "doc_id", F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30)
    shards = F.greatest(F.round(F.col("all") / SHARD_IDS), F.lit(1))
    shard = F.floor((F.col("before") + place * F.col("size")) / F.col("all") * shards)
    return encoded.join(F.broadcast(traits), "trait").select("doc_id", "ids", shard.alias("shard"))


class _Index:
    """Inverted index of the documents of one shard, with the BM25 weight of each posting."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray):
        sizes = np.diff(ends, prepend=0)
        keys = np.sort((ids.astype(np.uint64) << np.uint64(32)) | np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes))
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        times = np.diff(first, append=len(keys))
        term = (keys[first] >> np.uint64(32)).astype(np.int64)
        self.docs = (keys[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.starts = np.searchsorted(term, np.arange(1 << 16 | 1))
        held = np.diff(self.starts)
        self.rarity = np.log1p((len(sizes) - held + 0.5) / (held + 0.5))
        length = sizes[self.docs] / sizes.mean()
        self.weights = self.rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length))

    def scores(self, seed: np.ndarray, n_docs: int) -> np.ndarray:
        own = np.flatnonzero(np.bincount(seed))
        own = own[np.argsort(-self.rarity[own], kind="stable")[:QUERY_IDS]]
        at = np.concatenate([np.arange(self.starts[i], self.starts[i + 1]) for i in own])
        return np.bincount(self.docs[at], self.weights[at], n_docs)


def _sequences(ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Document, start and length of each piece, with its sequence and its place there."""
    index, n_docs = _Index(ids, ends), len(ends)
    starts = ends - np.diff(ends, prepend=0)
    unused = np.ones(n_docs, bool)
    sequence, room = 0, LENGTH
    scores = np.zeros(n_docs)
    for _ in range(n_docs):
        doc = int(np.argmax(np.where(unused, scores, -1.0)))
        unused[doc] = False
        at, size = 0, int(ends[doc] - starts[doc])
        if room == LENGTH:
            scores = index.scores(ids[starts[doc] : ends[doc]], n_docs)
        while at < size:
            length = min(room, size - at)
            yield doc, at, length, sequence, LENGTH - room
            at, room = at + length, room - length
            if not room:
                sequence, room = sequence + 1, LENGTH
                if at < size:
                    scores = index.scores(ids[starts[doc] + at : ends[doc]], n_docs)


def _pack(shard: pa.Table) -> pa.Table:
    packed = shard.column("ids").combine_chunks()
    ids = np.frombuffer(b"".join(packed.to_pylist()), np.uint16)
    ends = np.cumsum([len(x.as_buffer()) // 2 for x in packed])
    doc, start, length, sequence, offset = np.array(list(_sequences(ids, ends)), np.int64).T
    wide, first = ids.astype("<u4"), ends[doc] - np.diff(ends, prepend=0)[doc] + start
    pieces = pa.array([wide[a:b].tobytes() for a, b in zip(first, first + length, strict=True)], pa.binary())
    number = (shard.column("shard")[0].as_py() << 32) + sequence
    columns = [shard.column("doc_id").take(pa.array(doc)), start, length, pieces, np.diff(ends, prepend=0)[doc], number, offset]
    return pa.table(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) in sequences of at most ``LENGTH`` ids.

    ``tokenizer`` is the path of a tokenizer's JSON file with at most 65,536 ids. Each row
    of ``docs`` is one document, also if its id is null or repeated; null and empty texts
    have the end's id only. An empty table has no pieces. Columns: ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``ids`` (little-endian, 32 bits each), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the sequence's ids before the piece).
    """
    spark = docs.sparkSession
    path = new_location(spark, "token-ids")
    tokenize(docs, Path(tokenizer).read_text(encoding="utf-8")).write.parquet(path)
    shards = _sharded(spark.read.parquet(path))
    return shards.groupBy("shard").applyInArrow(_pack, _PIECES.format(docs.schema["doc_id"].dataType.simpleString()))


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences, with a checksum of each piece's ids.

    ``tokenizer`` defaults to the lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = pack(read_table(spark, tables_dir, "documents"), tokenizer)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
