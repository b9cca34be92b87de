"""Benchmark passages in documents, verbatim or paraphrased, by latent semantic retrieval.

The benchmark's passages are indexed in the space of their leading singular
vectors, found by a randomised decomposition of their TF-IDF matrix; document
frequencies come from the whole corpus. Every document is cut into overlapping
windows, which are projected into the same space and compared with all passages.
Close pairs are then checked word by word: the longest common subsequence with
the item must cover most of it, or half of it and its answer (the last of its less common words).

Every word has a weight, however common: copies of a passage in many documents make
its words common, and the passage must still be found.

Only words of the benchmark matter for a match, so that the model's size depends
on the benchmark alone. A large benchmark is searched in blocks of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.llm.frames import read_table
from gpumeter.llm.wordhash import words

#: Benchmark items searched for in one pass over the documents.
BLOCK_ITEMS = 2_000

#: Words of an indexed passage at most, and of the documents' windows; windows start half a window apart, so that one holds each passage whole.
PASSAGE_WORDS, WINDOW_WORDS = 48, 96

#: Dimensions of the latent space, and passes that sharpen it.
DIMENSIONS, POWER_STEPS = 96, 2

#: Least share of a passage's vector that a window compared word by word holds. Other words of the window don't lower it, as they would a cosine.
LEAST_HELD = 0.35

#: Least share of an item's words, in order, in a leaked copy and in a paraphrase with the same answer.
VERBATIM, PARAPHRASE = 0.8, 0.5

#: Last words of an item, out of the less common half of its words, that count as its answer, and the share of them that must be there.
ANSWER_WORDS, ANSWER_SHARE = 6, 0.6


@dataclass
class Vocabulary:
    """The distinct words of a block of items: sorted hashes, and a table that rules out most other words quickly."""

    hashes: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Vocabulary:
        seen = np.zeros(1 << 22, bool)
        seen[(hashes >> np.uint64(42)).astype(np.int64)] = True
        return cls(np.unique(hashes), seen)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of the words that are here, and their numbers."""
        at = np.flatnonzero(self.seen[(hashes >> np.uint64(42)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        found = self.hashes[term] == hashes[at]
        return at[found], term[found]


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """Number of documents with each word of the vocabulary, and of all documents."""
    n_terms = len(vocabulary.hashes)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for w in words(batch.column("text")):
                at, term = vocabulary.find(w.hash)
                counts[:-1] += np.bincount(np.unique(w.row[at] * n_terms + term) % n_terms, minlength=n_terms)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["term", "n"])

    out = np.zeros(n_terms + 1, np.int64)
    for r in docs.select("text").mapInArrow(task, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r["term"]] = r["n"]
    return out[:-1], int(out[-1])


def latent_space(spark: SparkSession, passages: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Leading right singular vectors (terms by dimensions) of the passages' TF-IDF matrix.

    ``passages`` has the word numbers of each. Tasks multiply their passages with
    a random start and send back sums by word; repeating this turns the start
    towards the leading directions.
    """
    size = min(DIMENSIONS, len(passages))
    basis = np.random.default_rng(11).standard_normal((len(idf), size)).astype(np.float32)
    rows = spark.createDataFrame([(p.tolist(),) for p in passages], "terms array<bigint>").repartition(spark.sparkContext.defaultParallelism)

    def multiply(basis: np.ndarray) -> np.ndarray:
        weighted = basis * idf[:, None]

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for terms in batch.column("terms").to_pylist():
                    row = weighted[terms].sum(axis=0)
                    for t in terms:
                        sums[t] = sums.get(t, 0) + idf[t] * row
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float32()))], names=["term", "row"])

        out = np.zeros_like(basis)
        sums = rows.mapInArrow(task, "term bigint, row array<float>").toArrow()
        values = sums["row"].combine_chunks().flatten().to_numpy().reshape(-1, basis.shape[1])
        np.add.at(out, sums["term"].to_numpy(), values)
        return out

    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(multiply(basis))[0]
    return basis


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two arrays of hashes, with one bit for each word of ``item``."""
    places: dict[int, int] = {}
    for i, h in enumerate(item.tolist()):
        places[h] = places.get(h, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for h in text[np.isin(text, item)].tolist():
        shared = row & places[h]
        row = ((row + shared) | (row - shared)) & full
    return len(item) - row.bit_count()


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``begin`` up to its ``end``, and the position of the range that each comes from."""
    size = end - begin
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size), owner


@dataclass
class Terms:
    """The word numbers of several texts, one after the other."""

    terms: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Terms:
        return cls(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))

    def share_in(self, text: np.ndarray, seen: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Share of the words of each ``text`` that row ``place`` of ``seen`` (places by words) has."""
        at, pair = _ranges(self.ends[text], self.ends[text + 1])
        found = np.bincount(pair, seen[place[pair], self.terms[at]], len(text))
        return found / (self.ends[text + 1] - self.ends[text])


@dataclass
class Index:
    """All that is needed to find a block of items in a document."""

    items: list[int]
    item_words: list[np.ndarray]
    item_terms: Terms
    answers: list[np.ndarray]
    answer_terms: Terms
    vocabulary: Vocabulary
    weighted: np.ndarray
    """Latent vector of each word, times its inverse document frequency."""
    passages: np.ndarray
    """Vectors of the passages over their squared lengths, one column each: times a window's vector, the share that it holds."""
    passage_item: np.ndarray

    def search(self, row: np.ndarray, hashes: np.ndarray, n_rows: int) -> Iterator[tuple[int, int, float]]:
        """Row, item position and overlap of every leak in a group of texts."""
        starts = np.searchsorted(row, np.arange(n_rows + 1))
        at, term = self.vocabulary.find(hashes)
        all_at, all_terms, margin = at, term, max(map(len, self.item_words))
        # A word lies in the window that starts in its half, and in the one before.
        half = WINDOW_WORDS // 2
        place = at - starts[row[at]]
        stride = int(np.diff(starts).max(initial=0)) // half + 2
        window = np.concatenate([row[at] * stride + place // half + 1, row[at] * stride + place // half])
        order = np.argsort(window, kind="stable")
        window, term = window[order], np.concatenate([term, term])[order]
        # One word alone is no passage.
        alone = np.diff(window, prepend=-1) != 0
        alone &= np.append(alone[1:], True)
        window, term = window[~alone], term[~alone]
        first = np.flatnonzero(np.diff(window, prepend=-1))
        for i in range(0, len(first), 512):
            group = first[i : i + 512]
            end = first[i + 512] if i + 512 < len(first) else len(window)
            vectors = np.add.reduceat(self.weighted[term[group[0] : end]], group - group[0])
            hit, passage = np.nonzero(vectors @ self.passages >= LEAST_HELD)
            hit, item = np.divmod(np.unique(hit * len(self.items) + self.passage_item[passage]), len(self.items))
            # Words that are missing altogether are missing from the common subsequences too.
            r, begin = window[group] // stride, (window[group] % stride - 1) * half
            around = [np.maximum(starts[r], starts[r] + begin - margin), np.minimum(starts[r + 1], starts[r] + begin + WINDOW_WORDS + margin)]
            near, place = _ranges(*np.searchsorted(all_at, around))
            seen = np.zeros((len(group), len(self.vocabulary.hashes)), bool)
            seen[place, all_terms[near]] = True
            share = self.item_terms.share_in(item, seen, hit)
            some = share >= PARAPHRASE
            hit, item, share = hit[some], item[some], share[some]
            some = (share >= VERBATIM) | (self.answer_terms.share_in(item, seen, hit) >= ANSWER_SHARE)
            for r, begin, item in zip(r[hit[some]].tolist(), begin[hit[some]].tolist(), item[some].tolist(), strict=True):
                own = self.item_words[item]
                near = slice(max(starts[r], starts[r] + begin - len(own)), min(starts[r + 1], starts[r] + begin + WINDOW_WORDS + len(own)))
                overlap = common_subsequence(own, hashes[near]) / len(own)
                answer = self.answers[item]
                if overlap >= VERBATIM or overlap >= PARAPHRASE and common_subsequence(answer, hashes[near]) >= ANSWER_SHARE * len(answer):
                    yield r, item, overlap


def build_index(spark: SparkSession, docs: DataFrame, items: pa.Table) -> Index | None:
    """Index a block of benchmark items (``item_id``, ``text``); null if none has a word."""
    ids, texts = [], []
    column = items["text"].combine_chunks()
    for w in words(column):
        for i, own in enumerate(np.split(w.hash, np.searchsorted(w.row, np.arange(1, w.n_rows)))):
            if len(own):
                ids.append(items["item_id"][w.first + i].as_py())
                texts.append(own)
    if not texts:
        return None
    vocabulary = Vocabulary.of(np.concatenate(texts))
    counts, n_docs = document_frequencies(docs, vocabulary)
    idf = (np.log((1 + n_docs) / (1 + counts)) + 1).astype(np.float32)
    passages, owner = [], []
    for item, own in enumerate(texts):
        terms = vocabulary.find(own)[1]
        for part in np.array_split(terms, -(-len(terms) // PASSAGE_WORDS)):
            passages.append(part)
            owner.append(item)
    weighted = latent_space(spark, passages, idf) * idf[:, None]
    vectors = np.array([weighted[p].sum(axis=0) for p in passages])
    vectors /= np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-9)
    terms = [vocabulary.find(own)[1] for own in texts]
    answers = [t[idf[t] >= np.median(idf[t])][-ANSWER_WORDS:] for t in terms]
    return Index(ids, texts, Terms.of(terms), [vocabulary.hashes[a] for a in answers], Terms.of(answers), vocabulary, weighted, vectors.T.copy(), np.array(owner))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``overlap`` (share of the item's words found in order) of every leak.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Null and empty texts on either side match nothing; repeated
    documents and items are all reported.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = docs.select("doc_id", F.lit(0).cast("bigint").alias("item_id"), F.lit(0.0).alias("overlap")).schema
    benchmark = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL")
    n_blocks = -(-benchmark.count() // BLOCK_ITEMS)
    found = spark.createDataFrame([], schema)
    for block in range(n_blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        index = build_index(spark, docs, items)
        if index:
            found = found.unionByName(_search(docs, spark.sparkContext.broadcast(index), schema))
    return found


def _search(docs: DataFrame, index, schema) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches:
            best: dict[tuple[int, int], float] = {}
            for w in words(batch.column("text")):
                for r, item, overlap in own.search(w.row, w.hash, w.n_rows):
                    best[w.first + r, item] = max(overlap, best.get((w.first + r, item), 0.0))
            docs_hit = batch.column("doc_id").take(pa.array([r for r, _ in best], pa.int64()))
            yield pa.RecordBatch.from_arrays([docs_hit, pa.array([own.items[i] for _, i in best], pa.int64()), pa.array(list(best.values()), pa.float64())], names=["doc_id", "item_id", "overlap"])

    return docs.mapInArrow(task, schema)


def remove_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without a ``doc_id`` stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
