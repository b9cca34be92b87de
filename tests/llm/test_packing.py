"""Packed sequences hold each document's ids exactly once, without gaps."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gpumeter.llm import packing, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TOPICS = ["river water bank fish boat", "price market trade bank loan", "star planet orbit moon light"]


def texts(n: int) -> list[str | None]:
    """Made up for the test: short and long texts on a few topics, and odd ones."""
    rng = np.random.default_rng(3)
    plain = [" ".join(rng.choice(TOPICS[i % 3].split(), 1 + i * 7 % 90)) for i in range(n)]
    return [None, "", " \n ", "copy of a text", "copy of a text", "É 東京 's <|endoftext|>\nI'LL", "word " * 9000, *plain]


@pytest.mark.parametrize("shard_ids", [packing.SHARD_IDS, 3000])
def test_every_id_once(spark, monkeypatch, shard_ids):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "SHARD_IDS", shard_ids)
    rows = list(enumerate(texts(200)))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, shard int").repartition(4)
    found = packing.pack(docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in rows:
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        held = sorted(pieces[i])
        assert [x for _, ids, _, _ in held for x in ids] == wanted
        assert [start for start, *_ in held] == np.cumsum([0, *(len(ids) for _, ids, _, _ in held)]).tolist()[:-1]
        assert all(n == len(wanted) and length == len(ids) for _, ids, n, length in held)
    for held in sequences.values():
        assert [at for at, _ in sorted(held)] == np.cumsum([0, *(n for _, n in sorted(held))]).tolist()[:-1]
    lengths = [sum(n for _, n in held) for held in sequences.values()]
    assert max(lengths) <= packing.LENGTH
    assert sum(n < packing.LENGTH for n in lengths) <= max(1, round(sum(lengths) / shard_ids))


def test_parts_of_words_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    # Made up for the test: characters that combine, change with case, or end a word, in any order.
    signs = ["a", "S", "s", "T", "ll", "'", "5", "42", "!", "-", " ", "\n", "\t", "é", "É", "İ", "×", "\u0301", "\u0331", "H", "=", "\u0338", "東", "ſ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"]
    rng = np.random.default_rng(5)
    made_up = ["".join(rng.choice(signs, rng.integers(12))) for _ in range(20_000)]
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    assert packing.encodes_parts(definition)
    found = []
    for _, own, ((ids, at),) in tokens.encode(pa.array(made_up), packing.vocabulary(definition), parts=True):
        found += [ids[at[i] : at[i + 1]].tolist() for i in range(len(own))]
    assert found == [e.ids for e in Tokenizer.from_file(TOKENIZER).encode_batch(made_up, add_special_tokens=False)]


def test_words_in_other_case_and_next_to_signs_are_encoded_once():
    asked = []
    vocabulary = tokens.Vocabulary(lambda words: asked.extend(words) or [[1] for _ in words])
    list(tokens.encode(pa.array(["one One, (ONE) one\none! one2"]), vocabulary, parts=True))
    assert sorted(asked) == [" (", " one", "!", ")", ",", "2", "one"]


def test_words_of_letters_are_encoded_as_one_text():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    asked = []
    words = [" one", " Été", "!", " it's", " İ", " x", "'s", " <|endoftext|>", " ×", "5", " ǅ", " unbelievably"]
    tokenizer = Tokenizer.from_str(definition)
    encode = packing._joined(tokenizer, "</w>", lambda found: asked.extend(found) or [e.ids for e in tokenizer.encode_batch(found, add_special_tokens=False)])
    assert encode(words) == [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert asked == ["!", " it's", " İ", "'s", " <|endoftext|>", " ×", "5"]


def test_related_documents_share_sequences(spark):
    docs = spark.createDataFrame(list(enumerate(texts(400)[7:])), "doc_id long, text string")
    topics = defaultdict(list)
    for r in packing.pack(docs, TOKENIZER).collect():
        topics[r["sequence_id"]].append((r["doc_id"] % 3, r["length"]))
    most = [max(sum(n for t, n in held if t == topic) for topic in range(3)) for held in topics.values()]
    assert sum(most) > 0.8 * sum(n for held in topics.values() for _, n in held)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (5, None)], "doc_id long, text string")
    assert sorted(r["doc_tokens"] for r in packing.pack(docs, TOKENIZER).collect()) == [1, 3, 3]
    assert packing.pack(docs.where("doc_id = 9"), TOKENIZER).count() == 0
