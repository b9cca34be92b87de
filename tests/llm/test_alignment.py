"""Tokenizer alignment against a plain version that writes out every link."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from gpumeter.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

#: Made up for the test: texts that tokenizers tend to divide in unlike ways.
TEXTS = [
    None,
    "",
    " ",
    "the cat sat on the mat",
    "the cat sat on the mat",
    "  two  spaces \n\n and\tlines\nof text ",
    "Ünïcödé façade, naïve 東京 🎉🎉 x",
    "▁ a lower block that one side reads as a space",
    "<|endoftext|> is plain text </s> <s> <0x41>",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa 0123456789 " * 40,
    "\x00  wide　spaces here",
]


def plain(texts: list[str | None]) -> list[dict[str, object]]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a_bytes = alignment.byte_level(open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8").read())

    def spell_b(i: int) -> bytes:
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    rows, count = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_parts, b_parts = [a_bytes.spelled([i])[0].tobytes() for i in a], [spell_b(i) for i in b]
        if text and not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            a, b, a_parts, b_parts = [], [], [], []
        ends = []
        for parts in (a_parts, b_parts):
            at, own = 0, []
            for p in parts:
                own.append(at := at + len(p))
            ends.append(own)
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for i, e in zip(a, ends[0]) if low < e <= high], [i for i, e in zip(b, ends[1]) if low < e <= high]) for low, high in zip([0, *common], common)]
        links = Counter((i, j) for left, right in groups for i in left for j in right)
        count.update(links.keys())
        rows.append((a, b, groups, links))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [
        dict(
            zip(
                COLUMNS,
                [
                    len(a),
                    len(b),
                    len(groups),
                    links.total(),
                    sum(n for pair, n in links.items() if count[pair] == best[pair[0]]),
                    sum(n * count[pair] for pair, n in links.items()),
                    hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest() if groups else "",
                ],
            )
        )
        for a, b, groups, links in rows
    ]


@pytest.mark.parametrize("records", [alignment.TASK_RECORDS, 40])
def test_alignment_equals_plain_version(spark, monkeypatch, records):
    monkeypatch.setattr(alignment, "TASK_RECORDS", records)
    docs = spark.createDataFrame([(i if i % 4 else None, text, "more", i) for i, text in enumerate(TEXTS)], "doc_id long, text string, row string, part int").repartition(3)
    found = alignment.align(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").collect()

    def order(rows: list[tuple[object, ...]]) -> list[tuple[object, ...]]:
        return sorted(rows, key=str)

    wanted = [(i if i % 4 else None, *row.values()) for i, row in enumerate(plain(TEXTS))]
    assert order([(r["doc_id"], *(r[c] for c in COLUMNS)) for r in found]) == order(wanted)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").count() == 0
