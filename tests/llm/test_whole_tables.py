"""Registered results of corpus operators against plain Python versions, with odd, empty and very long texts."""

import itertools
import random
import re
from collections import Counter

from gpumeter.llm import neardup, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_of_a_stored_table(spark, scratch):
    """Texts are made up from few words, so that lines and passages repeat."""
    rng = random.Random(12)
    parts = ["ka", "lo", "é😀", "#", "<b>", " ", " ", " ", "\n", "\t", "\x0b", " ", "one two three four five six seven eight nine ", "same line\n"]
    texts = [None, "", " \n\t", *("".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(300))]
    texts += [" ".join(f"w{rng.randrange(10**6)}" for _ in range(200_000)), texts[9]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id: r for r in quality.document_quality(spark, scratch).collect()}
    assert {i: tuple(r[c] for c in columns) for i, r in got.items()} == {i: _measures(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in got.values())

    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert quality.document_quality(spark, f"{scratch}/none").count() == 0


def test_near_copies_inside_a_large_group_of_looser_texts(spark):
    """Hundreds of texts share about two thirds of their passages; only some pairs among them are near copies."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]

    def changed(words, times):
        words = list(words)
        for place in rng.sample(range(len(words)), times):
            words[place] = f"v{rng.randrange(10**6)}"
        return words

    loose = [changed(base, 6) for _ in range(500)]
    texts = loose + [changed(words, 2) for words in loose[::10]]
    passages = [{tuple(t[i : i + 5]) for i in range(196)} for t in texts]
    near = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if len(passages[a] & passages[b]) >= 0.8 * len(passages[a] | passages[b])]
    assert len(near) >= 50
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in neardup.classify(docs).collect()}
    assert [pair for pair in near if classes[pair[0]] != classes[pair[1]]] == []
    assert len(set(classes.values())) > 300
