"""Stages of the corpus pipeline on documents without an id."""

import random

import corpus_pipeline

RNG = random.Random(4)


def _text(n):
    return " ".join("".join(RNG.choice(["ka", "lo", "mi", "ter", "son", "vel"]) for _ in range(4)) for _ in range(n))


def test_documents_without_id_are_rejected_too(spark, scratch):
    item, text, other = _text(20), _text(80), _text(80)
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"{_text(50)} {item}"), (None, text), (7, text), (None, other), (None, other), (None, "12 !?")]
    docs = spark.createDataFrame([(i, t, "aa", "s") for i, t in rows], "doc_id bigint, text string, lang string, source string")

    def left(stage):
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns
        return sorted((r.doc_id or 0, r.text) for r in found.collect())

    every = sorted((i or 0, t) for i, t in rows)
    assert left(corpus_pipeline.without_benchmark) == [r for r in every if item not in r[1]]
    assert left(corpus_pipeline.without_near_duplicates) == sorted([(0, rows[0][1]), (7, text), (0, other), (0, "12 !?")])
    assert (0, "12 !?") not in left(corpus_pipeline.known_language)


def test_repeated_lines_go_but_copies_stay_copies(spark, scratch):
    footer, body, other = _text(12), [_text(15) for _ in range(10)], [_text(15) for _ in range(10)]
    near = [line[:-1] + "x" for line in body[:1]] + body[1:]
    texts = ["\n".join([footer, *other]), "\n".join([*body, footer]), "\n".join([*body, footer]), "\n".join([*near, footer]), None, "", "\n".join([other[0], _text(40)])]
    docs = spark.createDataFrame([(i if i != 2 else None, t, "aa", "s") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string").coalesce(1)
    found = corpus_pipeline.without_repeated_lines(spark, docs, scratch)
    assert found.columns == docs.columns
    got = {r.doc_id: r.text for r in found.collect()}
    assert got[0] == texts[0] and got[4] is None and got[5] == ""
    assert got[1] == got[None] == "\n".join(body) and got[3] == "\n".join(near)
    assert got[6] == texts[6].split("\n")[1]


def test_whole_run(spark, scratch):
    """Five stages in a row on a small corpus made up for the test."""
    item, letters = _text(20), {"aa": "abcde", "bb": "éèàçù"}
    rows = [(i, " ".join("".join(RNG.choice(letters[lang]) for _ in range(6)) for _ in range(60)), lang, "st"[i % 2]) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100, rows[0][1], "aa", "s"), (101, f"{rows[2][1]} {item}", "aa", "t"), (102, None, "aa", "s"), (103, "", None, None)]
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not kept & {100, 101, 102, 103} and len(kept) > 40
