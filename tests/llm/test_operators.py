"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gpumeter.llm import components, decontaminate, frames, langid, licenses, linededup, mixing, neardup, quality, secrets, toxicity, urlrules

RNG = random.Random(3)
SYLLABLES = ["ka", "lo", "mi", "ter", "son", "vel", "dar", "pin", "ro", "gus"]


def _word():
    return "".join(RNG.choice(SYLLABLES) for _ in range(RNG.randint(2, 4)))


def _text(n):
    return " ".join(_word() for _ in range(n))


def _docs(spark, texts):
    """Documents numbered from 0, with columns whose names clash with those the operators use."""
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, class_id string, node string")


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(spark):
    base = [_text(n) for n in (300, 60, 8, 3, 1)]
    texts = [*base, *base, None, "", " \n", "!!", _text(200)]
    for text in base[:2]:
        for edits in (1, 2, 4, 30):
            parts = text.split()
            for _ in range(edits):
                parts[RNG.randrange(len(parts))] = _word()
            texts.append(" ".join(parts))

    def bag(text):
        parts = re.findall(r"\w+", text.lower())
        return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))}

    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            b = texts[j]
            if a and b and re.search(r"\w", a) and re.search(r"\w", b) and len(bag(a) & bag(b)) >= 0.8 * len(bag(a) | bag(b)):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = _by_id(neardup.classify(_docs(spark, texts)))
    assert [got[i].class_id for i in range(len(texts))] == root
    assert [i for i in got if got[i].kept] == [i for i in got if root[i] == i]
    assert neardup.classify(_docs(spark, texts).limit(0)).count() == 0


def test_no_link_between_loose_copies_is_lost(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(104)]
    texts = []
    for _ in range(400):
        parts = list(base)
        for place in draw.sample(range(5, 99), draw.choice((2, 3, 4))):
            parts[place] = f"v{draw.randrange(3)}"
        texts.append(" ".join(parts))
    texts = list(dict.fromkeys(texts))
    bags = [{tuple(parts[i : i + 5]) for i in range(len(parts) - 4)} for parts in map(str.split, texts)]
    links = [(i, j) for i, a in enumerate(bags) for j, b in enumerate(bags[:i]) if len(a & b) >= 0.8 * len(a | b)]
    got = _by_id(neardup.classify(_docs(spark, texts)))
    assert len(links) > 100 and [(i, j) for i, j in links if got[i].class_id != got[j].class_id] == []


def test_classes_are_linked_by_their_rarest_shingles(spark):
    base = _text(120).split()
    texts = [" ".join(base), " ".join([*base[:-2], "x", "y"]), " ".join(base[:60]), _text(50)]
    docs = spark.createDataFrame([(i, str(i), t) for i, t in enumerate(texts)], "node bigint, digest string, text string")
    pairs = neardup._between_classes(docs.select("node", F.col("node").alias("root")), docs.select("node", "digest"), docs.select("digest", "text"))
    assert {tuple(sorted((r.node, r.leader))) for r in pairs.collect()} == {(0, 1)}


def _loose_copies(n, edits):
    """Texts made up from one: any two differ in about twice as many words as each from the first."""
    base, copies = _text(150).split(), []
    for _ in range(n):
        parts = list(base)
        for place in RNG.sample(range(0, 150, 6), edits):
            parts[place] = _text(1) + _text(1)
        copies.append(" ".join(parts))
    return [" ".join(base), *copies]


def test_loose_copies_are_not_all_paired(spark):
    texts = _loose_copies(200, 5)
    docs = spark.createDataFrame([(i, str(i), t) for i, t in enumerate(texts)], "node bigint, digest string, text string")
    pairs = neardup._between_classes(docs.select("node", F.col("node").alias("root")), docs.select("node", "digest"), docs.select("digest", "text"))
    assert pairs.count() < len(texts)


def test_text_with_most_in_common_leads(spark):
    texts = _loose_copies(60, 4)
    docs = spark.createDataFrame([(i, str(i), t) for i, t in enumerate(texts)], "node bigint, digest string, text string")
    members = docs.select("node", F.col("node").alias("root"))
    rarest = neardup._rarest(members, docs.select("node", "digest"), docs.select("digest", "text"))
    led = neardup._led_by_most_common(members, rarest).where("node <> leader").select("node", "leader").distinct().collect()
    assert {r.node for r in led if r.leader == 0} == set(range(1, len(texts)))


def test_connected_nodes_have_one_root(spark):
    """Nodes 1 and 2 are only linked through larger ones, and the nodes between them reach both."""
    edges = spark.createDataFrame([(3, 1), (10, 3), (20, 10), (20, 11), (11, 2), (7, 8), (9, 9)], "a bigint, b bigint")
    found = components.connected(edges).collect()
    assert sorted((r.node, r.root) for r in found) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7), (10, 1), (11, 1), (20, 1)]


def test_small_stored_tables_take_few_tasks(spark):
    table = frames.store(spark.range(0, 1000, 1, 50).select((F.col("id") % 300).alias("key")).distinct().repartition(64))
    assert frames.count_stored(table) == table.count() == 300
    assert table.rdd.getNumPartitions() == 2


def test_more_keys_than_a_broadcast_holds(spark, monkeypatch):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    keys = rows.where("id % 100 = 0").select("key")
    assert 200 <= frames.likely_with(rows, keys, "key").count() < 220
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    assert sorted(r.id for r in frames.with_keys(rows, keys, "key").collect()) == list(range(0, 20_000, 100))


def test_lines_match_edit_distance(spark):
    line = _text(8)
    lines = [line, line[:5] + "#" + line[6:], line + "!", line[1:], line[:9] + "zzz" + line[12:], "short", "shorx", _text(9)]
    texts = ["\n".join([lines[0], " ", lines[1]]), "\n".join(lines[2:6]), lines[0] + "\n" + lines[7], "shorx", None, ""]
    got = {(r.doc_id, r.line_no): r for r in linededup.repeated_lines(_docs(spark, texts)).collect()}
    near = {got[k].class_id for k in ((0, 0), (0, 2), (1, 0), (1, 1), (2, 0))}
    assert len(near) == 1 and len({r.class_id for r in got.values()}) == 5
    assert got[0, 0].kept and got[0, 0].n_lines == 5 and not got[1, 1].kept and got[1, 2].kept
    left = _by_id(linededup.remove_repeated(_docs(spark, texts)))
    assert left[2].text == lines[7] and left[3].text == "shorx" and left[4].text is None and len(left) == len(texts)


def test_many_variants_of_a_line_are_one_class(spark):
    line = _text(12)
    texts = [line[:20] + c + line[21:] for c in "abcdefghijklmnopqrstuvwxyz0123456789"] + [_text(12) for _ in range(40)]
    got = linededup.repeated_lines(_docs(spark, texts)).where("doc_id < 36")
    assert got.select("class_id").distinct().count() == 1


def test_rounds_of_similar_lines_add_no_parts(spark, monkeypatch):
    parts = []

    def stored(df):
        found = materialize(df)
        parts.append(found.rdd.getNumPartitions())
        return found

    materialize = linededup.materialize
    monkeypatch.setattr(linededup, "materialize", stored)
    # Longer lines take more rounds.
    texts = [_text(n) for n in (4, 8, 16, 32, 64)]
    lines = list(enumerate(text[:7] + c + text[8:] for text in texts for c in "12345"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        linededup.candidates(spark.createDataFrame(lines, "id bigint, line string"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(parts) > 8 and max(parts) <= 2


def test_repeated_lines_leave_all_but_copies(spark):
    shared, own, body = [_text(12) for _ in range(4)], _text(9), [_text(30) for _ in range(5)]
    copy = [*body[:4], body[4] + " " + _word()]
    texts = [*shared, "\n".join([*shared, own]), "\n".join([shared[0], *body]), "\n".join([shared[0], *copy]), "\n".join([own, own])]
    left = _by_id(linededup.remove_repeated(_docs(spark, texts)))
    assert [left[i].text for i in range(len(texts))] == [*shared, own, "\n".join(body), "\n".join(copy), ""]


def test_links_of_lines_are_all_counted(spark):
    line, other = _text(12), _text(9)
    lines = [line[:20] + c + line[21:] for c in "abcdefghijklmnopqrstuvwxyz0123456789"]
    lines += [line[:20] + c + line[21:] for c in ("", "ab", "bc", "zz", "#!")] + [lines[3][:40] + "#" + lines[3][41:], line[:-1], other, other + "a", other + "b", "a" + other, other[1:]]
    lines = list(dict.fromkeys(lines))

    def linked(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    got = _by_id(linededup.repeated_lines(_docs(spark, lines)))
    assert [got[i].n_links for i in range(len(lines))] == [sum(linked(a, b) for b in lines) for a in lines]


def test_leaks_verbatim_and_paraphrased(spark):
    items = [_text(n) for n in (20, 45, 100, 12)]
    words = items[1].split()
    paraphrase = " ".join(w for i, w in enumerate(words) if i % 4)
    texts = [_text(150) + " " + items[0].upper() + " " + _text(70), _text(300), _text(90) + " " + paraphrase, items[2], None, "", _text(5) + " " + items[3], items[0][: len(items[0]) // 4]]
    texts += [_text(100) for _ in range(60)]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id bigint, text string")
    found = decontaminate.find_leaks(_docs(spark, texts), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (2, 1), (3, 2), (6, 3)}
    assert decontaminate.find_leaks(_docs(spark, texts), bench.limit(0)).count() == 0


def test_leaks_of_items_whose_words_are_common(spark):
    everyday = sorted({_word() for _ in range(40)})[:16]
    items = [_text(20), " ".join(reversed(everyday))]
    texts = [f"{_text(60)} {' '.join(everyday)} {_text(60)}" for _ in range(60)]
    texts = [f"{text} {items[0]}" if i % 3 == 0 else text for i, text in enumerate(texts)]
    texts[1] += " " + items[1]
    found = decontaminate.find_leaks(_docs(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 0) for i in range(0, 60, 3)} | {(1, 1)}


def test_common_subsequence_matches_table(spark):
    import numpy as np

    for _ in range(50):
        a, b = ([RNG.randrange(6) for _ in range(RNG.randrange(1, 30))] for _ in "ab")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontaminate.common_subsequence(np.array(a), np.array(b)) == table[-1][-1]


def test_quality_measures(spark):
    part = _text(9)
    texts = [f"{part} {part} {_text(30)}", f"a b\n\n a b\na b\n{_text(30)}", "# | $$ word", None, "", " \t\n", _text(60), "ÜBER " * 30]
    got = _by_id(quality.measure(_docs(spark, texts)))
    assert [got[i].n_words for i in range(8)] == [48, 36, 4, 0, 0, 0, 60, 30]
    assert [got[i].n_repeat_words for i in range(8)] == [18, 0, 0, 0, 0, 0, 0, 30]
    assert got[1].n_dup_lines == 1 and got[2].n_symbols == 4 and got[2].word_chars == 8
    kept = quality.measure(_docs(spark, texts)).where(quality.passes("v1")).select("doc_id").collect()
    assert {r.doc_id for r in kept} == {1, 6}
    table = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(quality.measure(_docs(spark, texts)), "v1").collect()}
    assert table["few_words"][0] == 4 and table["repeated_passages"][0] == 2


def test_url_rules_match_scan_of_all_rules(spark):
    hosts, paths = ["com", "a.com", "b.a.com", "c.b.a.com", "ba.com", "org", "x.org", ""], ["", "/", "/e", "/en/", "/en/1", "/en/1/2", "/f"]
    rules = [("a.com", "/", "block"), ("com", "/en/", "allow"), ("b.a.com", "/en/1", "allow"), ("org", "/e", "block"), ("org", "/en/1/", "allow"), ("com", "/f", "block")]
    urls = [(h, p) for h in hosts for p in paths] * 2
    got = {(r.host, r.path): (r.rule, r.verdict) for r in urlrules.match(spark.createDataFrame(urls, "host string, path string"), spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for h, p in urls:
        fits = [(len(a + b), a + b, v) for a, b, v in rules if (h == a or h.endswith("." + a)) and p.startswith(b)]
        assert got.get((h, p)) == (max(fits)[1:] if fits else None)
    raw = ["HTTP://A.Com/En?x=/y", "a.com/x", None, "x://", "http://h#/a", "http://h/a/../b://c?d"]
    df = spark.createDataFrame([(u,) for u in raw], "url string").select(*urlrules.host_and_path(F.col("url")))
    assert [tuple(r) for r in df.collect()] == [("a.com", "/En"), ("", ""), ("", ""), ("", ""), ("h", ""), ("h", "/a/../b://c")]


def test_secrets(spark):
    # Credentials made up for the test.
    token = "9f8Kd02mXq7LpZ3vTn5RwYb1"
    texts = [f'é😀 Api_Key: "abc123" and password=x and secret=tok: abcdef {token}', "AKIA" + "A1B2" * 4 + " AKIASHORT " + "0123456789abcdef" * 2, None, "", "averyveryverylongwordwithoutanyspaces-in-it"]
    got = _by_id(secrets.find_secrets(_docs(spark, texts)))
    cut = lambda i, spans: [(s["kind"], texts[i][s["from"] : s["to"]]) for s in spans]
    assert cut(0, got[0].base) == [(0, 'Api_Key: "abc123')]
    assert cut(0, got[0].spans)[1:] == [(3, token)]
    assert cut(1, got[1].base) == [(1, "AKIA" + "A1B2" * 4), (2, "0123456789abcdef" * 2)]
    assert [got[i].spans for i in (2, 3, 4)] == [[], [], []]


def test_mix_reaches_targets(spark):
    rows = [(i, _text(RNG.choice([0, 3, 40, 400])), s) for i, s in enumerate([None, "a", "b", "b", "b", "c", "d"] * 40)]
    rows += [(None, "one two", "a"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix(docs).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(["a", "b", "c", "d", "e", None])}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert 0 <= r.copies <= 3 and r.target == pytest.approx(target[r.source])
        taken[r.source] += r.size * r.copies
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 25 for s in sizes)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_classifiers_on_unseen_texts(spark):
    insults = ["glorbo", "snarf"]  # Made-up insults for the test.
    texts = [_text(40) + (f" {RNG.choice(insults)}{RNG.choice(SYLLABLES)} " if i % 3 == 0 else " ") + _text(40) for i in range(600)]
    docs = _docs(spark, texts)
    train = docs.where("doc_id < 450").withColumn("label", (F.col("doc_id") % 3 == 0).cast("int"))
    scores = _by_id(toxicity.score(docs.union(_docs(spark, [None, ""]).withColumn("doc_id", F.col("doc_id") + 600)), toxicity.fit(train)))
    right = sum((scores[i].score >= 0.3) == (i % 3 == 0) for i in range(450, 600))
    assert right >= 145 and 0 <= scores[600].score < 0.5 and len(scores) == 602

    spoken = {"aa": "abcde", "bb": "defgh", "cc": "éèàçù"}
    texts = [(i, " ".join("".join(RNG.choice(spoken[k]) for _ in range(5)) for _ in range(12)), k) for i, k in enumerate(list(spoken) * 100)]
    df = spark.createDataFrame([*texts, (900, None, "aa"), (901, "12 !?", "aa"), (902, "abc", None)], "doc_id bigint, text string, lang string")
    found = _by_id(langid.predict(df, langid.fit(df.where("doc_id < 200"))))
    assert sum(found[i].lang_pred == k for i, _, k in texts[200:]) >= 98
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred in spoken
    assert {r.lang_pred for r in langid.predict(df, langid.fit(df.limit(0))).collect()} == {"und"}


def test_licenses(spark):
    texts = [_text(30) + "\nReleased under the MIT License.\n" + _text(20), "Licensed under CC BY-NC 4.0.", _text(50) + "\n" + _text(9), None, "", "the license of the word " + _text(20)]
    docs = _docs(spark, texts + [_text(40) for _ in range(60)])
    got = _by_id(licenses.find_licenses(docs, licenses.fit(docs)))
    assert [got[i].licenses for i in range(6)] == [["MIT"], ["CC BY-NC"], [], [], [], []]


def test_short_and_wrapped_license_notices(spark):
    notices = [
        "All rights reserved.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the Software), to deal",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License",
        "Licensed under\nCC BY-NC 4.0.",
        "Released under the MIT License.\nthe License",
    ]
    docs = _docs(spark, [f"{_text(30)}\n{notice}\n{_text(20)}" for notice in notices] + [_text(40) for _ in range(60)])
    got = _by_id(licenses.find_licenses(docs, licenses.fit(docs)))
    assert [got[i].licenses for i in range(7)] == [["Proprietary"], ["MIT"], ["BSD"], ["GPL"], ["CC BY-NC"], ["MIT"], []]
    assert [got[i].n_notices for i in range(7)] == [1, 1, 1, 1, 1, 1, 0]


def test_neighbouring_license_families(spark):
    notices = {
        "This work is licensed under the GNU Lesser General Public License.": ["LGPL"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL"],
        "This work is licensed under the GNU General Public License.": ["GPL"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC BY-NC-SA"],
        "Licensed under CC BY-ND 4.0.": ["CC BY-ND"],
        "Licensed under CC BY 4.0.": ["CC BY"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: Apache-2.0": ["Apache"],
        "SPDX-License-Identifier: Zlib": [],
        "MIT License": ["MIT"],
        "ISC License": ["ISC"],
        "CC0 1.0 Universal": ["CC0"],
    }
    docs = _docs(spark, [f"{_text(30)}\n{notice}\n{_text(20)}" for notice in notices] + [_text(40) for _ in range(60)])
    got = _by_id(licenses.find_licenses(docs, licenses.fit(docs)))
    assert {notice: got[i].licenses for i, notice in enumerate(notices)} == notices
    assert all(not got[i].licenses for i in range(len(notices), len(notices) + 60))


def test_secrets_equal_plain_version(spark):
    """Random texts made up for the test, with nulls, no ids and one very long text."""
    import re

    parts = ["password", "Token", "api_key", "SECRET", "=", ": ", " ", "'", "\n", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "é😀", "x", "abc123", "deadbeef" * 3]
    texts = [None, "", *("".join(RNG.choices(parts, k=RNG.randrange(60))) for _ in range(300)), "token=abcdef " * 20_000]

    def plain(text):
        spans = []
        for kind, (pattern, group, least) in enumerate(secrets.PATTERNS.values()):
            spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "", re.ASCII) if len(m.group(group)) >= least]
        return sorted(spans)

    docs = spark.createDataFrame([(i if i % 5 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    found = sorted(((r.doc_id, [tuple(s) for s in r.base]) for r in secrets.find_secrets(docs).collect()), key=key)
    assert found == sorted(((i if i % 5 else None, plain(t)) for i, t in enumerate(texts)), key=key)
