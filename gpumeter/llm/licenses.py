"""Licence notices in documents, by a classifier trained on paragraphs.

A paragraph is a line. A logistic regression over word n-grams tells licence
families from each other and from ordinary text. It learns from altered copies of
each family's usual notices, and from paragraphs of the corpus itself that don't
speak of licences. A paragraph that it takes for a notice counts only if it also repeats
enough of a known one; where families share phrases, the notice that fits best decides. Consecutive lines that don't hold a notice each, but
look like parts of one, are read together, as notices are often wrapped.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpumeter.llm import ftrl
from gpumeter.llm.frames import bounded_sample, read_table
from gpumeter.llm.wordhash import Words, words

#: Usual notices of each licence family.
NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "CC BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC BY-NC-ND": ("Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "CC BY-NC-SA": ("Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "CC BY-ND": ("Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "CC BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0": ("Licensed under CC0 1.0.", "CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "ISC": (
        "Released under the ISC License.",
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-3.0",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": (
        "Released under the MIT License.",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"),
    "Proprietary": (
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced or distributed without prior written permission.",
    ),
}

#: Class of ordinary paragraphs.
UNKNOWN = "unknown"

#: Documents whose paragraphs stand for ordinary text at most, and altered copies of each notice.
TRAINING_DOCS, COPIES = 2_000, 60

SETTINGS = ftrl.Settings(bits=18, alpha=1.0, l1=0.5, l2=0.1, epochs=3)

#: Least probability that a paragraph is a notice, and least share of a notice's word pairs that the paragraph repeats.
LEAST_PROBABILITY, LEAST_SHARE = 0.5, 0.7


def _features(w: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Paragraph numbers and hashes of all words, word pairs and triples."""
    own = Words(w.first, w.last, w.paragraph, w.hash, w.stem, w.paragraph)
    return [(own.row, own.hash), own.grams(1), own.grams(1, 2)]


def _examples(column: pa.Array) -> Iterator[ftrl.Example]:
    for w in words(column):
        row, hashes = (np.concatenate(x) for x in zip(*[(w.row, w.hash), w.grams(1), w.grams(1, 2)], strict=True))
        row, bucket, _ = ftrl.distinct(row, ftrl.buckets(hashes, SETTINGS.bits), SETTINGS.bits)
        for own in np.split(bucket, np.searchsorted(row, np.arange(1, w.n_rows))):
            yield own, np.ones(len(own))


def _altered_notices() -> list[tuple[str, int]]:
    """Notices with a few words left out, and some among other words."""
    rng, out = random.Random(5), []
    for label, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            parts = notice.split()
            for i in range(COPIES):
                kept = [p for p in parts if i == 0 or rng.random() > 0.1]
                out.append((" ".join(kept), label))
    return out


def fit(docs: DataFrame) -> ftrl.Model:
    """Learn from the notices and from paragraphs of about ``TRAINING_DOCS`` of ``docs`` (``doc_id``, ``text``)."""
    sample = bounded_sample(docs, "doc_id", TRAINING_DOCS).select(F.explode(F.split("text", "\n")).alias("text"))
    ordinary = sample.where(~F.col("text").rlike("(?i)licen[cs]e|copyright|rights reserved|redistribut|permission")).withColumn("label", F.lit(0))
    notices = docs.sparkSession.createDataFrame(_altered_notices(), "text string, label int")
    return ftrl.train(ordinary.unionByName(notices), [UNKNOWN, *NOTICES], _examples, SETTINGS)


def _notice_pairs() -> list[list[np.ndarray]]:
    """Hashes of the word pairs of each family's notices."""
    return [[np.unique(w.grams(1)[1]) for notice in notices for w in words(pa.array([notice]))] for notices in NOTICES.values()]


def _best_notice(pairs: np.ndarray, notices: list[list[np.ndarray]]) -> tuple[float, int, int, int]:
    """The share and number of word pairs, the family and the place there of the notice that ``pairs`` repeat most of."""
    return max((np.isin(n, pairs).mean(), len(n), k, i) for k, family in enumerate(notices) for i, n in enumerate(family))


def _wrapped(w: Words, lines: np.ndarray, whole: np.ndarray, notices: list[list[np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Row and family (from 0) of every notice that is spread over neighbours among ``lines``, or the lines next to them.

    Lines that are ``whole`` notices take no part.
    """
    row = w.row[np.searchsorted(w.paragraph, lines)]
    for run in np.split(np.arange(len(lines)), np.flatnonzero((np.diff(lines) != 1) | (np.diff(row) != 0)) + 1):
        if not len(run):
            continue
        own = np.arange(*np.searchsorted(w.paragraph, [lines[run[0]] - 1, lines[run[-1]] + 2]))
        own = own[(w.row[own] == row[run[0]]) & ~np.isin(w.paragraph[own], whole)]
        pairs = Words(0, 1, w.row[own], w.hash[own], w.stem[own], w.paragraph[own]).grams(1)[1]
        while True:
            # Families share phrases: the notice that fits best takes its pairs from the others.
            share, _, family, notice = _best_notice(pairs, notices)
            if share < LEAST_SHARE:
                break
            yield int(row[run[0]]), family
            pairs = pairs[~np.isin(pairs, notices[family][notice])]


def find_licenses(docs: DataFrame, model: ftrl.Model) -> DataFrame:
    """``doc_id``, ``licenses`` (families in alphabetical order) and ``n_notices`` (their number) of every row.

    Null and empty texts have none.
    """
    families = sorted(NOTICES)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, notices = model.table(), _notice_pairs()
        for batch in batches:
            found: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for w in words(batch.column("text")):
                hits = []
                for paragraph, hashes in _features(w):
                    at = table[ftrl.buckets(hashes, model.bits)]
                    used = np.flatnonzero(at)
                    hits.append((paragraph[used] << 32) | (at[used] - 1))
                hits = np.unique(np.concatenate(hits))
                paragraph, at = np.unique(hits >> 32, return_inverse=True)
                sums = np.stack([np.bincount(at, model.weights[hits & 0xFFFFFFFF, k], len(paragraph)) for k in range(len(NOTICES))], axis=1)
                p = model.probabilities(sums)
                likely = p[:, 0] <= 1 - LEAST_PROBABILITY
                whole = np.zeros(len(paragraph), bool)
                for i in np.flatnonzero(likely):
                    own = slice(*np.searchsorted(w.paragraph, [paragraph[i], paragraph[i] + 1]))
                    pairs = Words(0, 1, w.row[own], w.hash[own], w.stem[own], w.paragraph[own]).grams(1)[1]
                    share, _, family, _ = _best_notice(pairs, notices)
                    if share >= LEAST_SHARE:
                        found[w.first + w.row[own][0]].append(model.classes[family + 1])
                        whole[i] = True
                maybe = (p.argmax(axis=1) > 0) & ~whole
                for row, family in _wrapped(w, paragraph[maybe], paragraph[whole], notices):
                    found[w.first + row].append(model.classes[family + 1])
            names = [[f for f in families if f in own] for own in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.list_(pa.string())), pa.array([len(x) for x in found], pa.int32())], names=["doc_id", "licenses", "n_notices"])

    schema = docs.select("doc_id", F.lit(None).cast("array<string>").alias("licenses"), F.lit(None).cast("int").alias("n_notices")).schema
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(task, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence families that its paragraphs name."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licenses(docs, fit(docs))
