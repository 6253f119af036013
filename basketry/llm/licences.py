"""Licence notices in documents, found by a trained classifier of paragraphs.

Notices of each licence family, with words left out and amid the usual words of the corpus, train
a logistic regression over word n-grams.  Half of all paragraphs of the corpus are the examples of
the class "no licence", and the probability that a notice must reach is set on the other half, which
the training has not seen.  What the classifier finds must also share enough word pairs with a
known notice of the same family.

General wordings and licences without a family of their own train the class of unknown licences.
Paragraphs that are surely notices, but of no confirmed family, belong to it.  How sure that must
be is set on notices of families that were left out of the training.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual wordings of notices by licence family, named by SPDX identifier.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This software is distributed under the Apache 2.0 license.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Released under the GNU General Public License, version 2.",
        "Licensed under the GPL v3.",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the LGPL v3.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the AGPL v3.",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0": (
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work, CC0 1.0 "
        "Universal Public Domain Dedication.",
    ),
}

# Usual wordings that name no licence, or one outside these families.
UNKNOWN_LICENCE = "unknown"
OTHER_NOTICES = (
    "All rights reserved.",
    "Copyright (c) the authors. All rights reserved.",
    "Licensed under the terms in the LICENSE file.",
    "See the LICENSE file for license terms.",
    "Use of this software is subject to the terms of the license agreement.",
    "This software is proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    "No part of this publication may be reproduced or distributed without the prior written permission of the publisher.",
    "Reproduction is authorised provided the source is acknowledged.",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
    "Released under the ISC License.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This program is made available under the terms of the Eclipse Public License 2.0.",
    "This is free and unencumbered software released into the public domain.",
)
NO_LICENCE = "none"
WORDINGS = NOTICES | {UNKNOWN_LICENCE: OTHER_NOTICES}

# All paragraphs without a licence together weigh at most as much as so many examples, so that notices
# keep their weight in a large corpus.
BACKGROUND_WEIGHT = 4000
VARIANTS = 30

# Groups of families that are left out of the training in turn, and the share of their notices that
# must still be recognised as notices.
LEFT_OUT_GROUPS = 3
LEFT_OUT_RECALL = 0.9

# Capitals become small letters and punctuation becomes spaces; every byte keeps its place.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 or b == 10 else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    return text.encode().translate(_PLAIN).split()


def ngrams(words: list[bytes], longest: int = 3) -> set[bytes]:
    return {b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)}


def _pairs(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:]))


KNOWN_PAIRS = [(family, _pairs(plain_words(t))) for family, notices in WORDINGS.items() for t in notices]
_FAMILIES_WITH = Counter(p for f in WORDINGS for p in set().union(*(known for family, known in KNOWN_PAIRS if family == f)))

ALL_PAIRS = frozenset(_FAMILIES_WITH)
_FEWEST_PAIRS = min(len(known) for _, known in KNOWN_PAIRS)

# Word pairs such as "licensed under", which one sentence may use once for several licences.
SHARED_PAIRS = frozenset(p for p, families in _FAMILIES_WITH.items() if families >= 3)


def _runs(pairs: list[tuple[bytes, bytes]], known: set[tuple[bytes, bytes]]) -> Iterator[tuple[int, int]]:
    """Start and end of the runs in which new pairs of a notice outnumber all others by most."""
    i = 0
    while i < len(pairs):
        seen, ahead, most, end = set(), 0, 0, i + 1
        for j in range(i, len(pairs)):
            new = pairs[j] in known and pairs[j] not in seen
            seen.add(pairs[j])
            ahead += 1 if new else -1
            if ahead <= 0:
                break
            if ahead > most:
                most, end = ahead, j + 1
        if most:
            yield i, end
        i = end


def _wordings(words: list[bytes], overlap: float) -> list[tuple[int, int, str]]:
    """First word, end and family of known wordings that share no word, in order; fuller ones go first."""
    pairs, found = list(zip(words, words[1:])), []
    own = set(pairs)
    for family, known in KNOWN_PAIRS:
        if len(own & known) >= overlap * len(known):
            for start, end in _runs(pairs, known):
                shared = known.intersection(pairs[start:end])
                names_it = any(_FAMILIES_WITH[p] == 1 for p in shared)
                if names_it and len(shared | (known & own & SHARED_PAIRS)) >= overlap * len(known):
                    found.append((-len(shared), end - start, start, end + 1, family))
    taken, kept = bytearray(len(words)), []
    for _, _, start, end, family in sorted(found):
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            kept.append((start, end, family))
    return sorted(kept)


@dataclass(frozen=True)
class LicenceModel:
    """Weights of each n-gram by family (the last two are unknown and none), and words of which a notice has one.

    ``threshold`` is the probability from which a family counts, ``notice_threshold`` that from which
    a paragraph is a notice at all.
    """

    families: tuple[str, ...]
    weights: dict[bytes, np.ndarray]
    bias: np.ndarray
    signs: frozenset[bytes]
    threshold: float = 0.5
    notice_threshold: float = 0.5
    overlap: float = 0.6

    def probabilities(self, words: list[bytes]) -> np.ndarray:
        logits = sum((self.weights[g] for g in ngrams(words) if g in self.weights), self.bias)
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def overlap_with_notice(self, family: str, pairs: set[tuple[bytes, bytes]]) -> float:
        """Largest share of a notice's word pairs that are among ``pairs``."""
        return max(len(pairs & known) / len(known) for name, known in KNOWN_PAIRS if name == family)

    def _parts(self, paragraph: bytes) -> Iterator[tuple[int, int]]:
        """Start and end (bytes) of the parts of a paragraph that hold wordings of one family each.

        It is cut at the last line break between two wordings, or else where the second begins.
        """
        places = [m.span() for m in re.finditer(rb"\S+", paragraph.translate(_PLAIN))]
        wordings = _wordings([paragraph[a:b].translate(_PLAIN) for a, b in places], self.overlap)
        begin = 0
        for (_, end, family), (start, _, following) in zip(wordings, wordings[1:]):
            if family != following:
                line_break = paragraph.rfind(b"\n", places[end - 1][1], places[start][0])
                cut = places[start][0] if line_break < 0 else line_break
                yield begin, len(paragraph[:cut].rstrip())
                begin = cut if line_break < 0 else cut + 1
        yield begin, len(paragraph)

    def scan(self, text: str) -> Iterator[tuple[int, int, str, float, float]]:
        """Start, end (code points), family, probability and overlap of every notice.

        Lines in a row that each hold a sign of a notice are one paragraph, so wrapped notices
        stay whole.  A paragraph with wordings of several families is cut between them.  An unknown
        licence comes with the probability that the part is a notice.
        """
        raw = text.encode()
        at, begin, end = 0, -1, 0
        for line in [*raw.translate(_PLAIN).split(b"\n"), b""]:
            if not self.signs.isdisjoint(line.split()):
                begin, end = (at if begin < 0 else begin), at + len(line)
            elif begin >= 0:
                common = _pairs(raw[begin:end].translate(_PLAIN).split()) & SHARED_PAIRS
                for first, last in self._parts(raw[begin:end]):
                    part = raw[begin + first:begin + last]
                    words = part.translate(_PLAIN).split()
                    chances = self.probabilities(words)
                    best, is_notice = int(chances[:-2].argmax()), 1 - float(chances[-1])
                    shared = self.overlap_with_notice(self.families[best], _pairs(words) | common)
                    confirmed = chances[best] >= self.threshold and shared >= self.overlap
                    if confirmed or is_notice >= self.notice_threshold:
                        start = len(raw[:begin + first].decode())
                        family, chance = (self.families[best], float(chances[best])) if confirmed else (UNKNOWN_LICENCE, is_notice)
                        yield start, start + len(part.decode()), family, chance, shared
                begin = -1
            at += len(line) + 1


def _background(text: str) -> Iterator[tuple[int, list[bytes], frozenset[tuple[bytes, bytes]]]]:
    """Each paragraph that resembles no known notice: its half, its words, and its word pairs that notices have.

    Half 0 trains and half 1 sets the thresholds.  Equal paragraphs are in the same half."""
    for line in text.encode().translate(_PLAIN).split(b"\n"):
        if words := line.split():
            own = ALL_PAIRS.intersection(zip(words, words[1:])) if len(words) > 1 else frozenset()
            if 2 * len(own) < _FEWEST_PAIRS or all(len(own & known) < 0.5 * len(known) for _, known in KNOWN_PAIRS):
                yield crc32(line) & 1, words, own


def _background_counts(docs: DataFrame, text_col: str, grams: list[bytes],
                       keys: Callable[[int, list[int]], Iterable[tuple[int, ...]]]) -> DataFrame:
    """How often (``n``) all paragraphs of ``docs`` have each ``key``.

    ``keys`` gives the keys of one paragraph from its half and the positions in ``grams`` of its n-grams."""
    place = {tuple(g.split()): i for i, g in enumerate(grams)}
    single, triple = frozenset(g[0] for g in place if len(g) == 1), frozenset(g for g in place if len(g) == 3)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                for half, words, pairs in _background(text.as_py() or ""):
                    found = [place[w,] for w in single.intersection(words)] + [place[p] for p in pairs if p in place]
                    if len(pairs) > 1 or any(a == b for a, b in pairs):  # three words of a notice in a row hold pairs of it
                        found += [place[g] for g in triple.intersection(zip(words, words[1:], words[2:]))]
                    counts.update(keys(half, sorted(found)))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.list_(pa.int32())), pa.array(counts.values(), pa.int64())],
                                             names=["key", "n"])

    return docs.select(text_col).mapInArrow(count, "key array<int>, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _highest_chances(held_out: DataFrame, model: LicenceModel, names: list[bytes], share: float) -> tuple[float, float]:
    """What ``share`` of the paragraphs do not exceed: the chance of their likeliest family, and that of being a notice.

    Chances are rounded up to four decimals, so few distinct ones are counted."""
    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array([model.weights[g] for g in names]).reshape(len(names), len(model.families))
        for batch in batches:
            logits = np.array([weights[np.array(key[1:], int)].sum(axis=0) for key in batch.column(0).to_pylist()]).reshape(-1, len(model.bias)) + model.bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            for kind, chance in enumerate((odds[:, :-2].max(axis=1), 1 - odds[:, -1])):
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(odds), pa.int32()), pa.array(np.ceil(chance * 1e4) / 1e4),
                                                  batch.column(1)], names=["kind", "chance", "n"])

    rows = (held_out.mapInArrow(chances, "kind int, chance double, n long").groupBy("kind", "chance")
            .agg(F.sum("n").alias("n")).orderBy("chance").collect())
    highest = [0.0, 0.0]
    for kind in (0, 1):
        counts = [(r["chance"], r["n"]) for r in rows if r["kind"] == kind]
        if counts:
            upto = np.cumsum([n for _, n in counts])
            highest[kind] = counts[int(np.searchsorted(upto, share * upto[-1]))][0]
    return highest[0], highest[1]


def fit_licence_model(spark: SparkSession, docs: DataFrame, text_col: str = "text", seed: int = 7) -> LicenceModel:
    """Train on the known notices against all paragraphs of ``docs``.

    Paragraphs that hold the same n-grams of notices are one example, weighted by their number."""
    rng = random.Random(seed)
    grams = sorted({g for family in WORDINGS.values() for t in family for g in ngrams(plain_words(t))})
    counted = _background_counts(docs, text_col, grams, lambda half, found: [] if half else [(), *((i,) for i in found)]).collect()
    common = {r["key"][0]: r["n"] for r in counted if r["key"]}
    paragraphs = sum(r["n"] for r in counted if not r["key"])
    often = max(2, paragraphs // 500)
    usual = {g: common.get(i, 0) / max(1, paragraphs) for i, g in enumerate(grams) if common.get(i, 0) < often}
    names = list(usual)
    column = {g: i for i, g in enumerate(names)}
    signs = frozenset(g for g in names if b" " not in g and not g.isdigit())
    background = _background_counts(docs, text_col, names, lambda half, found: [(half, *found)]).checkpoint()

    families = (*WORDINGS, NO_LICENCE)
    examples = [] if paragraphs else [(NO_LICENCE, Vectors.sparse(len(names), {}))]
    for family, notices in WORDINGS.items():
        for notice in map(plain_words, notices):
            for variant in range(VARIANTS):
                own = ngrams([w for w in notice if rng.random() > 0.01 * (variant % 10)])
                # Every other notice stands amid other words, which hold each n-gram as often as the corpus does.
                examples.append((family, Vectors.dense([1.0 if g in own else usual[g] for g in names]) if variant % 2
                                 else Vectors.sparse(len(names), {column[g]: 1.0 for g in own if g in column})))

    size = len(names)
    vector = F.udf(lambda key: Vectors.sparse(size, key[1:], [1.0] * (len(key) - 1)), VectorUDT())
    prose = background.where(F.col("key")[0] == 0).select(
        F.lit(float(families.index(NO_LICENCE))).alias("label"), vector("key").alias("features"),
        (F.col("n") * min(1.0, BACKGROUND_WEIGHT / max(1, paragraphs))).alias("weight"))

    def trained(left_out: tuple[str, ...] = ()) -> LicenceModel:
        rows = [(float(families.index(family)), features, 1.0) for family, features in examples if family not in left_out]
        fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, standardization=False, weightCol="weight").fit(
            spark.createDataFrame(rows, ["label", "features", "weight"]).unionByName(prose))
        matrix = fitted.coefficientMatrix.toArray()
        return LicenceModel(families, {g: matrix[:, i] for g, i in column.items()}, fitted.interceptVector.toArray(), signs)

    unseen = []
    for group in range(LEFT_OUT_GROUPS):
        left_out = tuple(NOTICES)[group::LEFT_OUT_GROUPS]
        others = trained(left_out)
        unseen += [1 - others.probabilities(plain_words(t))[-1] for family in left_out for t in NOTICES[family]]

    model = trained()
    unlikely, unlike_notice = _highest_chances(background.where(F.col("key")[0] == 1), model, names, 0.999)
    return replace(model, threshold=float(np.clip(unlikely, 0.5, 0.9)),
                   notice_threshold=float(max(unlike_notice, np.quantile(unseen, 1 - LEFT_OUT_RECALL))))


def scan_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice: ``id_col``, ``start`` and ``end`` (code points), ``licence``,
    ``probability`` and ``overlap`` with the nearest wording of the likeliest family.

    Notices of no known family have the licence ``unknown``.

    Whole texts are read.  Null and empty texts and an empty table give no row; repeated rows each
    give their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                for notice in shared.value.scan(text.as_py() or ""):
                    rows.append(row)
                    found.append(notice)
            columns = list(zip(*found)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["id", "start", "end", "licence", "probability", "overlap"])

    result = docs.select(id_col, text_col).mapInArrow(
        scan, f"id {id_type}, start long, end long, licence string, probability double, overlap double")
    return result.withColumnRenamed("id", id_col)
