"""Find licence notices in documents and name their licence family.

A sparse logistic regression over words and word pairs reads every line, alone and with the lines of
its paragraph into which a notice can run on. It has a class for text that is no known licence, its
probabilities are calibrated on held-out lines, and a prediction counts only when the
lines also hold most of a template of that family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.tables import part_of

WORDS = re.compile(r"[^\W_]+(?:\.[0-9]+)?")
UNKNOWN = "unknown"

# How notices of each licence family name it.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD-style license", "BSD-3-Clause"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC-BY-4.0"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL v3", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License, version 3", "GNU LGPL v2.1", "LGPL-3.0"],
    "mit": ["MIT License", "MIT-style license"],
    "mpl": ["Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0"],
}
# Sentences in which notices name a licence.
NOTICES = ["{}", "Licensed under {}.", "Licensed under the {}.", "This work is licensed under the {}.",
           "This program is free software under the terms of the {}.", "Released under the {}.",
           "Distributed under the {}. See the license file for details.", "SPDX-License-Identifier: {}",
           "This file is part of a project covered by the {}.", "Permission is granted under the {}."]
# Openings of full licence texts.
TEXTS = {
    "mit": ["SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License"],
}
# Notices that name no family above.
OTHERS = ["All rights reserved.", "Copyright 2020 the authors.", "The license of this work is not known.",
          "Licensed under the terms agreed with the publisher.", "See the license agreement for details.",
          "Proprietary and confidential.", "A driving license is required.", "This work is in the public domain."]


def tokens(line: str) -> list[str]:
    return WORDS.findall(line.lower())


def templates() -> dict[str, list[str]]:
    """Notices and openings of each family."""
    return {family: [n.format(name) for name in names for n in NOTICES] + TEXTS.get(family, [])
            for family, names in NAMES.items()}


def pairs_of(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(["", *words], [*words, ""]))


@dataclass
class LicenceModel:
    """Weights by feature and family; words and pairs that no template has count nothing."""

    families: list[str]
    words: dict[str, int]
    pairs: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature number and line of every known word and pair of neighbours."""
        get, lengths = self.words.get, [len(own) for own in lines]
        ids = np.fromiter((get(w, 0) for own in lines for w in own), "int64", sum(lengths))
        line = np.repeat(np.arange(len(lines)), lengths)
        both = np.where(line[1:] == line[:-1], self.pairs[ids[:-1], ids[1:]], 0) if len(ids) else ids
        found = np.concatenate([ids, both])
        return found[found > 0], np.concatenate([line, line[1:]])[found > 0]

    def probabilities(self, lines: list[list[str]]) -> np.ndarray:
        rows, line = self.features(lines)
        # Long lines hold more common words; the root of the length keeps their scores comparable.
        scale = 1 / np.sqrt(np.maximum(1, [len(own) for own in lines]))
        scores = np.stack([np.bincount(line, w[rows], len(lines)) for w in self.weights.T], axis=1) * scale[:, None]
        scores = (scores + self.weights[0]) / self.temperature
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(others: list[str], epochs: int = 300, rate: float = 0.3, seed: int = 3) -> LicenceModel:
    """Fit on templates against other lines; every fifth line is held out to calibrate.

    Lines of `others` that resemble a template are licence notices themselves and left out.
    """
    draw, known = np.random.default_rng(seed), templates()
    families = [*sorted(known), UNKNOWN]
    lines = [(tokens(t), families.index(f)) for f, own in known.items() for t in own]
    likeness = Likeness()
    plain = [own for t in others if (own := tokens(t)) and max(likeness.of(own, f) for f in known) < 0.5]
    examples = lines + [(tokens(t), len(families) - 1) for t in OTHERS for _ in range(5)] \
        + [(own, len(families) - 1) for own in plain]
    words = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for own, _ in lines for w in own))}
    pairs, n = np.zeros((len(words) + 1, len(words) + 1), "int64"), len(words) + 1
    for own, _ in lines:
        for a, b in zip(own, own[1:]):
            if not pairs[words[a], words[b]]:
                pairs[words[a], words[b]], n = n, n + 1
    model = LicenceModel(families, words, pairs, np.zeros((n, len(families))))
    held = draw.random(len(examples)) < 0.2
    labels = np.array([y for _, y in examples])
    train, test = np.flatnonzero(~held), np.flatnonzero(held)
    own = [examples[i][0] for i in train]
    rows, line = model.features(own)
    scale = 1 / np.sqrt(np.maximum(1, [len(x) for x in own]))
    balance = (1 / np.bincount(labels[train], minlength=len(families)).clip(1))[labels[train]]
    squares = np.full_like(model.weights, 1e-3)
    for _ in range(epochs):
        error = (np.eye(len(families))[labels[train]] - model.probabilities(own)) * balance[:, None]
        slope = np.stack([np.bincount(rows, (e * scale)[line], n) for e in error.T], axis=1) - 1e-4 * model.weights
        slope[0] = error.sum(axis=0)
        squares += slope**2
        model.weights += rate * slope / np.sqrt(squares)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        found = model.probabilities([examples[i][0] for i in test])[np.arange(len(test)), labels[test]]
        return -float(np.log(found.clip(1e-12)).mean())

    if len(test):
        model.temperature = min(np.geomspace(0.25, 4, 17).tolist(), key=loss)
    return model


class Likeness:
    """How much of a family's closest template a line holds."""

    def __init__(self):
        self.pairs = {f: [pairs_of(tokens(t)) for t in own] for f, own in templates().items()}
        self.longest = max(len(t) for own in self.pairs.values() for t in own)

    def of(self, words: list[str], family: str) -> float:
        """Largest share of a template's word pairs that the words hold, over the family's templates."""
        own = pairs_of(words)
        return max(len(own & t) / len(t) for t in self.pairs[family])


def run_end(lines: list[tuple[int, list[str]]], first: int, longest: int) -> int:
    """Where a notice that begins in line `first` ends at the latest: after `longest` more words or at a blank line."""
    end, more = first + 1, 0
    while end < len(lines) and more < longest and lines[end][0] == lines[end - 1][0] + 1:
        more += len(lines[end][1])
        end += 1
    return end


def fit_on_sample(docs: DataFrame, n_docs: int = 400, lines_each: int = 5, line_chars: int = 1000) -> LicenceModel:
    """Fit with lines of about n_docs documents, drawn by a hash of doc_id, as text without licence.

    Of each document `lines_each` lines are drawn from its whole text, and of a longer line `line_chars` characters.
    """
    total = docs.count()
    sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1.0, n_docs / max(total, 1)) * (1 << 30)
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        F.xxhash64(line, i).alias("order"), part_of(line, line_chars).alias("line")))
    sample = docs.where(sampled).select("doc_id", F.slice(F.array_sort(lines), 1, lines_each).line.alias("lines")).collect()
    return fit([line for r in sorted(sample, key=lambda r: (r.doc_id is None, r.doc_id)) for line in r.lines or ()])


def find_licences(docs: DataFrame, model: LicenceModel, least_probability: float = 0.5,
                  least_likeness: float = 0.5) -> DataFrame:
    """(doc_id, n_lines, notices): the licence notices of each document by their first lines.

    A notice is (line, family, probability, likeness, confirmed); lines count from 0. A notice is
    confirmed if it holds enough of a template of its family; it can run over several lines of a paragraph. A null or empty text has no
    lines with words and no notices; repeated rows come back as often as they occur.
    """
    notice = [("line", "int", pa.int32()), ("family", "string", pa.string()), ("probability", "double", pa.float64()),
              ("likeness", "double", pa.float64()), ("confirmed", "boolean", pa.bool_())]
    types = [pa.int64(), pa.int64(), pa.list_(pa.struct([(n, t) for n, _, t in notice]))]
    unknown = model.families.index(UNKNOWN)

    def notices(texts: list[str | None], likeness: Likeness) -> Iterator[tuple[int, list[dict]]]:
        split = [[(i, w) for i, line in enumerate((text or "").split("\n")) if (w := tokens(line))] for text in texts]
        places = [(doc, i, end) for doc, own in enumerate(split) for i in range(len(own))
                  for end in sorted({i + 1, run_end(own, i, likeness.longest)})]

        def words(doc: int, first: int, end: int) -> list[str]:
            return split[doc][first][1] if end == first + 1 else [w for _, own in split[doc][first:end] for w in own]

        found: dict[int, list[tuple]] = {}
        if places:
            odds = model.probabilities([words(*place) for place in places])
            best = odds.argmax(axis=1)
            for at in np.flatnonzero((best != unknown) & (odds.max(axis=1) >= least_probability)).tolist():
                (doc, first, end), family = places[at], model.families[best[at]]
                like = likeness.of(words(doc, first, end), family)
                if end > first + 1:
                    if like < least_likeness:
                        continue
                    # Lines at either end that add nothing are not part of the notice.
                    while end > first + 1 and likeness.of(words(doc, first, end - 1), family) >= like:
                        end -= 1
                    while end > first + 1 and likeness.of(words(doc, first + 1, end), family) >= like:
                        first += 1
                found.setdefault(doc, []).append((-like, end - first, first, end, family, float(odds[at, best[at]])))
        for doc, own in enumerate(split):
            kept: list[tuple] = []
            # The closest match counts; others within its lines, or of its family and overlapping, are parts of it.
            for notice in sorted(found.get(doc, [])):
                _, _, first, end, family, _ = notice
                if not any(a <= first and end <= b or f == family and a < end and first < b for _, _, a, b, f, _ in kept):
                    kept.append(notice)
            yield len(own), [{"line": own[first][0], "family": family, "probability": p, "likeness": -like,
                              "confirmed": -like >= least_likeness}
                             for like, _, first, _, family, p in sorted(kept, key=lambda k: k[2])]

    def scan(batches):
        likeness = Likeness()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                doc_ids, texts = (batch.column(i).slice(at, 1000).to_pylist() for i in (0, 1))
                columns = zip(*((doc_id, *found) for doc_id, found in zip(doc_ids, notices(texts, likeness))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "n_lines", "notices"])

    fields = ", ".join(f"{n}: {t}" for n, t, _ in notice)
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_lines long, notices array<struct<{fields}>>")
