"""Licence notices in texts, found by a trained classifier of paragraphs.

A multinomial logistic regression over the word bigrams and trigrams of known notices names the
licence family of a paragraph, or none.  It is trained here on notices that are cut, thinned
and set among other words, and its probabilities are calibrated on notices held back.  A
family counts once a notice of it, compared word by word, is largely found in the paragraph.
Notices are also found where they are wrapped over several lines.
"""

from __future__ import annotations

import random
import re
from bisect import bisect, insort
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from chirpflow.llm.texts import add_columns

#: Usual notices and opening words of public licences, by SPDX family.
NOTICES = {
    "AGPL": ["licensed under the GNU Affero General Public License",
             "under the terms of the GNU Affero General Public License as published by the Free "
             "Software Foundation", "SPDX-License-Identifier: AGPL-3.0"],
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "released under the Apache 2.0 license", "SPDX-License-Identifier: Apache-2.0",
               "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES "
               "OR CONDITIONS OF ANY KIND"],
    "BSD": ["released under the BSD license", "licensed under the 3-clause BSD license",
            "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "CC-BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 "
              "International License", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC0": ["dedicated to the public domain under CC0 1.0 Universal",
            "SPDX-License-Identifier: CC0-1.0"],
    "GPL": ["licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software "
            "Foundation", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL": ["licensed under the GNU Lesser General Public License",
             "under the terms of the GNU Lesser General Public License as published by the Free "
             "Software Foundation", "SPDX-License-Identifier: LGPL-3.0"],
    "MIT": ["Released under the MIT License", "licensed under the MIT license",
            "SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any "
            "person obtaining a copy of this software and associated documentation files"],
    "MPL": ["subject to the terms of the Mozilla Public License, v. 2.0",
            "licensed under the Mozilla Public License", "SPDX-License-Identifier: MPL-2.0"],
}
#: Sentences that speak of licences or rights without granting one.
OTHERS = ["All rights reserved", "The driver must carry a licence at all times",
          "This licence expires at the end of the year", "Licensed under state law as a pharmacy",
          "He was released under the terms of the agreement", "The public library is open to any "
          "person free of charge", "a general public meeting under the new law", "Permission to "
          "enter is granted by the owner", "The software is licensed, not sold", "The foundation "
          "published a free copy of the report", "used with or without sugar",
          "no part of this work may be copied without permission"]
UNKNOWN = "unknown"
WORD = re.compile(r"[^\W_]+(?:[-.][^\W_]+)*")
#: Least probability of a family, and least share of a notice's bigrams in the paragraph.
LEAST_PROBABILITY, LEAST_SHARE = 0.5, 0.75
#: A wrapped notice may take so many times its own words, as comment signs and numbers at the
#: start of lines can count as words.
STRETCH = 2


def ngrams(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:], strict=False)) | set(
        zip(words, words[1:], words[2:], strict=False))


def words_in(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass
class LicenceModel:
    families: list[str]
    columns: dict[tuple[str, ...], int]
    weights: np.ndarray
    temperature: float
    notices: list[tuple[str, set]]

    def probabilities(self, words: list[str]) -> np.ndarray:
        """Calibrated chance of each family; the first is none that is known."""
        seen = [self.columns[g] for g in ngrams(words) if g in self.columns]
        return softmax((self.weights[-1] + self.weights[seen].sum(axis=0)) / self.temperature)

    def paragraph(self, words: list[str]) -> tuple[str, float, float] | None:
        """Family, its probability and the share of its best notice found; None if unknown."""
        pairs = set(zip(words, words[1:], strict=False))
        # A notice can only be confirmed by bigrams, all of which have a column.
        if pairs.isdisjoint(self.columns):
            return None
        chances = self.probabilities(words)
        best = int(np.argmax(chances))
        family = self.families[best]
        share = max((len(pairs & known) / len(known) for f, known in self.notices if f == family),
                    default=0.0)
        if family == UNKNOWN or chances[best] < LEAST_PROBABILITY or share < LEAST_SHARE:
            return None
        return family, float(chances[best]), share

    def grants(self, text: str) -> list[tuple[int, str, float, float]]:
        """Line number from 0, family, probability and share of the notices in a whole text.

        A line names the family that it grants as a whole, and those of the notices
        that begin in it, wherever they end.
        """
        words = words_in(text)
        pairs = list(zip(words, words[1:], strict=False))
        seen = set(pairs)
        known = [n for _, n in self.notices if len(seen & n) >= LEAST_SHARE * len(n)]
        if not known:
            return []
        lines = [words_in(line) for line in text.split("\n")]
        alone = {(i, f[0]): f[1:] for i, line in enumerate(lines) if (f := self.paragraph(line))}
        passages = []
        for first, last in {p for notice in known for p in stretches(pairs, notice)}:
            if hit := self.paragraph(words[first:last + 2]):
                passages.append((-hit[2], last - first, first, last, hit))
        starts = np.cumsum([0, *map(len, lines)])
        taken: list[tuple[int, int]] = []
        found, covered = {}, set()
        # The fullest and then the shortest passage first; those that overlap it say the same.
        for _, _, first, last, hit in sorted(passages):
            k = bisect(taken, (first, last))
            if (k and taken[k - 1][1] >= first) or (k < len(taken) and taken[k][0] <= last):
                continue
            insort(taken, (first, last))
            begin, end = (int(np.searchsorted(starts, i, side="right")) - 1 for i in (first, last + 1))
            found.setdefault((begin, hit[0]), alone.get((begin, hit[0]), hit[1:]))
            covered |= {(i, hit[0]) for i in range(begin, end + 1)}
        found |= {place: rest for place, rest in alone.items() if place not in covered}
        return [(*place, *rest) for place, rest in sorted(found.items())]


def stretches(pairs: list[tuple[str, str]], notice: set) -> Iterator[tuple[int, int]]:
    """First and last place in ``pairs`` of each short run that largely holds ``notice``."""
    run: deque[int] = deque()
    held: Counter = Counter()
    for last, pair in enumerate(pairs):
        if pair not in notice:
            continue
        run.append(last)
        held[pair] += 1
        while last - run[0] >= STRETCH * len(notice) or held[pairs[run[0]]] > 1:
            gone = pairs[run.popleft()]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
        if len(held) >= LEAST_SHARE * len(notice):
            yield run[0], last


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_licences(copies: int = 60, seed: int = 7) -> LicenceModel:
    """Trains on made variants of ``NOTICES`` and, as the unknown class, of ``OTHERS`` and
    of notices whose words are shuffled.  The same seed gives the same model."""
    draw = random.Random(seed)
    families = [UNKNOWN, *NOTICES]
    filler = [w for text in OTHERS for w in words_in(text)]
    rows, labels = [], []
    for k, family in enumerate(families):
        for text in NOTICES.get(family, OTHERS):
            for _ in range(copies):
                words = [w for w in words_in(text) if draw.random() > 0.04]
                around = [draw.choices(filler, k=draw.randrange(12)) for _ in range(2)]
                rows.append(around[0] + words + around[1])
                labels.append(k)
            if family != UNKNOWN:
                for _ in range(copies // 4):
                    rows.append(draw.sample(words_in(text), len(words_in(text))))
                    labels.append(0)
    columns = {g: i for i, g in enumerate(sorted(set().union(
        *(ngrams(words_in(t)) for texts in NOTICES.values() for t in texts))))}
    x = np.zeros((len(rows), len(columns) + 1), np.float32)
    for i, words in enumerate(rows):
        x[i, [columns[g] for g in ngrams(words) if g in columns]] = 1
    x[:, -1] = 1
    wanted = np.eye(len(families), dtype=np.float32)[labels]
    held = np.arange(len(rows)) % 5 == 0
    weights = np.zeros((x.shape[1], len(families)), np.float32)
    train, goal = x[~held], wanted[~held]
    for _ in range(400):
        slope = train.T @ (goal - softmax(train @ weights)) / len(train)
        weights += 2.0 * (slope - 1e-4 * weights)
    scores = x[held] @ weights

    def loss(temperature: float) -> float:
        return -float(np.log(softmax(scores / temperature)[wanted[held] == 1] + 1e-12).mean())

    temperature = min(np.geomspace(0.1, 10, 60), key=loss)
    notices = [(f, {g for g in ngrams(words_in(t)) if len(g) == 2})
               for f, texts in NOTICES.items() for t in texts]
    return LicenceModel(families, columns, weights, float(temperature), notices)


def scan_licences(docs: DataFrame, model: LicenceModel | None = None, text: str = "text",
                  keep=None) -> DataFrame:
    """``docs`` with ``licences``: paragraph number from 0, family, probability and share of
    the notice found, for each paragraph (line) in which the grant of a licence begins.

    The array is empty for null and empty texts and for those without a notice.
    """
    known = model or train_licences()

    def start():
        def compute(texts):
            for whole in texts:
                yield ([dict(zip(("paragraph", "family", "probability", "share"), f, strict=True))
                        for f in known.grants(whole or "")],)

        return compute

    return add_columns(docs, text, "licences array<struct<paragraph: int, family: string, "
                       "probability: double, share: double>>", start, keep)
