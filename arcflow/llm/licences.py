"""Finding licence notices in whole texts.

A logistic regression over sparse word n-grams, trained on known notices and on
paragraphs of the corpus, gives each passage the probability of each licence
family and of none. Its scale is calibrated on notices and paragraphs kept out
of training. A passage named by the classifier counts once it also shares enough
word pairs with a notice of that family.

Licences are mostly published with wrapped lines, so paragraphs are scored whole:
a line break is a space, and only a line without a word ends a paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.samples import bounded_sample
from arcflow.llm.shingles import mixed, word_starts_and_hashes

#: Notices by family, as their licences word them.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Licensed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
        "General Public License as published by the Free Software Foundation",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        'subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released into the public domain under CC0 1.0 Universal.",
        "This work is dedicated to the public domain.",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders "
        "all of Affirmer's Copyright and Related Rights",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
        "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "zlib": [
        "Licensed under the zlib license.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ],
}
#: Titles of the licences' own texts.
TITLES = {
    "Apache": "Apache License Version 2.0, January 2004",
    "GPL": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL": "Mozilla Public License Version 2.0",
    "CC BY": "Creative Commons Attribution 4.0 International Public License",
    "CC BY-SA": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "CC BY-NC": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
}
#: Short names that files state in a line ``SPDX-License-Identifier: <name>``.
SPDX_NAMES = {
    "MIT": ["MIT"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-3-Clause", "BSD-2-Clause"],
    "GPL": ["GPL-3.0-or-later", "GPL-2.0-only"],
    "LGPL": ["LGPL-2.1-or-later", "LGPL-3.0-only"],
    "AGPL": ["AGPL-3.0-or-later"],
    "MPL": ["MPL-2.0"],
    "CC BY": ["CC-BY-4.0"],
    "CC BY-SA": ["CC-BY-SA-4.0"],
    "CC BY-NC": ["CC-BY-NC-4.0"],
    "CC0": ["CC0-1.0"],
    "ISC": ["ISC"],
    "Boost": ["BSL-1.0"],
    "EPL": ["EPL-2.0"],
    "Unlicense": ["Unlicense"],
    "zlib": ["Zlib"],
}
for _family, _own in NOTICES.items():
    _own += [TITLES[f] for f in TITLES if f == _family] + [f"SPDX-License-Identifier: {n}" for n in SPDX_NAMES[_family]]
#: Sentences on rights that name no licence of these families.
OTHERS = [
    "All rights reserved.",
    "Licensed under the terms of the agreement.",
    "Released under a licence of its own.",
    "This work is protected by copyright.",
    "SPDX-License-Identifier: LicenseRef-Internal",
    "SPDX-License-Identifier: Proprietary",
    "SPDX-License-Identifier: NONE",
    "The driving license was issued by the general public office under the law.",
]
FAMILIES = list(NOTICES)
NONE = len(FAMILIES)
#: Words scored at a time. The longest notice fits whole into one of the windows.
WINDOW, STEP = 44, 8
CONFIRMED = 0.6
BACKGROUND_DOCS, BACKGROUND_PARAGRAPHS = 500, 3000
#: Letters and digits in lower case; other ASCII characters part words.
WORDS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() or b == 10 else b if b >= 128 else 32 for b in range(256))


def _grams(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as plain words, where each word starts, and the hashes of each
    word and of each with the next one."""
    raw = "\n".join(texts).encode("utf-8", "replace").translate(WORDS) + b"\n"
    starts, one = word_starts_and_hashes(np.frombuffer(raw, np.uint8))
    return raw, starts, one, mixed(one * np.uint64(3) + np.append(one[1:], np.uint64(0)))


def _pairs(text: str) -> set[int]:
    """The hashes of a text's word pairs."""
    return set(_grams([text])[3][:-1].tolist())


@dataclass
class LicenceModel:
    grams: np.ndarray  # sorted hashes of the n-grams that count
    weights: np.ndarray  # n-gram x class; the last class is none of the families
    bias: np.ndarray
    scale: float = 1.0

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each n-gram in ``weights``; unknown ones get the zero row
        after the last."""
        at = np.searchsorted(self.grams, hashes).clip(max=len(self.grams) - 1)
        return np.where(self.grams[at] == hashes, at, len(self.grams))

    def features(self, text: str) -> np.ndarray:
        _, _, one, two = _grams([text])
        found = np.concatenate([self.places(one), self.places(two[:-1])])
        return np.bincount(found, minlength=len(self.grams) + 1)[:-1] / np.sqrt(max(1, len(one)))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        likely = np.exp(self.scale * (scores - scores.max(axis=1, keepdims=True)))
        return likely / likely.sum(axis=1, keepdims=True)


def fit_licence_model(docs: DataFrame) -> LicenceModel:
    """Trains on ``NOTICES``, whole, cut and set among other words, and on
    paragraphs of about ``BACKGROUND_DOCS`` documents. Paragraphs that repeat a
    notice are no background."""
    some = bounded_sample(docs.where("text IS NOT NULL"), "doc_id", BACKGROUND_DOCS)
    parts = some.select(F.explode(F.split(F.col("text"), r"\n\s*\n")).alias("part")).where("part != ''").distinct()
    pairs = [_pairs(n) for notices in NOTICES.values() for n in notices]
    found = [" ".join(r["part"].split()[:WINDOW]) for r in parts.orderBy(F.xxhash64("part")).limit(BACKGROUND_PARAGRAPHS).collect()]
    background = [t for t in found if not any(len(p & _pairs(t)) >= CONFIRMED * len(p) for p in pairs)] or [""]
    rng = np.random.default_rng(0)
    texts, classes = OTHERS * 40 + background, [NONE] * (len(OTHERS) * 40 + len(background))
    for k, notices in enumerate(NOTICES.values()):
        for notice in notices:
            for _ in range(240 // len(notices)):
                words = notice.split()
                kept = [w for w in words if len(words) < 10 or rng.random() > 0.1]
                around = background[rng.integers(len(background))].split()
                around = around[: rng.integers(0, max(0, WINDOW - len(kept)) + 1)]
                cut = rng.integers(0, len(around) + 1)
                texts.append(" ".join([*around[:cut], *kept, *around[cut:]]))
                classes.append(k)
    grams = np.unique(np.concatenate([g for notices in (*NOTICES.values(), OTHERS) for n in notices for g in (_grams([n])[2], _grams([n])[3][:-1])]))
    model = LicenceModel(grams, np.zeros((len(grams) + 1, NONE + 1)), np.zeros(NONE + 1))
    x = np.stack([model.features(t) for t in texts])
    y = np.eye(NONE + 1)[classes]
    held = rng.random(len(texts)) < 0.2
    step = 4 / np.linalg.norm(x[~held].T @ x[~held] / (~held).sum() + np.eye(len(grams)) * 1e-3, 2)
    for _ in range(400):
        wrong = model.probabilities(x[~held] @ model.weights[:-1] + model.bias) - y[~held]
        model.weights[:-1] -= step * (x[~held].T @ wrong / len(wrong) + 1e-5 * model.weights[:-1])
        model.bias -= wrong.mean(axis=0)
    scores = x[held] @ model.weights[:-1] + model.bias

    def surprise(scale: float) -> float:
        model.scale = scale
        return float(-np.log((model.probabilities(scores) * y[held]).sum(axis=1) + 1e-12).mean())

    model.scale = min(np.geomspace(0.25, 16, 25).tolist(), key=surprise)
    return model


class _Notices:
    """The word pairs of all notices, to find where a text repeats one."""

    def __init__(self) -> None:
        self.family, self.size, self.holders = [], [], {}
        for k, notices in enumerate(NOTICES.values()):
            for notice in notices:
                pairs = _pairs(notice)
                for pair in pairs:
                    self.holders.setdefault(pair, []).append(len(self.size))
                self.family.append(k)
                self.size.append(len(pairs))

    def passages(self, pairs: list[int]) -> Iterator[tuple[float, float, int, int, int]]:
        """Each stretch of ``pairs`` that holds enough of a notice: how well the
        two cover each other, the part of the notice held, first and last pair,
        and family."""
        found: dict[int, list[int]] = {}
        for i, pair in enumerate(pairs):
            for notice in self.holders.get(pair, ()):
                found.setdefault(notice, []).append(i)
        for notice, at in found.items():
            size = self.size[notice]
            for k, first in enumerate(at):
                seen = set()
                for last in at[k:]:
                    if last - first >= WINDOW:
                        break
                    if pairs[last] not in seen:
                        seen.add(pairs[last])
                        if len(seen) >= CONFIRMED * size:
                            yield 2 * len(seen) / (size + last - first + 1), len(seen) / size, first, last, self.family[notice]


def _scan(texts: list[str], model: LicenceModel, notices: _Notices) -> Iterator[tuple[int, int, int, float, float, str]]:
    """Text, line, family, probability, similarity and words of each notice.

    Paragraphs are scored in overlapping windows. Around those that the
    classifier gives to a family, the passages closest to a notice are taken, as
    long as the classifier rather gives them to the same family than not, and they do not overlap.
    """
    raw, starts, one, two = _grams(texts)
    if not len(starts):
        return
    breaks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10)
    line_of = np.searchsorted(breaks, starts)
    first_line = np.cumsum([0] + [t.count("\n") + 1 for t in texts])
    text_of = np.searchsorted(first_line, line_of, "right") - 1
    first = np.flatnonzero((np.diff(line_of, prepend=-2) > 1) | (np.diff(text_of, prepend=-1) > 0))
    last = np.append(first[1:], len(starts))
    summed = np.zeros((len(starts) + 1, NONE + 1))
    np.cumsum(model.weights[model.places(one)], axis=0, out=summed[1:])
    inner = np.ones(len(starts), bool)
    inner[last - 1] = False
    both = np.zeros_like(summed)
    np.cumsum(model.weights[np.where(inner, model.places(two), len(model.grams))], axis=0, out=both[1:])

    def scores(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (summed[stop] - summed[start] + both[stop - 1] - both[start]) / np.sqrt(stop - start)[:, None] + model.bias

    n = 1 + np.maximum(0, -(-(last - first - WINDOW) // STEP))
    start = np.repeat(first, n) + STEP * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    stop = np.minimum(start + WINDOW, np.repeat(last, n))
    hits = np.flatnonzero(scores(start, stop).argmax(axis=1) != NONE)
    # A notice may begin before the window that gave it away, or end after it.
    begin = np.maximum(start[hits] - WINDOW, np.repeat(first, n)[hits])
    end = np.minimum(stop[hits] + WINDOW, np.repeat(last, n)[hits])
    apart = np.flatnonzero(begin[1:] >= end[:-1]) + 1
    for some in np.split(np.arange(len(hits)), apart) if len(hits) else []:
        low, high = int(begin[some[0]]), int(end[some[-1]])
        found = sorted(notices.passages(two[low : high - 1].tolist()), key=lambda p: (-p[0], -p[1], p[2]))
        if not found:
            continue
        at = np.array([p[2:4] for p in found]) + (low, low + 2)
        likely = model.probabilities(scores(at[:, 0], at[:, 1]))
        taken = np.zeros(high - low, bool)
        for (_, alike, a, b, family), (start_word, stop_word), p in zip(found, at.tolist(), likely, strict=True):
            if p[family] >= 0.5 and not taken[a : b + 2].any():
                taken[a : b + 2] = True
                words = raw[starts[start_word] : starts[stop_word] if stop_word < len(starts) else len(raw)]
                text = int(text_of[start_word])
                line = int(line_of[start_word] - first_line[text])
                yield text, line, family, float(p[family]), alike, " ".join(words.decode("utf-8", "replace").split())


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Notices in ``docs`` (doc_id, text): doc_id, line (from 0) in which the
    notice begins, family, probability, similarity (the part of the closest
    notice's word pairs that the passage holds) and passage, one row per line and
    family. Texts that are null or hold no notice have no row."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        notices = _Notices()
        for batch in batches:
            best: dict[tuple, tuple] = {}
            for at in range(0, len(batch), 128):
                some = batch.iloc[at : at + 128]
                for text, line, family, likely, alike, words in _scan([t or "" for t in some["text"]], sent.value, notices):
                    key = (at + text, line, family)
                    if (alike, likely) > best.get(key, (0, 0))[:2]:
                        best[key] = (alike, likely, words)
            yield pd.DataFrame(
                [(batch["doc_id"].iloc[i], line, FAMILIES[f], p, s, w) for (i, line, f), (s, p, w) in sorted(best.items())],
                columns=["doc_id", "line", "family", "probability", "similarity", "passage"],
            )

    schema = "doc_id long, line int, family string, probability double, similarity double, passage string"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Trains the classifier against ``docs`` as background and scans them."""
    return find_licences(docs, fit_licence_model(docs))
