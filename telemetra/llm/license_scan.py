"""Finding licence notices in texts.

MinHash signatures of overlapping windows retrieve the templates that a text may
hold; a template then counts where the text holds enough of its word shingles.

A signature value agrees with the probability of the window's and the template's
Jaccard similarity. Each band is one value, and there are so many bands that a
template at the least similarity a window can have to it is retrieved with
probability ``RETRIEVAL``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read_documents
from telemetra.llm.words import drop_empty, split_words, text_slices

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Shingles from one window's start to the next; a window has twice as many.
STRIDE = 4
RETRIEVAL = 0.999
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Rows of one licence that are at most this many words apart are parts of one notice.
NOTICE_GAP = 120

_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_CREATIVE = "This work is licensed under a Creative Commons {} 4.0 International License"
# Notices that programs and texts carry, by SPDX identifier: the short forms in common
# use, and the sentences of the long ones that tell them from others.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "Licensed under the MIT License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", _FREE.format("General Public License", "3")],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", _FREE.format("General Public License", "2")],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", _FREE.format("Lesser General Public License", "3")],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1", _FREE.format("Lesser General Public License", "2.1")],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", _FREE.format("Affero General Public License", "3")],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", _CREATIVE.format("Attribution")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", _CREATIVE.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", _CREATIVE.format("Attribution-NonCommercial")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", _CREATIVE.format("Attribution-NoDerivatives")],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BSD-3-Clause": ["nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "all-rights-reserved": ["All rights reserved"],
}
# Licences whose notice begins with all of another one's.
INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's begin (one entry more).

    Case and punctuation around words don't count, nor do words of punctuation
    only, such as the marks that begin a comment's lines.
    """
    words, starts = split_words(texts)
    words, starts = drop_empty(pc.ascii_trim(words, PUNCTUATION), starts)
    coded = words.dictionary_encode()
    table = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()] or [0], np.uint64)
    return table[coded.indices.to_numpy()] if len(words) else np.empty(0, np.uint64), starts


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``size`` words, by the run's first word.

    A text's last runs reach into nothing: their missing words count as a word of
    their own.
    """
    own, n = np.concatenate([words, np.zeros(size, np.uint64)]), len(words)
    text_of = np.concatenate([np.repeat(np.arange(len(starts) - 1), np.diff(starts)), np.full(size, -1)])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(text_of[k:k + n] == text_of[:n], own[k:k + n], np.uint64(1))
    return total ^ (total >> np.uint64(29))


class Templates:
    """The templates' shingles and signatures.

    A notice shorter than a shingle is one of its own length; ``short`` has these by length."""

    def __init__(self, notices: dict[str, list[str]]):
        names = [name for name, texts in notices.items() for _ in texts]
        words, starts = word_hashes(pa.array([t for texts in notices.values() for t in texts], pa.string()))
        hashes = shingle_hashes(words, starts)
        self.names, self.shingles, self.short = [], [], {}
        for name, a, b in zip(names, starts[:-1].tolist(), starts[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                self.names.append(name)
                self.shingles.append(np.unique(hashes[a:b - SHINGLE_WORDS + 1]))  # without the runs over its end
            elif b > a:
                self.short.setdefault(b - a, {})[int(shingle_hashes(words[a:b], np.array([0, b - a]), b - a)[0])] = name
        longest = max(map(len, self.shingles), default=1)
        # a window holds a whole short notice or is filled by a long one
        least = min(1 / (2 * STRIDE), 2 * STRIDE * MIN_CONTAINMENT / (2 * STRIDE + longest))
        self.bands = math.ceil(math.log(1 - RETRIEVAL) / math.log(1 - least))
        rng = np.random.default_rng(0)
        self.factors = rng.integers(0, 2**63, self.bands, np.uint64) * np.uint64(2) + np.uint64(1)
        self.signatures = np.array([[(s * f).min() for f in self.factors] for s in self.shingles], np.uint64).reshape(-1, self.bands)

    def retrieve(self, hashes: np.ndarray) -> np.ndarray:
        """For each template (row) and window (column), whether a band agrees.

        Window w covers the shingles from w * STRIDE on. It may reach over a text's
        end, which costs a check but loses nothing.
        """
        edges = np.arange(0, len(hashes), STRIDE)
        found = np.zeros((len(self.names), len(edges)), bool)
        for band, factor in enumerate(self.factors):
            least = np.minimum.reduceat(hashes * factor, edges)
            least[:-1] = np.minimum(least[:-1], least[1:])
            for t, signature in enumerate(self.signatures[:, band]):
                found[t] |= least == signature
        return found


def _best(rows: list[tuple]) -> list[tuple]:
    """The rows (text, name, first word, words, share) without those that a fuller match overlaps.

    So a version 3 isn't also taken for the version 2 whose notice differs by a word.
    """
    kept: list[tuple] = []
    taken: dict[int, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: (-r[4], -r[3], r[0], r[2], r[1])):
        doc, _, first, length, share = row
        if not any(a < first + length and first < a + n and s > share for a, n, s in taken.get(doc, ())):
            taken.setdefault(doc, []).append((first, length, share))
            kept.append(row)
    return sorted(kept, key=lambda r: (r[0], r[2], r[1]))


def _joined(rows: list[tuple]) -> list[tuple]:
    """The rows with those merged that are parts of one notice; the fullest part's share counts."""
    done: list[tuple | None] = []
    latest: dict[tuple, int] = {}
    for doc, name, first, length, share in rows:
        for part in (name, INCLUDES.get(name)):
            before = done[k] if (k := latest.get((doc, part))) is not None else None
            if before and first - before[2] - before[3] <= NOTICE_GAP:
                first, length, share = before[2], max(before[3], first + length - before[2]), max(before[4], share)
                done[k] = None
        latest[doc, name] = len(done)
        done.append((doc, name, first, length, share))
    return sorted((row for row in done if row), key=lambda r: (r[0], r[2], r[1]))


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence notices in texts: doc_id, license, first_word, n_words, containment.

    One row for each notice, of which the text holds at least ``MIN_CONTAINMENT`` of a
    template's shingles, unless a fuller match overlaps it. Templates of fewer than five
    words must be there as they are. Null texts hold none.
    """
    notices = notices or NOTICES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for part in text_slices(batches):
            words, starts = word_hashes(part.column("text"))
            hashes, rows = shingle_hashes(words, starts), []
            for size, named in templates.short.items():
                runs = shingle_hashes(words, starts, size)
                for at in np.flatnonzero(np.isin(runs, np.array(list(named), np.uint64))).tolist():
                    doc = int(np.searchsorted(starts, at, "right")) - 1
                    rows.append((doc, named[int(runs[at])], at - int(starts[doc]), size, 1.0))
            if len(hashes):
                for t, windows in enumerate(templates.retrieve(hashes)):
                    shingles = templates.shingles[t]
                    # the shingles of the windows found, and as many on either side as the notice has
                    reach = np.arange(-len(shingles), 2 * STRIDE + len(shingles))
                    near = np.unique((np.flatnonzero(windows)[:, None] * STRIDE + reach).clip(0, len(hashes) - 1))
                    hits = near[np.isin(hashes[near], shingles)]
                    text = np.searchsorted(starts, hits, "right") - 1
                    # hits further apart than the notice is long belong to different places
                    breaks = np.flatnonzero((np.diff(hits) > len(shingles)) | (np.diff(text) > 0)) + 1
                    for place in np.split(hits, breaks) if len(hits) else []:
                        share = len(np.unique(hashes[place])) / len(shingles)
                        if share >= MIN_CONTAINMENT:
                            doc = int(np.searchsorted(starts, place[0], "right")) - 1
                            rows.append((doc, templates.names[t], int(place[0] - starts[doc]), int(place[-1] - place[0]) + SHINGLE_WORDS, share))
            doc, name, first, length, share = zip(*_joined(_best(rows))) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(name, pa.string()), pa.array(first, pa.int64()),
                                              pa.array(length, pa.int64()), pa.array(share, pa.float64())],
                                             ["doc_id", "license", "first_word", "n_words", "containment"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, license string, first_word long, n_words long, containment double")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(read_documents(spark, tables_dir))
