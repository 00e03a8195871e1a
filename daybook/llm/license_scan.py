"""License notices by an exact set-similarity join of text blocks with notice templates.

A block is a line, or a run of words about as long as the template, so that notices wrapped
over several lines are found too. It matches a template if it holds a given share of the
template's different words, among them those that tell its license from others. Template
words are ordered by how many documents of the corpus have them, rarest first. A matching
block must then hold one of the template's first few words, so only blocks with such a rare
word are candidates. Blocks with too few words are left out, and so are those whose first
common word stands too late in the template's order. The remaining ones are compared
exactly. Besides, fixed phrases are found wherever their words stand next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from daybook.llm import wordblocks as wb
from daybook.llm.frames import add_from_text, text_slices

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or notice sentences of common licenses, and the label of each.
TEMPLATES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "This work is licensed under the GNU General Public License.": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3",
    "This work is licensed under the GNU Lesser General Public License.": "lgpl",
    "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This work is licensed under the GNU Affero General Public License, version 3.": "agpl-3",
    "This work is licensed under the GNU Affero General Public License.": "agpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Released under the BSD License.": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
    "Licensed under CC BY 4.0.": "cc-by",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-ND 4.0.": "cc-by-nd",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
}
# Words that tell a license from others. A block needs those that stand in the template, and
# may have none of another license of the same family.
TELLING_WORDS = {
    "gpl": "gnu",
    "gpl-3": "gnu 3",
    "lgpl": "gnu lesser",
    "lgpl-3": "gnu lesser 3",
    "agpl": "gnu affero",
    "agpl-3": "gnu affero 3",
    "mit": "mit",
    "bsd": "bsd",
    "apache-2": "apache 2",
    "mpl-2": "mozilla 2",
    "cc-by": "attribution by",
    "cc-by-sa": "attribution by sharealike sa",
    "cc-by-nc": "attribution by noncommercial nc",
    "cc-by-nd": "attribution by noderivatives nd",
    "cc-by-nc-sa": "attribution by noncommercial nc sharealike sa",
    "cc-by-nc-nd": "attribution by noncommercial nc noderivatives nd",
}
# Words of which a notice has exactly those of its own license.
FAMILIES = ("lesser affero", "sharealike sa noncommercial nc noderivatives nd")
CONTAINMENT = 0.9
# Words in a block that may span lines, for each word of the template: leaves room for comment marks.
BLOCK_LENGTH = 1.25


def _word_hashes(text: str) -> np.ndarray:
    return wb.words_of(wb.text_bytes(pa.array([text])), wb.ALPHANUMERIC).hash


def _table(words: np.ndarray) -> np.ndarray:
    """Which values of the top 16 bits occur; rules out most other words at little cost."""
    table = np.zeros(1 << 16, bool)
    table[words >> np.uint64(48)] = True
    return table


def _places(hashes: np.ndarray, words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where any of the sorted words stands, and which one it is."""
    near = np.flatnonzero(table[hashes >> np.uint64(48)])
    which = np.minimum(np.searchsorted(words, hashes[near]), len(words) - 1)
    exact = words[which] == hashes[near]
    return near[exact], which[exact]


def document_frequencies(df: DataFrame, words: np.ndarray, text: str = "text") -> np.ndarray:
    """In how many texts of the corpus each of the (sorted) words stands."""
    table = _table(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                w = wb.words_of(wb.text_bytes(part.column("text")), wb.ALPHANUMERIC)
                at, which = _places(w.hash, words, table)
                doc = np.searchsorted(w.bounds, at, "right")
                total += np.bincount(np.unique(doc * len(words) + which) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], names=["word", "n"])

    own = df.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word bigint, n bigint")
    out = np.zeros(len(words), np.int64)
    for row in own.groupBy("word").agg(F.sum("n").alias("n")).collect():  # one row for each template word
        out[row["word"]] = row["n"]
    return out


def block_words(template: str) -> int:
    """How many consecutive words make up a block that may span lines."""
    return int(np.ceil(BLOCK_LENGTH * len(_word_hashes(template))))


class _Scanner:
    def __init__(self, templates: dict[str, str], phrases: dict[str, str], telling: dict[str, str], share: float,
                 words: np.ndarray, frequency: np.ndarray):
        rank = dict(zip(words.tolist(), zip(frequency.tolist(), words.tolist())))
        self.phrases = [(_word_hashes(p), label) for p, label in phrases.items()]
        self.templates = []
        contents = [(set(_word_hashes(text).tolist()), label) for text, label in templates.items()]
        index: dict[int, list[int]] = {}
        for text, label in templates.items():
            ordered = sorted(set(_word_hashes(text).tolist()), key=rank.__getitem__)
            least = int(np.ceil(share * len(ordered) - 1e-9))
            for word in ordered[:len(ordered) - least + 1]:
                index.setdefault(word, []).append(len(self.templates))
            own = set(ordered)
            telling_words = set(telling.get(label, "").split())
            needed = own & set(_word_hashes(" ".join(telling_words)).tolist())
            barred = {word for family in FAMILIES if telling_words for word in family.split()} - telling_words
            # A notice of a longer template holds this one whole, and counts for the longer one only.
            # Its further words, and how far from a block they may stand.
            longer = [(other - own, int(np.ceil(BLOCK_LENGTH * (len(other) - least))))
                      for other, name in contents if name != label and own < other]
            self.templates.append((ordered, least, label, block_words(text), needed, longer,
                                   set(_word_hashes(" ".join(sorted(barred))).tolist())))
        self.index = index
        self.rare = np.array(sorted(index), np.uint64)
        self.table = _table(self.rare) if index else None

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        b = wb.text_bytes(texts)
        w = wb.words_of(b, wb.ALPHANUMERIC)
        n = len(texts)
        places: list[list] = [[] for _ in range(n)]
        found: list[dict[str, float]] = [{} for _ in range(n)]
        for words, label in self.phrases:
            hit = np.flatnonzero(w.hash[:max(len(w.hash) - len(words) + 1, 0)] == words[0])
            for k in range(1, len(words)):
                hit = hit[w.hash[hit + k] == words[k]]
            doc = np.searchsorted(w.bounds, hit, "right") - 1
            for d, at in zip(doc.tolist(), hit.tolist()):
                if at + len(words) <= w.bounds[d + 1]:
                    places[d].append({"label": label, "word": at - int(w.bounds[d])})
        if len(self.rare):
            self._match_blocks(b, w, found)
        return [pa.array(np.diff(w.bounds)),
                pa.array(places, pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                pa.array([[{"label": k, "containment": v} for k, v in sorted(f.items())] for f in found],
                         pa.list_(pa.struct([("label", pa.string()), ("containment", pa.float64())])))]

    def _match_blocks(self, b: wb.Bytes, w: wb.Words, found: list[dict[str, float]]) -> None:
        at, which = _places(w.hash, self.rare, self.table)
        if not len(at):
            return
        breaks = np.union1d(np.flatnonzero(b.data == 10), b.offsets)
        line = np.searchsorted(breaks, w.start[at], "right")
        ends = np.append(breaks, len(b.data))
        docs = np.searchsorted(w.bounds, at, "right") - 1
        seen: set[tuple[int, int]] = set()
        for place, d, of, rare in zip(at.tolist(), docs.tolist(), line.tolist(), self.rare[which].tolist()):
            for t in self.index[rare]:
                label, length = self.templates[t][2:4]
                if (of, t) not in seen:
                    seen.add((of, t))
                    first, last = np.searchsorted(w.start, (ends[of - 1], ends[of]))
                    self._match(t, w, d, int(first), int(last), found[d])
                if found[d].get(label) == 1:
                    continue
                first, last = max(int(w.bounds[d]), place - length + 1), min(int(w.bounds[d + 1]), place + length)
                if self._common(t, set(w.hash[first:last].tolist())):
                    for k in range(first, place + 1):
                        self._match(t, w, d, k, min(k + length, last), found[d])

    def _common(self, t: int, block: set[int]) -> int:
        """How many of a template's words a block has; 0 if they are too few."""
        ordered, least = self.templates[t][:2]
        if len(block) < least:
            return 0
        start = next((k for k, word in enumerate(ordered) if word in block), len(ordered))
        if len(ordered) - start < least:
            return 0
        common = sum(word in block for word in ordered)
        return common if common >= least else 0

    def _match(self, t: int, w: wb.Words, d: int, first: int, last: int, found: dict[str, float]) -> None:
        """Compare a template with the words from `first` to before `last`, which stand in text `d`."""
        ordered, _, label, _, needed, longer, barred = self.templates[t]
        block = set(w.hash[first:last].tolist())
        common = self._common(t, block)
        if not common or not needed <= block or barred & block:
            return
        for rest, near in longer:
            if rest <= set(w.hash[max(w.bounds[d], first - near):min(w.bounds[d + 1], last + near)].tolist()):
                return
        found[label] = max(found.get(label, 0.0), common / len(ordered))


def scan_licenses(df: DataFrame, text: str = "text", templates: dict[str, str] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT,
                  telling: dict[str, str] = TELLING_WORDS) -> DataFrame:
    """Add `n_words`, `phrase_places` (label and first word) and `notices` (label and best containment).

    Words are runs of ASCII letters and digits and of any characters beyond ASCII, with A-Z
    lower-cased. A null or empty text has no words, places or notices. Every line, and every
    run of `block_words` words, that holds at least the share `containment` of a template's
    different words is found, if it has the template's `telling` words, has none that tell a related
    license, and isn't a notice of a longer template that has all words of this one.
    """
    words = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_word_hashes, templates)]))
    frequency = document_frequencies(df, words, text) if len(words) else words
    pair = lambda name, kind: StructType([StructField("label", StringType()), StructField(name, kind)])
    fields = StructType([StructField("n_words", LongType()), StructField("phrase_places", ArrayType(pair("word", LongType()))),
                         StructField("notices", ArrayType(pair("containment", DoubleType())))])
    return add_from_text(df, text, fields, lambda: _Scanner(templates, phrases, telling, containment, words, frequency))
