"""License notices in documents.

A notice may stand anywhere in a long text, so each text is read in overlapping windows as long as the template. The
MinHash values of a window are its bands, of one row each: where window and template share a part s of their shingles
it is retrieved with probability 1 - (1 - s) ** bands, over 0.999 for s = 0.5 and ten bands. Each retrieved place is
then compared shingle by shingle.

Templates are the whole texts in ``license_texts`` and the usual notices that refer to them. Where places overlap, as a
notice within the text of its license does, the fullest match stays.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.textblocks import BASE, mix, text_blocks

SHINGLE_WORDS = 5
BANDS = 10
RESULT = "doc_id long, license string, start_byte long, end_byte long, containment double"

# Usual wording of license notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License"),
]

# What notices call a license after "licensed under" and the like, by SPDX identifier.
NAMES = [
    ("MIT", "the MIT License"), ("ISC", "the ISC License"), ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("GPL-1.0", "the GNU General Public License, version 1"), ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"), ("GPL-2.0", "the GNU General Public License v2.0"),
    ("GPL-3.0", "the GNU General Public License v3.0"), ("GPL-2.0", "the GPL v2"), ("GPL-3.0", "the GPL v3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"), ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"), ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
]
VERBS = ["licensed", "released", "distributed", "published", "available"]


def usual_templates() -> list[tuple[str, str]]:
    """Pairs of an SPDX identifier and a wording: whole license texts and notices."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (resources.files(__package__) / "license_texts").iterdir()]
    notices = [(license, f"{verb} under {name}") for license, name in NAMES for verb in VERBS]
    return sorted(texts) + NOTICES + notices

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOLD = np.zeros(256, np.uint8)
for _c in range(256):
    if _WORD.fullmatch(bytes([_c]).lower()):
        _FOLD[_c] = bytes([_c]).lower()[0]


def word_shingles(text: bytes) -> list[tuple[bytes, ...]]:
    """Runs of five lower-case words; signs only separate words."""
    words = _WORD.findall(text.lower())
    return [tuple(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]


def fullest_span(region: list[tuple[bytes, ...]], hits: list[int], reach: int) -> list[int]:
    """The places from some hit on, within ``reach``, that hold the most different shingles, each at its first place."""
    seen: Counter[tuple[bytes, ...]] = Counter()
    best, end = (0, 0, 0), 0
    for begin, head in enumerate(hits):
        while end < len(hits) and hits[end] < head + reach:
            seen[region[hits[end]]] += 1
            end += 1
        if len(seen) > best[0]:
            best = len(seen), begin, end
        seen[region[head]] -= 1
        if not seen[region[head]]:
            del seen[region[head]]
    places: dict[tuple[bytes, ...], int] = {}
    for i in hits[best[1]:best[2]]:
        places.setdefault(region[i], i)
    return sorted(places.values())


def fullest_matches(found: list[tuple[int, tuple]]) -> list[tuple]:
    """Of places that overlap in a text, those of greatest weight; a place begins with its text, name, start and end."""
    taken: dict[int, list[tuple[int, int]]] = defaultdict(list)
    kept = []
    for _, place in sorted(found, key=lambda f: (-f[0], f[1])):
        text, _, start, end, *_ = place
        at = bisect(taken[text], (start, end))
        before, after = taken[text][at - 1:at] if at else [], taken[text][at:at + 1]
        if all(b <= start for _, b in before) and all(a >= end for a, _ in after):
            taken[text].insert(at, (start, end))
            kept.append(place)
    return sorted(kept)


class HashedWords:
    """Hashes of the word shingles of a block of bytes, with the place of every word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        folded = np.append(_FOLD[data], np.uint8(0))
        inside = folded > 0
        cut = np.append(False, inside[:-1])
        cut[offsets] = False  # a word ends with its text
        self.start = np.flatnonzero(inside & ~cut)
        closed = inside & np.append(~inside[1:], True)
        closed[offsets[1:] - 1] |= inside[offsets[1:] - 1]
        self.end = np.flatnonzero(closed) + 1
        power = np.full(len(folded), BASE, np.uint64)
        power[0] = 1
        power = np.cumprod(power)
        undo = np.full(len(folded), pow(BASE, -1, 1 << 64), np.uint64)
        undo[0] = 1
        undo = np.cumprod(undo)
        sums = np.append(np.uint64(0), np.cumsum(folded * power))
        word = mix((sums[self.end] - sums[self.start]) * undo[self.start])
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        n = max(0, len(word) - SHINGLE_WORDS + 1)
        shingle = np.zeros(n, np.uint64)
        for i in range(SHINGLE_WORDS):
            shingle = shingle * np.uint64(BASE) + word[i:i + n]
        self.shingle = mix(shingle)


def _seeds() -> np.ndarray:
    return mix(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(BASE))


def _search(templates: list[tuple[str, str]], min_containment: float):
    """Arrow function over (text, doc_id): the places of each text that hold a template."""
    by_size: dict[int, list[tuple[str, frozenset, np.ndarray]]] = defaultdict(list)
    for name, body in templates:
        body = body.encode()
        hashed = HashedWords(np.frombuffer(body, np.uint8), np.array([0, len(body)])).shingle
        if len(hashed):
            lowest = np.array([mix(hashed ^ s).min() for s in _seeds()])
            by_size[len(hashed)].append((name, frozenset(word_shingles(body)), lowest))

    def search_block(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str, int, int, float]]:
        words = HashedWords(data, offsets)
        if not len(words.shingle):
            return []
        retrieved: dict[tuple[int, int], set[int]] = defaultdict(set)  # (template size, its number) -> window starts
        for seed_number, seed in enumerate(_seeds()):
            # Windows may reach beyond the block, so that a text somewhat shorter than the template is seen too.
            lowest_of, width = np.append(mix(words.shingle ^ seed), np.full(max(by_size), ~np.uint64(0))), 1
            for size, group in sorted(by_size.items()):
                while 2 * width <= size:
                    lowest_of, width = np.minimum(lowest_of[:-width], lowest_of[width:]), 2 * width
                step, rest = max(1, size // 4), size - width
                windows = np.minimum(lowest_of[:len(lowest_of) - rest:step], lowest_of[rest::step])
                for number, (_, _, lowest) in enumerate(group):
                    retrieved[size, number].update((np.flatnonzero(windows == lowest[seed_number]) * step).tolist())
        found = []
        for (size, number), places in retrieved.items():
            name, wanted, _ = by_size[size][number]
            last = 0  # words up to here belong to a place that is already found
            for at in sorted(places):
                text = int(words.text[min(at + size // 2, len(words.text) - 1)])
                low, high = np.searchsorted(words.text, [text, text + 1])
                first, end = max(low, at - size, last), min(high, at + 2 * size + SHINGLE_WORDS)
                region = word_shingles(data[words.start[first]:words.end[end - 1]].tobytes()) if end > first else []
                hits = [i for i, s in enumerate(region) if s in wanted]
                hits = fullest_span(region, hits, size + size // 4 + 1)
                if len(hits) >= min_containment * len(wanted):
                    last = first + hits[-1] + SHINGLE_WORDS
                    # A missing shingle weighs more than one found: "version 2" is no long notice of version 3.
                    found.append((len(hits) - 3 * (len(wanted) - len(hits)),
                                  (text, name, int(words.start[first + hits[0]] - offsets[text]),
                                   int(words.end[last - 1] - offsets[text]), len(hits) / len(wanted))))
        return fullest_matches(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RESULT.split(", ")]
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(0)):
                if found := search_block(data, offsets):
                    text, *rest = zip(*found)
                    ids = batch.column(1).take(pa.array([row + t for t in text]))
                    yield pa.record_batch([ids, *map(pa.array, rest)], names)

    return run


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, text: str = "text",
                  min_containment: float = 0.8) -> DataFrame:
    """Find the places where a document holds at least ``min_containment`` of a template's five-word shingles.

    ``templates`` are pairs of a license name and a wording of its notice of five words or more; they are sent to
    every task, so they should stay within some megabytes. Returns one row per place: doc_id, license, start and end
    in UTF-8 bytes, and the share of the template's shingles found; of overlapping places only the fullest match. Case, white space and signs are ignored. Null,
    empty and very short texts give no rows; repeated rows give theirs again. Other columns are ignored.
    """
    texts = docs.select(F.col(text).cast("string"), F.col("doc_id").cast("long").alias("doc_id"))
    return texts.mapInArrow(_search(templates or usual_templates(), min_containment), RESULT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
