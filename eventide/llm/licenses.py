"""License notices in documents.

Texts are covered by overlapping windows, at one size for each power of two of
template lengths, so that a notice always lies whole in some window. MinHash
bands of one value each compare windows with templates; their number follows
from the smallest similarity that a window around a notice can have, so that a
notice is missed with a probability of at most ``MISS``. The template's share of
shingles in the window is then counted exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import LETTERS_AND_DIGITS, MULTIPLIERS, Words, hash_words, text_slices

SHINGLE_WORDS = 5
MISS = 0.001

# Notices by SPDX identifier: short ones as authors write them, and the texts that licenses ask to include.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                 "the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                "neighboring rights to this software to the public domain worldwide."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def scan_licenses(docs: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] | None = None,
                  containment: float = 0.8) -> DataFrame:
    """``docs`` without its text, with ``licenses``: an array of ``(license, containment, first_word, last_word)``.

    A template is found where at least ``containment`` of its five-word shingles
    stand within a window of its size, some of them with its version number if it
    names one. Where several licenses match the same words, the one with the highest
    containment in a stretch of its own length counts. Per license the best place is reported, in the order of first
    words. Templates are a short list given in code; those of
    fewer than five words are rejected.

    The whole text is searched. Null and empty texts have no licenses. A column
    named ``licenses`` is replaced.
    """
    names, sets, versions = [], [], []
    for name, text in TEMPLATES if templates is None else templates:
        shingles = np.unique(hash_words(text, LETTERS_AND_DIGITS).shingles(SHINGLE_WORDS)[0])
        if not len(shingles):
            raise ValueError(f"The template of {name!r} has fewer than {SHINGLE_WORDS} words")
        names.append(name)
        sets.append(shingles)
        versions.append(_version_shingles(text))
    others = [c for c in docs.columns if c not in (text_col, "licenses")]
    bands = number_of_bands(containment)
    found_type = pa.struct([("license", pa.string()), ("containment", pa.float64()),
                            ("first_word", pa.int64()), ("last_word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for first, data, offsets in text_slices(batch.column(0)):
                words = Words(data, offsets, LETTERS_AND_DIGITS)
                shingles, at = words.shingles(SHINGLE_WORDS)
                bounds = np.searchsorted(at, words.bounds)
                for template, begin, end in _windows_like(shingles, sets, bands):
                    for row in range(np.searchsorted(bounds, begin, "right") - 1, np.searchsorted(bounds, end)):
                        low, high = max(begin, bounds[row]), min(end, bounds[row + 1])
                        hits = low + np.flatnonzero(np.isin(shingles[low:high], sets[template]))
                        share = len(np.unique(shingles[hits])) / len(sets[template])
                        if share >= containment and (not len(versions[template])
                                                     or np.isin(versions[template], shingles[hits]).any()):
                            # A neighbouring notice can share many shingles: the densest stretch is the place.
                            ends = np.searchsorted(hits, hits + len(sets[template]))
                            start = int(np.argmax(ends - np.arange(len(hits))))
                            dense = hits[start:ends[start]]
                            place = at[dense[[0, -1]]] - words.bounds[row]
                            rank = (len(dense) / len(sets[template]), len(sets[template]))
                            found[first + row].append((rank, {
                                "license": names[template], "containment": share, "first_word": int(place[0]),
                                "last_word": int(place[1]) + SHINGLE_WORDS - 1}))
            licenses = [_best_places(x) for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(licenses, pa.list_(found_type))],
                                             names=[*batch.schema.names[1:], "licenses"])

    empty = F.expr("cast(null as array<struct<license:string,containment:double,first_word:long,last_word:long>>)")
    schema = docs.select(*others).withColumn("licenses", empty).schema
    return docs.select(F.col(text_col).cast("string"), *others).mapInArrow(run, schema)


def number_of_bands(containment: float, miss: float = MISS) -> int:
    """Bands of one value needed to miss a notice with probability ``miss`` at most.

    A template fills more than half of its size class, and a window is one and a
    half classes long, which bounds their Jaccard similarity from below.
    """
    least = 0.5 * containment / (1.5 + 0.5 * (1 - containment))
    return math.ceil(math.log(miss) / math.log(1 - least))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document, ``(doc_id, licenses)``."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))


def _version_shingles(text: str) -> np.ndarray:
    """The shingles of a template that hold its whole version number, and the word after it if there is one."""
    words = re.findall("[A-Za-z0-9]+", text)
    numbers = [i for i, word in enumerate(words) if re.search("[0-9]", word)]
    if not numbers:
        return np.empty(0, np.uint64)
    first, last = numbers[0], min(numbers[-1] + 1, len(words) - 1)
    starts = range(max(0, last - SHINGLE_WORDS + 1), min(first, len(words) - SHINGLE_WORDS) + 1)
    parts = [" ".join(words[i:i + SHINGLE_WORDS]) for i in starts]
    return np.array([hash_words(x, LETTERS_AND_DIGITS).shingles(SHINGLE_WORDS)[0][0] for x in parts], np.uint64)


def _best_places(matches: list[tuple[tuple[float, int], dict]]) -> list[dict]:
    """The best match of each license, without those that mostly lie on words of a better match of another."""
    if not matches:
        return []
    owners = np.full(1 + max(x["last_word"] for _, x in matches), -1)
    numbers: dict[str, int] = {}
    best: dict[str, dict] = {}
    for _, match in sorted(matches, key=lambda x: (-x[0][0], -x[0][1], x[1]["first_word"])):
        number = numbers.setdefault(match["license"], len(numbers))
        place = owners[match["first_word"]:match["last_word"] + 1]
        if 2 * np.count_nonzero((place >= 0) & (place != number)) <= len(place):
            place[place < 0] = number
            best.setdefault(match["license"], match)
    return sorted(best.values(), key=lambda x: (x["first_word"], x["license"]))


def _windows_like(shingles: np.ndarray, sets: list[np.ndarray], bands: int) -> list[tuple[int, int, int]]:
    """``(template, begin, end)`` of the windows that share a MinHash value with a template of their size."""
    found: set[tuple[int, int, int]] = set()
    classes: dict[int, list[int]] = {}
    for template, members in enumerate(sets):
        classes.setdefault(1 << (len(members) - 1).bit_length(), []).append(template)
    none = np.uint64((1 << 64) - 1)
    for multiplier in MULTIPLIERS[:bands]:
        blocks, step = shingles * multiplier, 1
        for size in range(max(classes).bit_length()):
            size = 1 << size
            if size >= 4:
                blocks = np.append(blocks, none) if len(blocks) % 2 else blocks
                blocks, step = np.minimum(blocks[0::2], blocks[1::2]), size // 2
            if size not in classes or not len(blocks):
                continue
            least = blocks
            if size > 1:
                wide = np.concatenate([blocks, [none, none]])
                least = np.minimum(np.minimum(wide[:-2], wide[1:-1]), wide[2:])
            for template in classes[size]:
                for window in np.flatnonzero(least == (sets[template] * multiplier).min()).tolist():
                    end = window * step + (1 if size == 1 else 3 * step)
                    found.add((template, window * step, min(end, len(shingles))))
    return sorted(found)
