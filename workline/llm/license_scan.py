"""Licence notices in texts, found by the Dice coefficient of word bigrams with known wordings."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Wordings by licence: short notices, and the passages that open a licence text.  Full texts are in the folder ``licenses``.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "bsd": [
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc-by-4.0": ["Licensed under CC BY 4.0."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0."],
    "cc-by-nd-4.0": ["Licensed under CC BY-ND 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}
#: Least Dice coefficient of a match.
DICE = 0.8

TOKEN = re.compile(r"[^\W_]+")
#: Punctuation after the last word of a notice.
TAIL = re.compile(r"[^\w\s]*")
#: Licences whose full texts go by a shorter name.
SHORT_NAMES = {"bsd-2-clause": "bsd", "bsd-3-clause": "bsd"}
FOUND = "array<struct<license:string,dice:double,start:long,end:long>>"


def known_wordings() -> dict[str, list[str]]:
    """``TEMPLATES`` with the full licence texts."""
    known = {name: list(texts) for name, texts in TEMPLATES.items()}
    for file in sorted(files("workline.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt")
        known.setdefault(SHORT_NAMES.get(name, name), []).append(file.read_text(encoding="utf-8"))
    return known


def bigrams(words: list[str]) -> list[tuple[str, str]]:
    """Pairs of neighbouring words."""
    return list(zip(words, words[1:]))


class Templates:
    """Known wordings in order of size, and which of them hold a bigram."""

    def __init__(self, templates: dict[str, list[str]], dice: float):
        listed = [(bigrams(TOKEN.findall(t.lower())), name) for name, texts in templates.items() for t in texts]
        held = sorted(((frozenset(b), b, name) for b, name in listed if b), key=lambda x: (len(x[0]), x[2]))
        self.dice, self.pairs, self.names = dice, [b for b, _, _ in held], [name for _, _, name in held]
        self.first = [b[0] for _, b, _ in held]
        # Dice >= d needs sizes within a factor of (2 - d) / d, and as many shared bigrams as the template's size divided by it.
        factor = (2 - dice) / dice
        self.least = [len(b) / factor - 1e-9 for b in self.pairs]
        self.longest = [int(len(b) * factor + 1e-9) for _, b, _ in held]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for k, pairs in enumerate(self.pairs):
            for pair in pairs:
                self.holders.setdefault(pair, []).append(k)

    def windows(self, pairs: list[tuple[str, str]], k: int) -> Iterator[tuple[float, float, int, int]]:
        """``margin, dice, first, last`` of the best window from each place where bigrams shared with template ``k`` begin.

        ``margin`` is how many shared bigrams the window has beyond what the wanted coefficient takes.
        """
        known, size, least, longest = self.pairs[k], len(self.pairs[k]), self.least[k], self.longest[k]
        hits = [i for i, pair in enumerate(pairs) if pair in known]
        for at, first in enumerate(hits):
            if at and hits[at - 1] == first - 1 and pairs[first] != self.first[k]:
                continue  # the window that begins one bigram earlier is as good or better
            if bisect_left(hits, first + longest, at) - at < least:
                continue
            seen, shared, best = set(), 0, (0.0, 0.0, 0, 0)
            for i in range(first, min(first + longest, len(pairs))):
                pair = pairs[i]
                if pair not in seen:
                    seen.add(pair)
                    if pair in known:
                        shared += 1
                        if shared >= least and (dice := 2 * shared / (len(seen) + size)) > best[1]:
                            best = (shared - self.dice * (len(seen) + size) / 2, dice, first, i)
            if best[1] >= self.dice:
                yield best


def found_licenses(text: str, templates: Templates) -> list[dict]:
    """Notices anywhere in a text, by place; where several overlap, the one with most shared bigrams beyond need."""
    places = [m.span() for m in TOKEN.finditer(text)]
    pairs = bigrams([text[a:b].lower() for a, b in places])
    shared = Counter(k for pair in templates.holders.keys() & set(pairs) for k in templates.holders[pair])
    near = [(-margin, k, first, last, dice) for k, n in shared.items() if n >= templates.least[k]
            for margin, dice, first, last in templates.windows(pairs, k)]
    taken: list[tuple[int, int, int, float]] = []
    for _, k, first, last, dice in sorted(near):
        at = bisect_left(taken, (first,))
        if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or last + 1 < taken[at][0]):
            taken.insert(at, (first, last + 1, k, dice))
    return [{"license": templates.names[k], "dice": dice, "start": places[first][0], "end": TAIL.match(text, places[last][1]).end()}
            for first, last, k, dice in taken]


def scanned_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, dice: float = DICE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_found, licenses, found``.

    ``found`` lists the passages, anywhere in a text, whose word bigrams have a Dice
    coefficient of at least ``dice`` with a template, with the licence and the place in
    code points; ``licenses`` has their distinct names in order.  Passages do not overlap.
    Null and empty texts have none.
    """
    known = known_wordings() if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Templates(known, dice)
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [found_licenses(text.as_py() or "", held) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, found), pa.int64()),
                 pa.array([sorted({x["license"] for x in f}) for f in found], pa.list_(pa.string())), pa.array(found, kind)],
                ["doc_id", "n_found", "licenses", "found"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scan, f"doc_id long, n_found long, licenses array<string>, found {FOUND}")


def scanned_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return scanned_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
