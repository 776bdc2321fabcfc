"""Licence notices, standard headers and full licence texts in documents.

Every line of a text, the whole text, and the words from every place on, as many as a
template has, are normalised (lower case, punctuation as space) and compared with that
template by the Dice coefficient of their word bigrams: twice the shared bigrams over the
sum of both counts. So a licence is found across line ends and inside longer lines too.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from allelescope.functions.shipping import ship_by_value
from allelescope.llm import words as wd

#: One-sentence notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "all-rights-reserved": "All rights reserved.",
}
GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
)
#: What the licences ask to be put at the top of a source file.
HEADERS = {
    "AGPL-3.0": GNU.format("Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES '
        "OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."
    ),
    "GPL-2.0": GNU.format("General Public License", "2"),
    "GPL-3.0": GNU.format("General Public License", "3"),
    "LGPL-2.1": GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU.format("Lesser General Public License", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
}
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b == 10 or b > 127 or chr(b).isalnum() else 32 for b in range(256))


def bigrams(text: str) -> np.ndarray:
    """Sorted hashes of the word bigrams of a text, repeats included."""
    return np.sort(wd.window_hashes(wd.split_words([text.encode().translate(PLAIN)]).hashes, 2))


def dice(a: np.ndarray, b: np.ndarray) -> float:
    """Dice coefficient of two sorted lists with repeats; 0 if both are empty."""
    values = np.intersect1d(a, b)
    count = lambda x: np.searchsorted(x, values, side="right") - np.searchsorted(x, values)
    return 2 * int(np.minimum(count(a), count(b)).sum()) / max(len(a) + len(b), 1)


def default_templates() -> list[tuple[str, str]]:
    """Name and text of all notices, headers and full licence texts that come with the library."""
    full = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files("allelescope.llm").joinpath("licences").iterdir()]
    return [*NOTICES.items(), *HEADERS.items(), *sorted(full)]


def windows(hits: tuple[np.ndarray, np.ndarray, np.ndarray], held: np.ndarray, length: int, first: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Dice coefficient of a template of `length` bigrams with as many from every place on,
    or as many as are `left` in the text that begins at `first`.

    `hits`: place, value and start of its value's run for known bigrams, sorted by value and
    place; `held`: how often the template holds each value. A bigram counts in the windows
    that hold fewer than `held` earlier ones of its value."""
    at, value, run = hits
    mine = np.flatnonzero(held[value])
    back = mine - held[value[mine]]
    before = np.where(back >= run[mine], at[np.maximum(back, 0)], -1)
    place = at[mine]
    begin = np.maximum(np.maximum(before, place - length) + 1, first[place])
    change = np.bincount(begin, minlength=len(left) + 1) - np.bincount(place + 1, minlength=len(left) + 1)
    return 2 * np.cumsum(change)[:-1] / (np.minimum(left, length) + length)


def scan(texts: list[bytes], templates: list[tuple[str, np.ndarray]], threshold: float) -> list[dict[str, float]]:
    """For each text, the licences found with their best score."""
    found: list[list[tuple[int, int, float, str]]] = [[] for _ in texts]
    templates = [(name, template) for name, template in templates if len(template)]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(template for _, template in templates)]))
    helds = [np.bincount(np.searchsorted(vocabulary, template), minlength=len(vocabulary)) for _, template in templates]
    for i, j in wd.blocks(texts):
        lines = [text.translate(PLAIN).split(b"\n") for text in texts[i:j]]
        counts = np.array([len(x) for x in lines])
        words = wd.split_words([line for own in lines for line in own])
        pairs = wd.window_hashes(words.hashes, 2)
        if not len(pairs):
            continue
        last = np.cumsum(counts)
        start, end = words.bounds[last - counts], words.bounds[last]
        text = np.concatenate([np.repeat(np.arange(i, j), counts), np.arange(i, j)])
        begin = np.concatenate([words.bounds[:-1], start])
        size = np.concatenate([words.bounds[1:], end]) - begin - 1
        owner, first = (np.repeat(x, end - start)[: len(pairs)] for x in (np.arange(i, j), start))
        left = np.repeat(end, end - start)[: len(pairs)] - np.arange(len(pairs)) - 1
        value = np.minimum(np.searchsorted(vocabulary, pairs), len(vocabulary) - 1)
        at = np.flatnonzero((vocabulary[value] == pairs) & (left > 0))
        at = at[np.argsort(value[at], kind="stable")]
        hits = at, value[at], np.searchsorted(value[at], value[at])
        seen = np.bincount(hits[1], minlength=len(vocabulary))
        for (name, template), held in zip(templates, helds):
            least, most = len(template) * threshold / (2 - threshold), len(template) * (2 - threshold) / threshold
            if np.minimum(seen, held).sum() < least:
                # Not even all texts of the block together hold enough of it.
                continue
            score = windows(hits, held, len(template), first, left)
            good = np.flatnonzero(score >= threshold)
            # Of neighbouring places the best one stands for all.
            runs = np.cumsum(np.diff(good, prepend=-2) > 1) + owner[good]
            order = np.lexsort((-score[good], runs))
            for k in good[order[np.unique(runs[order], return_index=True)[1]]].tolist():
                found[owner[k]].append((k, k + min(int(left[k]), len(template)), float(score[k]), name))
            known = np.zeros(len(pairs) + 1, np.int64)
            known[at[held[hits[1]] > 0] + 1] = 1
            known = np.cumsum(known)
            near = np.flatnonzero((size >= least) & (size <= most) & (size > 0))
            shared = known[begin[near] + size[near]] - known[begin[near]]
            for k in near[2 * shared >= threshold * (size[near] + len(template))].tolist():
                alike = dice(np.sort(pairs[begin[k] : begin[k] + size[k]]), template)
                if alike >= threshold:
                    found[text[k]].append((int(begin[k]), int(begin[k] + size[k]), alike, name))
    return [best(own) for own in found]


def best(matches: list[tuple[int, int, float, str]]) -> dict[str, float]:
    """Best score of each name among matches (begin, end, score, name), without those that
    have more than half of the longer piece in common with a better match: templates can
    differ in a version number alone."""
    scores: dict[str, float] = {}
    kept: list[tuple[int, int, float, str]] = []
    for match in sorted(set(matches), key=lambda x: -x[2]):
        begin, end, score, name = match
        # Pieces with so much in common begin less than a length apart.
        near = kept[bisect_left(kept, (2 * begin - end,)) : bisect_left(kept, (end,))]
        if not any(s > score and 2 * (min(end, e) - max(begin, b)) > max(end - begin, e - b) for b, e, s, _ in near):
            insort(kept, match)
            scores.setdefault(name, score)
    return scores


def with_licences(docs: DataFrame, templates: dict[str, str] | None = None, threshold: float = 0.9, text_col: str = "text") -> DataFrame:
    """`docs` with `licences`: an array of (licence, score), best first, then by name.

    Empty for a null or empty text and for one that matches no template. A template of
    fewer than two words matches nothing. A column of that name is replaced.
    """
    for module in (wd, __name__):
        ship_by_value(module)
    given = default_templates() if templates is None else templates.items()
    docs, known = docs.drop("licences"), [(name, bigrams(text)) for name, text in given]
    kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64())]))

    def find(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(text_col).cast(pa.large_binary()).to_pylist()]
            rows = [[{"licence": n, "score": s} for n, s in sorted(f.items(), key=lambda x: (-x[1], x[0]))] for f in scan(texts, known, threshold)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, "licences"])

    licence = T.StructType().add("licence", "string").add("score", "double")
    return docs.mapInArrow(find, T.StructType([*docs.schema.fields]).add("licences", T.ArrayType(licence)))
