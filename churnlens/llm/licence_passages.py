"""Whole licence texts and standard file headers inside texts.

A passage is found by the runs of words that it shares with a known text, whatever
line breaks and comment signs stand between the words.  As many words as the known
text has are then compared with it by the cosine of their TF-IDF vectors.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from importlib.resources import files as package_files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from churnlens.llm.text import byte_values, mixed, slices, utf8, words

_GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by"
    " the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
_GNU_ONLY = (
    "is free software; you can redistribute it and/or modify it under the terms of the GNU {0} version {1}"
    " as published by the Free Software Foundation."
)
_CREATIVE_COMMONS = (
    "Creative Commons {0} 4.0 International Public License. By exercising the Licensed Rights (defined below), You accept and"
    " agree to be bound by the terms and conditions of this Creative Commons {0} 4.0 International Public License (\"Public"
    " License\"). To the extent this Public License may be interpreted as a contract, You are granted the Licensed Rights in"
    " consideration of Your acceptance of these terms and conditions, and the Licensor grants You such rights in consideration"
    " of benefits the Licensor receives from making the Licensed Material available under these terms and conditions."
)
GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
CREATIVE_COMMONS_NAMES = {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}
#: Standard headers, and the beginnings of licences whose whole text is not in ``licence_texts``, by SPDX id.
HEADERS = [(licence, form.format(*name)) for licence, name in GNU_NAMES.items() for form in (_GNU, _GNU_ONLY)]
HEADERS += [(licence, _CREATIVE_COMMONS.format(name)) for licence, name in CREATIVE_COMMONS_NAMES.items()]
HEADERS += [
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the"
        " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable"
        " law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT"
        " WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]
#: Words in a run.
RUN = 4
_VALUES = byte_values(np.array([b >= 128 or chr(b).isalnum() for b in range(256)]))


class Known(NamedTuple):
    """Licences with the word counts of their texts, and where each run of words stands in these."""

    licences: list[str]
    sizes: list[int]
    counts: list[Counter]
    idf: dict[int, float]
    runs: np.ndarray
    places: dict[int, list[tuple[int, int]]]


def _runs(hashes: np.ndarray) -> np.ndarray:
    runs = hashes[: max(0, len(hashes) - RUN + 1)].copy()
    for i in range(1, RUN):
        runs = mixed(runs * np.uint64(0xA24BAED4963EE407) + hashes[i : i + len(runs)])
    return runs


def known_texts() -> Known:
    folder = package_files("churnlens.llm") / "licence_texts"
    whole = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in sorted(folder.iterdir(), key=lambda f: f.name)}
    # But for its name, its preamble and section 13, the Affero licence has the words of the GPL.
    whole["AGPL-3.0"] = re.sub(r"(?i)(gnu)(\s+general\s+public\s+license)", r"\1 Affero\2", whole["GPL-3.0"])
    texts = HEADERS + [*whole.items()]
    counts, sizes, places = [], [], defaultdict(list)
    for number, (_, text) in enumerate(texts):
        raw = np.frombuffer(text.encode(), np.uint8)
        hashes = words(raw, np.array([0, len(raw)]), _VALUES).hash
        sizes.append(len(hashes))
        counts.append(Counter(hashes.tolist()))
        for at, run in enumerate(_runs(hashes).tolist()):
            places[run].append((number, at))
    seen = Counter(word for own in counts for word in own)
    idf = {word: 1 + math.log((1 + len(texts)) / (1 + n)) for word, n in seen.items()}
    return Known([licence for licence, _ in texts], sizes, counts, idf, np.array(sorted(places), np.uint64), dict(places))


def _cosine(a: Counter, b: Counter, idf: dict[int, float], rare: float) -> float:
    weight = lambda own: math.sqrt(sum((n * idf.get(word, rare)) ** 2 for word, n in own.items()))
    return sum(n * b[word] * idf.get(word, rare) ** 2 for word, n in a.items() if word in b) / (weight(a) * weight(b))


def _passages(hashes: np.ndarray, hits: list[tuple[int, int]], known: Known, least: float) -> list[tuple[float, int, int, int]]:
    """Score, number of the known text, and first and last word of each similar passage."""
    begins = defaultdict(list)
    for at, run in hits:
        for number, place in known.places[run]:
            begins[number].append(at - place)
    rare, found = 1 + math.log(1 + len(known.sizes)), []
    for number, own in begins.items():
        size = known.sizes[number]
        step = max(4, size // 8)
        bins = defaultdict(list)
        for begin in own:
            bins[begin // step].append(begin)
        for place in sorted(bins, key=lambda b: -len(bins[b])):
            near = [begin for b in (place - 1, place, place + 1) for begin in bins.get(b, ())]
            if place not in bins or 10 * len(near) < size:
                continue
            for b in (place - 1, place, place + 1):
                bins.pop(b, None)
            begin = sorted(near)[len(near) // 2]
            first, last = max(0, begin), min(len(hashes), begin + size)
            score = _cosine(Counter(hashes[first:last].tolist()), known.counts[number], known.idf, rare) if first < last else 0
            if score >= least:
                found.append((score, number, first, last))
    return found


def _best(found: list[tuple[float, int, int, int]]) -> list[tuple[float, int]]:
    """Of passages that overlap, the most similar one, and the longest of equals.

    Whole licence texts come before headers, which many of them quote.
    """
    kept: list[tuple[float, int, int, int]] = []
    for own in sorted(found, key=lambda f: (f[1] < len(HEADERS), -round(f[0], 3), f[2] - f[3], f[1])):
        if all(own[3] <= other[2] or other[3] <= own[2] for other in kept):
            kept.append(own)
    return [(score, number) for score, number, _, _ in kept]


def find_passages(files: DataFrame, least: float) -> DataFrame:
    """``path``, ``text`` without the passages found in it, and these as ``found`` (licence, score)."""
    shared = files.sparkSession.sparkContext.broadcast(known_texts())

    def run(batches):
        known = shared.value
        for batch in batches:
            data, starts = utf8(batch.column(1))
            found, changed, rest = [[] for _ in range(batch.num_rows)], np.zeros(batch.num_rows, bool), []
            for low, _, part, begin in slices(data, starts):
                text = words(part, begin, _VALUES)
                runs = _runs(text.hash)
                at = np.flatnonzero(known.runs[np.minimum(np.searchsorted(known.runs, runs), len(known.runs) - 1)] == runs)
                owner = np.searchsorted(text.first, at, side="right") - 1
                for row in np.unique(owner).tolist():
                    first, last = int(text.first[row]), int(text.first[row + 1])
                    own = at[owner == row]
                    passages = _passages(text.hash[first:last], list(zip((own - first).tolist(), runs[own].tolist())), known, least)
                    if not passages:
                        continue
                    found[low + row] = [{"licence": known.licences[number], "score": score} for score, number in _best(passages)]
                    keep = np.ones(begin[row + 1] - begin[row], bool)
                    for _, _, a, b in passages:
                        keep[text.begin[first + a] - begin[row] : text.end[first + b - 1] - begin[row]] = False
                    # A line break keeps what stood before a passage apart from what follows.
                    bytes_ = np.where(keep, part[begin[row] : begin[row + 1]], 10).astype(np.uint8)
                    changed[low + row] = True
                    rest.append(bytes_.tobytes().decode(errors="ignore"))
            column = batch.column(1)
            column = pc.replace_with_mask(column, pa.array(changed), pa.array(rest, column.type)) if rest else column
            kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), column, pa.array(found, kind)], names=["path", "text", "found"])

    return files.mapInArrow(run, "path string, text string, found array<struct<licence:string,score:double>>")
