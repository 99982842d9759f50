"""Licences of the files of a code or document tree.

A file's own licence comes from the licence texts and standard headers in it, and from
its other licensing sentences: each is compared with the usual notices of known
licences by the cosine of sparse TF-IDF vectors, computed as a join on words.  A file without one takes the licence of the nearest directory
above it that has a licence file, found by a join on its ancestor directories.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.licence_passages import CREATIVE_COMMONS_NAMES, find_passages
from churnlens.llm.storage import stored

#: Sentences with which works are put under a licence, by SPDX id.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
    ],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
}
for _licence, _name in CREATIVE_COMMONS_NAMES.items():
    NOTICES[_licence] = [
        f"Licensed under CC {_licence[3:-4]} 4.0.",
        f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
    ]
LICENCE_FILE = r"(?i)^(licen[cs]es?|copying|unlicense)([-._].*)?$"
_LICENSING = r"(?i)licen[cs]e|permission is hereby|public domain|creative commons"
_SENTENCE = r"[\r\n]+|(?<=[.;!?][^\p{L}\p{N}\s]{0,3})\s+(?=\p{Lu})"
_WORD = r"[^\p{L}\p{N}]+"


def _words(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9]+", text.lower()) if w]


def _notice_terms() -> tuple[list[tuple[str, int, str, float, float]], float]:
    """Unit-length TF-IDF weights of every notice, with each word's IDF, and the IDF of words in none."""
    notices = [(licence, Counter(_words(text))) for licence, texts in NOTICES.items() for text in texts]
    seen = Counter(word for _, words in notices for word in words)
    idf = {word: 1 + math.log((1 + len(notices)) / (1 + n)) for word, n in seen.items()}
    rows = []
    for number, (licence, words) in enumerate(notices):
        norm = math.sqrt(sum((n * idf[w]) ** 2 for w, n in words.items()))
        rows += [(licence, number, word, n * idf[word] / norm, idf[word]) for word, n in words.items()]
    return rows, 1 + math.log(1 + len(notices))


def own_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """``path``, ``licence`` and ``score`` of each licence that a file's texts, headers and sentences put it under.

    A licence text or header counts for the most similar known one, and a sentence
    outside of them for its most similar notice, if the cosine is ``least`` or
    more; ties go to the licence first in the alphabet.  Texts that are null or
    name no licence give no row.
    """
    spark = files.sparkSession
    terms, rare = _notice_terms()
    notices = spark.createDataFrame(terms, "licence string, notice int, word string, weight double, idf double")
    # The notices are the constants above.
    known = F.broadcast(notices.groupBy("word").agg(F.first("idf").alias("idf"), F.collect_list(F.struct("licence", "notice", "weight")).alias("uses")))
    named = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    sentences = F.filter(F.split("text", _SENTENCE), lambda s: s.rlike(_LICENSING))
    sentences = F.when(F.col("text").rlike(_LICENSING), F.array_distinct(sentences)).alias("sentences")
    read = find_passages(named, least).where((F.size("found") > 0) | F.col("text").rlike(_LICENSING))
    read = stored(read.select("path", "found", sentences), "licensing")
    counted = (
        read.select("path", F.explode("sentences").alias("sentence"))
        .select("path", F.xxhash64("sentence").alias("sentence"), F.explode(F.split(F.lower("sentence"), _WORD)).alias("word"))
        .where(F.col("word") != "")
        .groupBy("path", "sentence", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(known, "word", "left")
        .withColumn("own", F.col("n") * F.coalesce("idf", F.lit(rare)))
    )
    lengths = counted.groupBy("path", "sentence").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("norm"))
    products = (
        counted.select("path", "sentence", "own", F.explode("uses").alias("use"))
        .groupBy("path", "sentence", "use.licence", "use.notice")
        .agg(F.sum(F.col("own") * F.col("use.weight")).alias("product"))
    )
    best = (
        products.join(lengths, ["path", "sentence"])
        .withColumn("score", F.round(F.col("product") / F.col("norm"), 9))
        .groupBy("path", "sentence")
        .agg(F.min(F.struct(-F.col("score"), F.col("licence"))).alias("best"))
        .select("path", F.col("best.licence").alias("licence"), (-F.col("best.col1")).alias("score"))
    )
    passages = read.select("path", F.inline("found"))
    return best.where(F.col("score") >= least).unionByName(passages).groupBy("path", "licence").agg(F.max("score").alias("score"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path``, ``licences`` (sorted SPDX ids), ``origin`` and ``directory`` of every file.

    ``origin`` is "own", "inherited" (from the licence files of ``directory``, the
    nearest one above or beside the file that has any) or "none".  Paths use "/"
    and repeat once in the result however many rows have them; a null path is left
    out.
    """
    own = own_licences(files, path_col, text_col).groupBy("path").agg(F.array_sort(F.collect_set("licence")).alias("own"))
    paths = files.select(F.col(path_col).alias("path")).where(F.col("path").isNotNull()).distinct()
    named = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    directories = (
        own.where(named)
        .select(_directory(F.col("path")).alias("directory"), F.explode("own").alias("licence"))
        .groupBy("directory")
        .agg(F.array_sort(F.collect_set("licence")).alias("above"))
    )
    parts = F.split(_directory(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        paths.select("path", F.explode(F.array_distinct(above)).alias("directory"))
        .join(directories, "directory")
        .groupBy("path")
        .agg(F.max(F.struct(F.length("directory").alias("deep"), "directory", "above")).alias("near"))
    )
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("near").isNotNull(), "inherited").otherwise("none")
    return (
        paths.join(own, "path", "left")
        .join(nearest, "path", "left")
        .select(
            "path",
            F.coalesce("own", "near.above", F.array().cast("array<string>")).alias("licences"),
            origin.alias("origin"),
            F.when(F.col("own").isNull(), F.col("near.directory")).alias("directory"),
        )
    )
