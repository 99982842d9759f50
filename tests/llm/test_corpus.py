"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import weakref
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
import pytest
from churnlens.llm.contamination import contaminated, find_benchmark, hit_words
from churnlens.llm.html_text import extract_text, render
from churnlens.llm.language import codewords, fit_language_model, identify_language
from churnlens.llm.licences import scan_licences
from churnlens.llm.nearest import nearest_neighbours
from churnlens.llm.packing import WordIds, pack_documents, plan_packing
from churnlens.llm.quality import fit_quality_model, score_quality
from churnlens.llm.repeats import remove_repeats, repeated_passages
from churnlens.llm.shards import shard_rows

# All texts below are made up for the tests.
RANDOM = random.Random(3)
VOCABULARY = ["".join(RANDOM.choices("abcdefgé", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=words))


PASSAGE, BASE = prose(60), prose(120).split()
NEAR = [" ".join(BASE[:i] + ["changed"] + BASE[i + 1 :]) for i in (3, 40, 80, 110)]
TEXTS = [None, "", "  \n", "word", "word", "x" * 700, "ab " * 300, prose(50) + PASSAGE + prose(50), PASSAGE + prose(9)]
TEXTS += [" ".join(BASE), " ".join(BASE), *NEAR, "é" * 150 + prose(3), "ü" + "é" * 150, prose(20000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, one of them twice, and columns named like those that operators add."""
    rows = [(i, text, "old", -1.0, -1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[8:9], "doc_id long, text string, items string, score double, shard int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_bytes_match_brute_force(docs, empty):
    raw = [(text or "").encode() for text in TEXTS] + [(TEXTS[8]).encode()]
    seen: dict[bytes, int] = {}
    for text in raw:
        for i in range(len(text) - 199):
            seen[text[i : i + 200]] = seen.get(text[i : i + 200], 0) + 1
    expected = {}
    for number, text in enumerate(raw[:-1]):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = True
        if covered.any():
            expected[number] = bytes(np.frombuffer(text, np.uint8)[~covered])
    assert {row["id"]: bytes(row["kept"]) for row in repeated_passages(docs).collect()} == expected
    cut = remove_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeated_passages(empty).count() == 0


def test_nearest_are_exact_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (900, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] * 6), (1003, [None] * 6), (1004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=5).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 900, 100):
        if vectors[query].any():
            order = [i for i in range(900) if i != query and vectors[i].any()]
            order.sort(key=lambda i: (-(vectors[i] @ vectors[query]), i))
            expected += [(query, rank + 1, i, float(vectors[i] @ vectors[query])) for rank, i in enumerate(order[:5])]
    assert [tuple(row) for row in found] == expected
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_benchmark_windows_match_brute_force(spark, docs, empty):
    items = [(1, PASSAGE.upper()), (2, "word"), (3, None), (3, "..."), (None, " ".join(BASE[5:30]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add("null" if item is None else str(item))
    found = find_benchmark(docs, benchmark).select("doc_id", "n_words", hit_words(), "items", contaminated())
    for number, count, hit, names, flag in found.collect():
        words, covered, seen = split(TEXTS[number]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    covered |= set(range(i, i + size))
                    seen |= windows[tuple(words[i : i + size])]
        assert (count, hit, names) == (len(words), len(covered), sorted(seen))
        assert flag == (len(covered) > 0 and 20 * len(covered) >= len(words))
    assert find_benchmark(empty, benchmark).count() == 0
    assert find_benchmark(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_packing_uses_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, length=128).collect()
    ids, sequences = {}, {}
    for row in sorted(rows, key=lambda r: r["start"]):
        ids.setdefault(row["doc_id"], []).extend(row["ids"])
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for number, text in enumerate(TEXTS):
        if number != 8:
            assert ids[number] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert pack_documents(empty, path).count() == 0


def test_word_ids_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts of signs, letters whose lower case depends on neighbours, and special tokens.
    signs = "aZéÉßσΣİ'’.,<|> \n\t5€中́sStT-_ªǅlmvred"
    texts = ["", "x" * 5000, "it's 5.50€...", "ΣΑΣ. İz", "a<|endoftext|>b", "ab', 'LL'"]
    texts += ["".join(RANDOM.choices(signs, k=RANDOM.randint(1, 60))) for _ in range(3000)]
    words = WordIds(path)
    expected = [np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert words.of(texts) == expected


def test_packing_plan_wastes_little():
    histogram = {size: 40 for size in range(1, 257)}
    plan = plan_packing(histogram, 256)
    used = {}
    for filling, times in plan:
        assert sum(filling) <= 256
        for size in filling:
            used[size] = used.get(size, 0) + times
    assert used == histogram
    assert sum(times for _, times in plan) * 256 < 1.02 * sum(size * count for size, count in histogram.items())


def test_shards_are_even_gapless_and_repeatable(docs, empty):
    placed = shard_rows(docs, ["doc_id"], shards=4)
    slots = {}
    for row in placed.collect():
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shard_rows(docs.repartition(5), ["doc_id"], shards=4)
    assert sorted(placed.select("doc_id", "shard", "slot").collect()) == sorted(again.select("doc_id", "shard", "slot").collect())
    assert shard_rows(empty, ["doc_id"]).count() == 0


def test_language_and_quality_learn_and_take_odd_rows(docs, empty):
    english, french = ["the house and the tree with water"] * 20, ["le chat est dans la forêt avec eux"] * 20
    model = fit_language_model([(t, "en") for t in english] + [(t, "fr") for t in french])
    assert identify_language(docs, model).where("text is null").first()["lang_pred"] == "und"
    rows = docs.sparkSession.createDataFrame([("the water and the house",), ("la forêt est le chat",), ("123",)], "text string")
    assert [r["lang_pred"] for r in identify_language(rows, model).collect()] == ["en", "fr", "und"]
    assert identify_language(docs, fit_language_model([])).where("lang_pred <> 'und'").count() == 0
    sample = [(prose(40), 1) for _ in range(80)] + [(" ".join([w] * 40), 0) for w in VOCABULARY[:80]]
    quality = fit_quality_model(sample)
    held_out = [(prose(60), 1) for _ in range(30)] + [(" ".join([w] * 50), 0) for w in VOCABULARY[100:130]]
    scored = score_quality(docs.sparkSession.createDataFrame(held_out, "text string, good int"), quality).collect()
    assert sum((row["score"] >= 0.5) == row["good"] for row in scored) >= 57
    assert score_quality(docs, quality).where("score between 0 and 1").count() == docs.count()
    assert identify_language(empty, model).count() == score_quality(empty, quality).count() == 0


def test_many_codewords_differ():
    code = codewords(12)
    assert min((code[a] != code[b]).sum() for a in range(12) for b in range(a)) >= 8


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/x.py", "nothing"),
        ("a/y.py", None),
        ("a/b/own.py", "text\nThis work is licensed under the GNU General Public License, version 3."),
        (None, "MIT License"),
    ]
    found = scan_licences(spark.createDataFrame(files + files[:1], "path string, text string"))
    assert {r["path"]: (r["licences"], r["origin"]) for r in found.collect()} == {
        "LICENSE": (["MIT"], "own"),
        "a/b/COPYING": (["Apache-2.0"], "own"),
        "a/b/c/x.py": (["Apache-2.0"], "inherited"),
        "a/y.py": (["MIT"], "inherited"),
        "a/b/own.py": (["GPL-3.0"], "own"),
    }


def test_licence_texts_and_headers_without_a_title(spark):
    texts = package_files("churnlens.llm") / "licence_texts"
    read = lambda name: (texts / f"{name}.txt").read_text("utf-8")
    comment = lambda text: "\n".join(f" * {line}" for line in text.split("\n"))
    gpl = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
    expected = {name: [name] for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "GPL-3.0", "GPL-2.0", "LGPL-2.1", "LGPL-3.0", "Apache-2.0", "MPL-2.0")}
    files = [(name, f"Copyright 2020 Somebody\n\n{read(name)}") for name in expected]
    files += [("code/bsd.c", "/*\n" + comment(read("BSD-3-Clause")) + "\n */\nint main() {" + prose(400))]
    files += [("code/gpl2.c", comment(gpl.format(2)) + "\n" + prose(400)), ("code/gpl3.c", prose(30) + "\n" + comment(gpl.format(3)))]
    files += [("sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."), ("both", read("MIT") + read("ISC"))]
    expected |= {"code/bsd.c": ["BSD-3-Clause"], "code/gpl2.c": ["GPL-2.0"], "code/gpl3.c": ["GPL-3.0"], "sa": ["CC-BY-SA-4.0"], "both": ["ISC", "MIT"]}
    assert {row["path"]: row["licences"] for row in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()} == expected


def test_html_layout(spark):
    page = """<html><head><title>no</title></head><body><h1>Top &amp; more</h1><p>One<b>two</b> three<p>Next<br>line
      <ul><li>a<li>b<ol><li>c</ol></ul><script>var x = "<p>no</p>"</script><div style="display:none">no</div>
      <table><tr><td>x<td>long cell<tr><td>wide one<td>y</table><pre>  keep
   this</pre>"""
    assert render(page).split("\n") == [
        "Top & more", "", "Onetwo three", "", "Next", "line", "", "- a", "- b", "  1. c", "",
        "x        | long cell", "wide one | y", "", "  keep", "   this",
    ]
    odd = [(1, None, "old"), (2, "", "old"), (3, "<div>" * 3000 + "deep", "old"), (4, "<a <b> </x> &bogus; <", "old")]
    rows = extract_text(spark.createDataFrame(odd, "page_id long, html string, text string")).collect()
    assert [row["text"] for row in rows][:3] == ["", "", "deep"]


def test_formulas_and_labels_of_drawings_are_shown():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>"
    assert render(f"<p>If {formula} then") == "If x=1 2 then"
    drawing = """<svg><title>no</title><desc>no</desc><style/><g display="none"><text>no</text></g><path d="M0"/>
      <text>Oil</text><text><tspan x="0">crude</tspan><tspan x="0" dy="9">price</tspan></text></svg>"""
    assert render(f"<div>{drawing}</div>after") == "Oil crude price\nafter"


def test_head_ends_at_the_first_text_or_tag_of_the_body():
    head = "<html><head><title>no</title>\n<meta charset=utf-8><style>no</style>\n"
    assert render(head + "First <b>words</b><p>Block") == "First words\n\nBlock"
    assert render(head + "<font size=2>Open<div>Block</div>") == "Open\nBlock"
    assert render(head + "</head><body>Text") == render(head + "<body>Text") == "Text"


def test_score_of_a_text_does_not_depend_on_its_neighbours(spark):
    sample = [(prose(40), 1) for _ in range(40)] + [(" ".join([w] * 40), 0) for w in VOCABULARY[:40]]
    model = fit_quality_model(sample)
    texts = [prose(5), "ab", "", "x", prose(300), "word word", None, prose(30), "é"]
    score = lambda rows: [row["score"] for row in score_quality(spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1), model).collect()]
    together = score(texts)
    assert together == [score([text])[0] for text in texts] == score(texts[::-1])[::-1]
