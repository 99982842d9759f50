"""Large benchmarks, Affero licence texts and many full pieces, on rows made up for these tests."""

from __future__ import annotations

import os
import re
from importlib.resources import files as package_files

from churnlens.llm import contamination, packing
from churnlens.llm.licences import scan_licences


def _words(first: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(first, first + count))


def test_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    texts = [None, "", _words(0, 50), _words(0, 50), f"{_words(10, 30)} other {_words(100, 30)}", _words(500, 40), "short one"]
    docs = spark.createDataFrame([(i % 6, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, hits string").repartition(3)
    items = [(1, _words(0, 30)), (2, _words(20, 40)), (3, None), (4, _words(90, 30)), (5, "short one"), (1, _words(100, 20)), (None, _words(25, 14))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found():
        rows = contamination.find_benchmark(docs, benchmark)
        assert sorted(rows.columns) == ["doc_id", "hits", "items", "n_words", "text"]
        rows = rows.select("doc_id", "text", "n_words", contamination.hit_words(), "items", contamination.contaminated())
        return sorted((tuple(row) for row in rows.collect()), key=repr)

    whole = found()
    assert [row[4] for row in whole if row[1] == texts[2]] == [["1", "2", "null"]] * 2
    monkeypatch.setattr(contamination, "ITEM_BLOCK_BYTES", 60)
    assert len(list(contamination._item_blocks(benchmark, "item_id", "text"))) > 3
    assert found() == whole


def test_affero_text_is_told_from_the_text_it_was_made_from(spark):
    gpl = (package_files("churnlens.llm") / "licence_texts" / "GPL-3.0.txt").read_text("utf-8")
    renamed = gpl.replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC").replace("GNU General Public", "GNU Affero General Public")
    remote = """13. Remote Network Interaction; Use with the GNU General Public License.
  Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users
  interacting with it remotely through a computer network an opportunity to receive the Corresponding Source of your version."""
    edited = re.sub(r"(?s)13\. Use with .*?(?=14\. Revised)", remote + "\n\n  ", renamed)
    assert edited != renamed
    files = spark.createDataFrame([("gpl", gpl), ("renamed", renamed), ("edited", edited)], "path string, text string")
    assert {r["path"]: r["licences"] for r in scan_licences(files).collect()} == {"gpl": ["GPL-3.0"], "renamed": ["AGPL-3.0"], "edited": ["AGPL-3.0"]}


def test_full_pieces_are_numbered_without_gaps_in_any_number_of_buckets(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_ROWS", 2)
    docs = spark.createDataFrame([(i, "word " * 40 * (i % 9)) for i in range(60)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, length=16, keep_ids=False).collect()
    assert sum(p["length"] == 16 for p in pieces) > 2 * packing.BUCKETS
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= 16
