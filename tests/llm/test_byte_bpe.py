"""Byte-level BPE against the tokenizer library, whole round trips included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from churnlens.llm.byte_bpe import SPLIT, PerfectHash, Vocabulary, decode_ids, encode_texts

# All texts below are made up for the tests.
RANDOM = random.Random(4)
SIGNS = "aAbBeEéßσ'’stremlvd.,<|> \n\t  5€中文٣ǅ\U0001f600́"
TEXTS = [None, "", " ", "\n\n  x", "it's I'LL 've'd", "<|endoftext|>", "word " * 30000, "x" * 5000, "ab" * 3000 + " 12345678", "  \n" * 400]
TEXTS += ["".join(RANDOM.choices(SIGNS, k=RANDOM.randint(1, 80))) for _ in range(2000)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, vocabulary):
    ranks = dict(zip(vocabulary.tokens, vocabulary.ids.tolist()))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, text, "old") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Decoded string").repartition(3)
    found = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_texts_beyond_one_part_are_cut_where_pretokens_end(spark, vocabulary, monkeypatch):
    from churnlens.llm import byte_bpe

    monkeypatch.setattr(byte_bpe, "PART_CHARACTERS", 7)
    for text in TEXTS[3:]:
        parts = list(byte_bpe._parts(text))
        assert "".join(parts) == text
        split = byte_bpe.regex.compile(SPLIT).findall
        assert [token for part in parts for token in split(part)] == split(text)


def test_perfect_hash_is_minimal():
    for count in (0, 1, 2, 5, 1000):
        keys = np.unique(np.random.default_rng(count).integers(0, 2**63, count).astype(np.uint64))
        assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(count))


def test_vocabulary_needs_all_single_bytes():
    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary({b"a": 0})
