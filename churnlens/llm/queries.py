"""Corpus reports over a folder of tables, one function (spark, data_dir) each.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from churnlens.llm.contamination import contaminated, find_benchmark, hit_words
from churnlens.llm.html_text import extract_text
from churnlens.llm.language import fit_language_model, identify_language, labelled_sample
from churnlens.llm.nearest import nearest_neighbours
from churnlens.llm.packing import pack_documents
from churnlens.llm.prefixes import prefix_tree
from churnlens.llm.quality import fit_quality_model, score_quality
from churnlens.llm.repeats import repeated_passages
from churnlens.llm.shards import shard_rows
from churnlens.llm.storage import row_mark, same_rows
from churnlens.llm.whitening import fit_whitening, on_grid, whiten

#: Training rows per label for the two classifiers.
LANGUAGE_SAMPLE = 1000
QUALITY_SAMPLE = 2000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(by: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % by


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is 200-byte strings that also occur elsewhere, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_passages(docs)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    found = found.select(
        F.col("id").alias("doc_id"), "crc", removed.alias("removed"), F.size("spans").alias("spans"), F.sha2("kept", 256).alias("kept")
    )
    text = F.coalesce("text", F.lit(""))
    digests = docs.select(
        "doc_id", row_mark("doc_id", "text").alias("crc"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("whole")
    )
    return same_rows(digests, found, ["doc_id", "crc"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept", "whole").alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    sample = labelled_sample(docs.where(~held_out), "lang", "doc_id", LANGUAGE_SAMPLE)
    model = fit_language_model([tuple(row) for row in sample.select("text", "lang").collect()])
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder(3) == 1
    labels = _table(spark, data_dir, "labels").where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = labelled_sample(labels, "quality", "doc_id", QUALITY_SAMPLE)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "quality").orderBy("doc_id").collect()
    scored = score_quality(docs, fit_quality_model([tuple(row) for row in sample]))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer, keep_ids=False)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 16 shards of equal row counts."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = shard_rows(sized, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and how much of them that is."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of shared beginnings of conversations in groups of five, each of which continues the group's first.

    How many turns a conversation takes over, up to eight, follows from a checksum of its id.
    """
    turns = _table(spark, data_dir, "conversations")
    ids = turns.select("conv_id").distinct()
    taken = F.crc32(F.col("conv_id").cast("string")) % 9
    forks = ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 5).alias("head_id"), taken.alias("head_turns"))
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    return prefix_tree(turns, forks).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), ends.alias("ends_sha256")
    )


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and a digest of what they decode to.

    The rank file lies in the folder that TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    decoded = decode_ids(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 16 principal components of unit variance.

    A ``deviation`` beyond 64 bits is null.
    """
    vectors = on_grid(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), steps=64, offset=1_000_000)
    fitted, error = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]).cast("array<double>")
    return whiten(vectors, fitted).select(
        "vec_id",
        "component",
        F.lit(fitted.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
