"""Removal of long passages that occur more than once in a corpus.

A suffix array would bring equal strings together by sorting every position by the
text after it.  Prefix doubling builds that order from ranks: two strings are equal
if the ranks of their halves are.  Here tasks double hash ranks inside their texts,
and Spark brings equal ranks together at three growing lengths, each time only for
positions that are not yet unique:

1. every window of ``LENGTH`` bytes is represented by the smallest-ranked string of
   64 bytes in it, so neighbouring windows share one such anchor and equal windows
   have equal anchors; a window whose anchor occurs once is unique;
2. neighbouring windows with one anchor form a run, ranked as a whole; windows of a
   run that occurs more than once are repeated;
3. only runs at the edges of repeated passages are left.  Up to ``STEP`` of their
   windows share a core, placed by the anchor; where the core occurs once the windows
   are unique, and the others are ranked one by one.

Ranks are 64-bit hashes.  Two different strings meet with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import matching, row_mark, same_rows, stored
from churnlens.llm.text import mixed, slices, utf8

LENGTH = 200
ANCHOR = 64
SPREAD = LENGTH - ANCHOR + 1
STEP = 16
#: Small enough for a slice's ranks to stay in a processor's cache.
SLICE_BYTES = 1 << 16
_BYTE_RANKS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _joined(ranks: np.ndarray, step: int) -> np.ndarray:
    """Ranks of the strings made of the one at each position and the one ``step`` further on."""
    out = ranks[:-step] * np.uint64(0xBF58476D1CE4E5B9)
    out += ranks[step:]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0x94D049BB133111EB)
    return out


def _ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all strings of ``ANCHOR`` bytes and of twice as many, by doubling."""
    ranks, size = _BYTE_RANKS[data], 1
    while size < ANCHOR:
        ranks = _joined(ranks, size)
        size *= 2
    return ranks, _joined(ranks, ANCHOR)


def _longer(doubled: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all strings of ``length`` bytes from those of ``2 * ANCHOR``, which may overlap."""
    return _joined(doubled, length - 2 * ANCHOR)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _echoes(anchors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """For each window, whether its anchor may stand at two places of its run.

    Only then can windows of one run be equal to each other, as in text that
    repeats itself at a short distance.
    """
    edge = np.zeros(SPREAD - 1, np.uint64)
    chosen = np.flatnonzero(anchors == ~_smallest(~np.concatenate([edge, anchor, edge]), SPREAD))
    same = (anchors[chosen[1:]] == anchors[chosen[:-1]]) & (np.diff(chosen) <= SPREAD)
    change = np.zeros(len(anchor) + 1, np.int32)
    np.add.at(change, np.clip(chosen[1:][same] - SPREAD, 0, len(anchor)), 1)
    np.add.at(change, np.clip(chosen[:-1][same] + 1, 0, len(anchor)), -1)
    return np.cumsum(change[:-1]) > 0


def _runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, windows, rank of anchor and of the run, echo."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    anchors, doubled = _ranks(data)
    whole = _longer(doubled, LENGTH)
    anchor = _smallest(anchors, SPREAD)
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    begins = starts[:-1]
    new[begins[begins < len(anchor)]] = True
    valid = np.zeros(len(anchor) + 1, np.int32)
    long_ = np.diff(starts) >= LENGTH
    np.add.at(valid, begins[long_], 1)
    stop = starts[1:][long_] - LENGTH + 1
    np.add.at(valid, stop, -1)
    new[stop[stop < len(anchor)]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(anchor)))
    inside = np.cumsum(valid)[first] > 0
    first, size = first[inside], size[inside]
    # In text that repeats itself at a short distance a run can go on; it is cut at fixed steps.
    parts = -(-size // SPREAD)
    owner = np.repeat(np.arange(len(first)), parts)
    step = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SPREAD
    first, size = first[owner] + step, np.minimum(size[owner] - step, SPREAD)
    run = mixed(whole[first] * np.uint64(0xD6E8FEB86659FD93) + whole[first + size - 1] + size.astype(np.uint64))
    text = np.searchsorted(starts, first, side="right") - 1
    echo = np.append(0, np.cumsum(_echoes(anchors, anchor)))
    return text, first - starts[text], size, anchor[first], run, echo[first + size] > echo[first]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8(batch.column(2))
        for low, _, part, begin in slices(data, starts, SLICE_BYTES):
            text, first, size, anchor, run, echo = _runs(part, begin)
            rows = pa.array(text + low)
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first), pa.array(size.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, _signed(anchor), _signed(run), pa.array(echo)], names=["id", "crc", "first", "size", "anchor", "run", "echo"])


def _cores(data: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the core of each window begins, and the ranks of all strings of ``2 * ANCHOR`` bytes.

    A window's first smallest-ranked string is its anchor.  Counted from there the
    windows fall into groups of ``STEP``; what all of a group have in common is its core.
    """
    anchors, doubled = _ranks(data)
    place = np.arange(len(anchors), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    first = _smallest((anchors & ~low) | place, SPREAD) & low
    anchor = first[windows].astype(np.int64)
    return anchor - (anchor - windows) // STEP * STEP, doubled


def _asked(runs: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the runs that show them, and which of these are still open."""
    shown = [run for run in runs if run["shown"]]
    windows = [np.arange(run["first"], run["first"] + run["size"]) for run in shown]
    return np.concatenate(windows), np.repeat([not run["repeated"] for run in shown], [run["size"] for run in shown])


def _find_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8(batch.column(2))
        for row, runs in enumerate(batch.column(3).to_pylist()):
            text = data[starts[row] : starts[row + 1]]
            core, doubled = _cores(text, _asked(runs)[0])
            core, ranks = np.unique(core), _longer(doubled, LENGTH - STEP + 1)
            rows = pa.array(np.full(len(core), row))
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(core), _signed(ranks[core])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "crc", "core", "rank"])


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8(batch.column(2))
        for row, (runs, known) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())):
            text = data[starts[row] : starts[row + 1]]
            windows, open_ = _asked(runs)
            core, doubled = _cores(text, windows)
            left = np.isin(core, known)
            windows, open_ = windows[left], open_[left]
            rows = pa.array(np.full(len(windows), row))
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(windows), _signed(_longer(doubled, LENGTH)[windows])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(open_)], names=["id", "crc", "window", "rank", "open"])


def _spans(runs: list[dict], windows: list[int]) -> list[tuple[int, int]]:
    """Byte ranges covered by repeated windows, merged where they touch."""
    ranges = [(run["first"], run["first"] + run["size"] - 1 + LENGTH) for run in runs if run["repeated"]]
    ranges += [(window, window + LENGTH) for window in windows or []]
    merged: list[list[int]] = []
    for begin, end in sorted(ranges):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return [(begin, end) for begin, end in merged]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8(batch.column(2))
        spans, kept = [], []
        for row, (runs, windows) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())):
            own = _spans(runs, windows)
            text = data[starts[row] : starts[row + 1]].tobytes()
            edges = [0, *(x for span in own for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"begin": begin, "end": end} for begin, end in own])
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        text = pa.array([part.decode(errors="ignore") for part in kept], pa.string())
        columns = [batch.column(0), batch.column(1), pa.array(spans, kind), pa.array(kept, pa.binary()), text]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "crc", "spans", "kept", "kept_text"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with bytes covered by a ``LENGTH``-byte string that also starts elsewhere in the corpus.

    Columns: ``id``, ``crc`` (``row_mark`` of the text), ``spans`` (merged byte ranges,
    ``begin`` to before ``end``), ``kept``, the text's other bytes, and ``kept_text``,
    the same as text without the rest of characters that an edge splits.  Strings may
    overlap, may repeat inside one document and never go over its end.  Shorter,
    empty and null texts have no such string.  Rows equal in id and text give one
    row, and count as two texts; so do rows without an id.
    """
    texts = docs.select(F.col(id_col).alias("id"), row_mark(id_col, text_col).alias("crc"), F.col(text_col).alias("text"))
    texts = texts.where(F.octet_length("text") >= LENGTH)
    kind = docs.schema[id_col].dataType.simpleString()
    runs = texts.mapInArrow(_find_runs, f"id {kind}, crc long, first long, size int, anchor long, run long, echo boolean")
    anchors = (
        runs.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("run").alias("low"), F.max("run").alias("high"), F.max("echo").alias("echo"))
        .where("n > 1 or echo")
        .select("anchor", ((F.col("low") != F.col("high")) | (F.col("n") == 1)).alias("differs"))
    )
    alive = stored(runs.drop("echo").join(anchors, "anchor"), "runs")
    own = F.xxhash64("id", "crc", "first")
    counts = alive.where("differs").groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("n"), F.min(own).alias("shown"))
    # Of equal runs one shows its windows to those that differ around the same anchor.
    judged = (
        alive.where("differs")
        .join(counts, ["anchor", "run"])
        .select("id", "crc", "first", "size", (F.col("n") > 1).alias("repeated"), ((F.col("n") == 1) | (F.col("shown") == own)).alias("shown"))
        .unionByName(alive.where("not differs").select("id", "crc", "first", "size", F.lit(True).alias("repeated"), F.lit(False).alias("shown")))
    )
    per_text = judged.groupBy("id", "crc").agg(F.collect_list(F.struct("first", "size", "repeated", "shown")).alias("runs"))
    per_text = stored(per_text, "per_text")
    touched = matching(texts, per_text.select("id", "crc"), ["id", "crc"], "left_semi").dropDuplicates(["id", "crc"])
    touched = stored(same_rows(touched, per_text, ["id", "crc"]), "touched")
    edges = touched.where(F.exists("runs", lambda run: run["shown"]))
    cores = stored(edges.mapInArrow(_find_cores, f"id {kind}, crc long, core long, rank long"), "cores")
    known = cores.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank")
    known = cores.join(known, "rank").groupBy("id", "crc").agg(F.collect_list("core").alias("cores"))
    windows = same_rows(edges, known, ["id", "crc"]).mapInArrow(_find_windows, f"id {kind}, crc long, window long, rank long, open boolean")
    windows = stored(windows, "windows")
    known = windows.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank")
    more = windows.where("open").join(known, "rank").groupBy("id", "crc").agg(F.collect_list("window").alias("windows"))
    schema = f"id {kind}, crc long, spans array<struct<begin:long,end:long>>, kept binary, kept_text string"
    cut = same_rows(touched, more, ["id", "crc"], "left").select("id", "crc", "text", "runs", "windows").mapInArrow(_cut, schema)
    return cut.where(F.size("spans") > 0)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage taken out of its texts; all rows and columns stay."""
    found = repeated_passages(docs, id_col, text_col)
    found = stored(found.select(F.col("id").alias(id_col), F.col("crc").alias("_crc"), F.col("kept_text").alias("_kept")), "cut")
    keyed = docs.withColumn("_crc", row_mark(id_col, text_col))
    # Only the texts that change leave their place.
    whole = matching(keyed, found.select(id_col, "_crc"), [id_col, "_crc"], "left_anti").select(docs.columns)
    cut = same_rows(keyed.drop(text_col), found, [id_col, "_crc"]).withColumnRenamed("_kept", text_col)
    return whole.unionByName(cut.select(docs.columns))
