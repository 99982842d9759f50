"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  What is
left is a histogram of piece lengths, never longer than the sequence, whatever the
size of the corpus.  On it the plan is made:

1. combinations of two to four lengths that fill a sequence exactly are listed;
2. non-negative least squares finds how often to use each so that together they
   use up the histogram;
3. the counts are rounded down to what the histogram holds, and the pieces left
   over are packed greedily, longest first.

Tasks then look up the sequence of each piece from its rank among the pieces of
its length.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

END = 1
SEPARATOR = "<|endoftext|>"
CACHED_WORDS = 400_000
#: Letters that lower-casing maps one by one, without a look at their neighbours.
_LATIN = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+")


class WordIds:
    """Token ids of words as little-endian bytes, each word tokenised once.

    The tokenizer never joins characters over white space, so a text's ids are
    those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        # The vocabulary alone, for words that are already in its own spelling.
        self.vocabulary = Tokenizer(self.tokenizer.model)
        self.vocabulary.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # Byte-level vocabularies write a byte as a character: itself if visible, else one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.characters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown) if b != 32}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn_letters(self, words: list[str]) -> None:
        """Tokenise lower-case words of letters in one run of the vocabulary."""
        found = self.vocabulary.encode(" ".join(words).encode().decode("latin-1").translate(self.characters), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        edges = [0, *(4 * np.flatnonzero(np.diff(found.word_ids)) + 4).tolist(), len(ids)]
        self.pieces.update(zip(words, map(ids.__getitem__, map(slice, edges, edges[1:]))))

    def _learn_others(self, words: list[str]) -> None:
        """Tokenise any words in runs, with a special token between them to find the ends."""
        plain = [w for w in words if "<|" not in w and "|>" not in w] if self.separator is not None else []
        for low in range(0, len(plain), 256):
            part = plain[low : low + 256]
            ids = self._encode(SEPARATOR.join(part))
            ends = np.flatnonzero(ids == self.separator)
            for word, own in zip(part, np.split(ids, ends)):
                self.words[word] = own.tobytes() if word is part[0] else own[1:].tobytes()
        for word in words:
            if word not in self.words:
                self.words[word] = self._encode(word).tobytes()

    def learn(self, missing: Iterable[str]) -> None:
        """Tokenise new words.

        The tokenizer always parts letters from the ASCII signs behind them.  So Latin
        letters are worked on once for all signs that follow them and for both cases.
        """
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        parted, letters, signs, others = [], [], [], []
        for word in missing:
            front = word.rstrip(string.punctuation)
            if front.isalpha() and (front.isascii() or _LATIN.fullmatch(front)):
                parted.append(word)
                letters.append(front.lower())
                signs.append(word[len(front) :])
            else:
                others.append(word)
        self._learn_others(list(set(signs).union(others).difference(self.words)))
        new = list(set(letters).difference(self.pieces))
        if new:
            self._learn_letters(new)
        ends = map(self.words.__getitem__, signs)
        self.words.update(zip(parted, map(bytes.__add__, map(self.pieces.__getitem__, letters), ends)))

    def of(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.learn(set().union(*split).difference(self.words))
        get = self.words.__getitem__
        return [b"".join(map(get, words)) for words in split]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, length: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, its end token included."""
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    end = np.array([END], "<u4").tobytes()

    def run(batches):
        encoder = _word_ids(tokenizer_path)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                owner, columns = [], [[], [], [], [], []]
                for row, ids in enumerate(encoder.of([text or "" for text in part.column(1).to_pylist()])):
                    ids += end
                    for start in range(0, len(ids), 4 * length):
                        piece = ids[start : start + 4 * length]
                        owner.append(row)
                        values = (start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                        for column, value in zip(columns, values):
                            column.append(value)
                        if keep_ids:
                            columns[4].append(np.frombuffer(piece, "<i4"))
                arrays = [part.column(0).take(pa.array(owner, pa.int64()))]
                arrays += [pa.array(column, pa.int64()) for column in columns[:4]]
                if keep_ids:
                    arrays.append(pa.array(columns[4], pa.list_(pa.int32())))
                names = ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(arrays)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _combinations(lengths: np.ndarray, counts: np.ndarray, length: int, common: int = 48) -> np.ndarray:
    """Rows of two to four lengths that add up to ``length``, 0 where a row has fewer.

    Every length is paired with its complement if that occurs; together with one
    or two of the most common lengths it forms the combinations of three and four.
    """
    have = np.zeros(length + 1, bool)
    have[lengths] = True
    usual = np.sort(lengths[np.argsort(-counts, kind="stable")[:common]])
    heads = [np.zeros((1, 0), int), usual[:, None]]
    heads.append(np.array([(a, b) for a in usual for b in usual if a <= b], int).reshape(-1, 2))
    rows = []
    for head in heads:
        for one in lengths if len(head) < 100 else usual:
            last = length - one - head.sum(1)
            fits = (last >= one) & have[np.maximum(last, 0)]
            full = np.column_stack([head[fits], np.full(fits.sum(), one), last[fits]])
            rows.append(np.pad(full, ((0, 0), (4 - full.shape[1], 0))))
    return np.unique(np.sort(np.concatenate(rows), axis=1), axis=0) if rows else np.zeros((0, 4), int)


def _repeat_counts(rows: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each row so that lengths are used ``counts`` times.

    Projected gradient steps with momentum, scaled by how common the lengths are.
    """
    size = len(counts)
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    use = np.where(rows > 0, scale[rows], 0)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(rows.ravel(), (x[:, None] * use).ravel(), size)

    # The largest step that still converges, from the operator's norm by power iteration.
    probe = np.ones(len(rows))
    for _ in range(20):
        probe = (used(probe / np.linalg.norm(probe))[rows] * use).sum(1)
    rate = 0.9 / np.linalg.norm(probe)
    goal, x = counts * scale, np.zeros(len(rows))
    ahead, pace = x, 1.0
    for _ in range(steps):
        gradient = ((used(ahead) - goal)[rows] * use).sum(1)
        new = np.maximum(ahead - rate * gradient, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    return x


def plan_packing(histogram: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings of a sequence, each with the number of sequences that have it.

    Uses every piece of the histogram exactly once.
    """
    left = np.zeros(length + 1, np.int64)
    for size, count in histogram.items():
        left[size] = count
    plan = [((length,), int(left[length]))] if left[length] else []
    left[length] = 0
    packed = True
    while packed and left.any():
        # What rounding leaves over is solved again, as long as that fills sequences.
        packed = False
        present = np.flatnonzero(left)
        rows = _combinations(present, left[present], length)
        wanted = _repeat_counts(rows, left.astype(float)) if len(rows) else np.zeros(0)
        for i in np.argsort(-wanted, kind="stable"):
            filling = tuple(int(x) for x in rows[i] if x)
            most = min(left[x] // filling.count(x) for x in filling)
            times = int(min(most, np.floor(wanted[i] + 0.5)))
            if times:
                packed = True
                plan.append((filling, times))
                for x in filling:
                    left[x] -= times
    while left.any():
        rest, filling, trial = length, [], left.copy()
        while rest and trial[: rest + 1].any():
            size = int(np.flatnonzero(trial[: rest + 1])[-1])
            filling.append(size)
            trial[size] -= 1
            rest -= size
        times = int(min(left[x] // filling.count(x) for x in filling))
        plan.append((tuple(filling), times))
        for x in filling:
            left[x] -= times
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], length: int) -> dict[str, np.ndarray]:
    """Per run of equal-length pieces: first rank there, first sequence, and offset in it."""
    runs, sequence = [], 0
    taken = np.zeros(length + 1, np.int64)
    for filling, times in plan:
        offset = 0
        for size in filling:
            runs.append((size, taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return {"size": table[:, 0], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


#: Buckets of pieces of one length, and the full pieces that go to one where there are more.
BUCKETS = 64
BUCKET_ROWS = 500_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece: where it begins in its document and in which sequence it lies.

    Columns: the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and, with ``keep_ids``, the token ids.  A null or
    empty text is its end token alone.  Rows with the same id are packed one by
    one; other columns of ``docs`` are not used.  ``tokenizer_path`` must be
    readable by every executor.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, length, id_col, text_col, keep_ids), "pieces")
    # Ranks are given inside buckets of a length, as one length may hold a large share of all pieces.
    # Full pieces, the most common ones where texts are long, get more buckets the more there are.
    full = F.col("length") == length
    many = max(BUCKETS, pieces.where(full).count() // BUCKET_ROWS)
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "start"), F.when(full, F.lit(many)).otherwise(BUCKETS)))
    counts = bucketed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    table = docs.sparkSession.sparkContext.broadcast(_places(plan_packing(histogram, length), length))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # BUCKETS rows per length, and one for every BUCKET_ROWS full pieces.
    offsets = counts.select("length", "bucket", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "start", "ids_crc32"))
    ranked = bucketed.withColumn("inside", inside).join(F.broadcast(offsets), ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("inside") - 1).drop("bucket", "before", "inside")

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(size, rank):
        import pandas as pd

        runs = table.value
        key = runs["size"] * (1 << 48) + runs["rank"]
        at = np.searchsorted(key, size.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1
        sequence = runs["sequence"][at] + rank.to_numpy() - runs["rank"][at]
        return pd.DataFrame({"sequence_id": sequence, "offset": runs["offset"][at]})

    columns = ["start", "length", "ids_crc32", "doc_tokens"]
    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(F.col("id").alias(id_col), *columns, "place.*", *["ids"] * keep_ids)
