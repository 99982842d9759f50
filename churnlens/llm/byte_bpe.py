"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens, and each is encoded on its own in two tiers:

1. a minimal perfect hash finds the pre-tokens that are vocabulary entries as a whole,
   for all pre-tokens of a batch at once; the entry's bytes are compared, so a hit is exact;
2. the others start as single bytes in a linked list, and a heap yields the pair with
   the lowest rank, the leftmost first, until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnlens.llm.text import mixed, slices, utf8

#: How texts fall into pre-tokens; every character belongs to one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are split part by part, each ending before white space.
PART_CHARACTERS = 1 << 20
#: Encoded pre-tokens that a Python worker remembers, none longer than ``REMEMBERED_BYTES``.
REMEMBERED = 600_000
REMEMBERED_BYTES = 64
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _packed(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all strings end to end, and where each begins and the last ends."""
    starts = np.zeros(len(strings) + 1, np.int64)
    np.cumsum([len(s) for s in strings], out=starts[1:])
    return np.frombuffer(b"".join(strings), np.uint8), starts


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; places after the end hold zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def _hashes(words: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    found = mixed(size.astype(np.uint64) * _SPREAD)
    rest, step = np.flatnonzero(size > 0), 0
    while len(rest):
        left = size[rest] - step
        word = words[begin[rest] + step] & _MASKS[np.minimum(left, 8)]
        found[rest] = mixed((found[rest] ^ word) * _SPREAD)
        rest, step = rest[left > 8], step + 8
    return found


class PerfectHash:
    """A place of its own, below their number, for each of some different 64-bit keys.

    Keys fall into buckets of about four.  From the largest bucket on, a shift is
    searched that sends all keys of the bucket to free places; a bucket with one
    key keeps that key's place itself, as a negative number.
    """

    def __init__(self, keys: np.ndarray):
        self.size = max(1, len(keys))
        self.shifts = np.zeros(self.size // 4 + 1, np.int64)
        bucket = (keys % np.uint64(len(self.shifts))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(len(self.shifts) + 1))
        sizes, free = np.diff(edges), np.ones(self.size, bool)
        for b in np.argsort(-sizes, kind="stable"):
            own = keys[order[edges[b] : edges[b + 1]]]
            if len(own) < 2:
                break
            first = 0
            while True:
                trial = np.arange(first, first + 64)
                places = self._places(own[None, :], trial[:, None])
                fits = free[places].all(axis=1)
                for row in np.flatnonzero(fits):
                    if len(set(places[row].tolist())) == len(own):
                        break
                else:
                    first += 64
                    continue
                self.shifts[b] = trial[row]
                free[places[row]] = False
                break
        alone = np.flatnonzero(sizes == 1)
        self.shifts[alone] = -1 - np.flatnonzero(free)[: len(alone)]

    def _places(self, keys: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        moved = mixed(keys + (shifts.astype(np.uint64) + np.uint64(1)) * _SPREAD)
        return (moved % np.uint64(self.size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        shifts = self.shifts[(keys % np.uint64(len(self.shifts))).astype(np.int64)]
        return np.where(shifts < 0, -1 - shifts, self._places(keys, np.maximum(shifts, 0)))


class Vocabulary:
    """Byte strings with their ranks, which are also their token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        """``ranks`` must hold all single bytes."""
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
        tokens = list(ranks)
        data, starts = _packed(tokens)
        keys = _hashes(_words(data), starts[:-1], np.diff(starts))
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two vocabulary entries have the same 64-bit hash")
        self.hash = PerfectHash(keys)
        order = np.argsort(self.hash(keys))
        self.tokens = [tokens[i] for i in order]
        self.ids = np.array([ranks[token] for token in self.tokens], np.int64)
        self.name = hashlib.sha256(b"".join(b"%d %d " % (len(t), ranks[t]) + t for t in tokens)).hexdigest()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: on each line a token in base 64 and its rank."""
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})


class Codec:
    """Encodes and decodes with one vocabulary, inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.hash, self.ids = vocabulary.hash, vocabulary.ids
        self.ranks = dict(zip(vocabulary.tokens, self.ids.tolist()))
        data, self.starts = _packed(vocabulary.tokens)
        self.words, self.sizes = _words(data), np.diff(self.starts)
        single = [bytes([b]) for b in range(256)]
        self.pairs = np.array([self.ranks.get(a + b, -1) for a in single for b in single], np.int32)
        self.remembered: dict[bytes, bytes] = {}

    @cached_property
    def bytes_of(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def merged(self, piece: bytes, pairs: list[int]) -> list[int]:
        """Token ids of one pre-token that is no vocabulary entry.

        ``pairs`` has the rank of each two neighbouring bytes, or -1.
        """
        get, count = self.ranks.get, len(piece)
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(count)]
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        # The rank of each part joined with the next one; the heap orders by rank, then place.
        joined: list[int | None] = [*pairs, None]
        heap = [rank * count + i for i, rank in enumerate(pairs) if rank >= 0]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), count)
            if joined[i] != rank:  # one of the two parts has changed since
                continue
            j = after[i]
            both = parts[i] + parts[j]
            parts[i], parts[j], joined[j] = both, None, None
            after[i] = k = after[j]
            joined[i] = None
            if k < count:
                before[k] = i
                joined[i] = rank = get(both + parts[k])
                if rank is not None:
                    heappush(heap, rank * count + i)
            h = before[i]
            if h >= 0:
                joined[h] = rank = get(parts[h] + both)
                if rank is not None:
                    heappush(heap, rank * count + h)
        return [self.ranks[part] for part in parts if part is not None]

    def _merged_bytes(self, piece: bytes, pairs: np.ndarray) -> bytes:
        ids = np.array(self.merged(piece, pairs.tolist()), "<i4").tobytes()
        if len(piece) <= REMEMBERED_BYTES:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[piece] = ids
        return ids

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pre-tokens that lie end to end in ``data``, and the number of ids of each."""
        begin, size = starts[:-1], np.diff(starts)
        words = _words(data)
        place = self.hash(_hashes(words, begin, size))
        known = self.sizes[place] == size
        rest, step = np.flatnonzero(known), 0
        while len(rest):
            left = size[rest] - step
            differs = (words[begin[rest] + step] ^ self.words[self.starts[place[rest]] + step]) & _MASKS[np.minimum(left, 8)]
            known[rest[differs != 0]] = False
            rest, step = rest[(left > 8) & (differs == 0)], step + 8
        counts = np.ones(len(size), np.int64)
        others = np.flatnonzero(~known)
        raw, recall = data.tobytes(), self.remembered.get
        pairs = self.pairs[data[:-1].astype(np.int32) << 8 | data[1:]]
        found = [
            recall(piece := raw[low:high]) or self._merged_bytes(piece, pairs[low : high - 1])
            for low, high in zip(starts[others].tolist(), starts[others + 1].tolist())
        ]
        counts[others] = [len(ids) // 4 for ids in found]
        ids = np.empty(counts.sum(), np.int32)
        whole = np.repeat(known, counts)
        ids[whole] = self.ids[place[known]]
        ids[~whole] = np.frombuffer(b"".join(found), "<i4")
        return ids, counts


_CODECS: dict[str, Codec] = {}


def _codec(vocabulary: Vocabulary) -> Codec:
    """One codec a worker, which keeps what it remembers from task to task."""
    if vocabulary.name not in _CODECS:
        _CODECS.clear()
        _CODECS[vocabulary.name] = Codec(vocabulary)
    return _CODECS[vocabulary.name]


def _parts(text: str) -> Iterator[str]:
    """A text cut before white space that follows other characters, where a pre-token always ends."""
    first = 0
    while len(text) - first > PART_CHARACTERS:
        cut = regex.compile(r"\S(?=\s)").search(text, first + PART_CHARACTERS)
        if not cut:
            break
        yield text[first : cut.end()]
        first = cut.end()
    yield text[first:]


def _encoded(codec: Codec, split, data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The ids of each text, one list per text."""
    ids, counts, waiting, owners = [], np.zeros(len(starts), np.int64), [], []

    def flush():
        tokens, edges = utf8(pa.array(waiting, pa.large_string()))
        found, each = codec.encode(tokens, edges)
        ids.append(found)
        np.add.at(counts, np.repeat(np.array([o for o, _ in owners]) + 1, [n for _, n in owners]), each)
        waiting.clear()
        owners.clear()

    for row, (low, high) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        for part in _parts(data[low:high].tobytes().decode("utf-8", "replace")):
            found = split(part)
            waiting += found
            owners.append((row, len(found)))
            if len(waiting) > PART_CHARACTERS // 4:
                flush()
    if waiting:
        flush()
    values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
    return pa.LargeListArray.from_arrays(pa.array(np.cumsum(counts)), values)


def _replaced(df: DataFrame, column: str, kind: str) -> tuple[list[int], StructType]:
    """Which columns stay beside a new one, whatever its case, and the schema with it last."""
    kept = [i for i, name in enumerate(df.columns) if name.lower() != column.lower()]
    return kept, StructType([df.schema[i] for i in kept] + StructType.fromDDL(f"`{column}` {kind}").fields)


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Every row with the token ids of its whole text, without special tokens.

    A null or empty text has no ids.  Strings of special tokens are ordinary text.
    Repeated rows stay; a column named like ``ids_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    kept, schema = _replaced(df, ids_col, "array<int>")
    text_at = df.columns.index(text_col)

    def run(batches):
        codec, split = _codec(shared.value), regex.compile(SPLIT).findall
        for batch in batches:
            data, starts = utf8(batch.column(text_at))
            for first, last, own, edges in slices(data, starts):
                ids = _encoded(codec, split, own, edges).cast(pa.list_(pa.int32()))
                columns = [batch.column(i).slice(first, last - first) for i in kept]
                yield pa.RecordBatch.from_arrays([*columns, ids], names=schema.names)

    return df.mapInArrow(run, schema)


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Every row with the bytes that its token ids stand for; null ids give no bytes.

    An id outside the vocabulary raises ``KeyError``.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    kept, schema = _replaced(df, bytes_col, "binary")
    ids_at = df.columns.index(ids_col)

    def run(batches):
        spell = _codec(shared.value).bytes_of.__getitem__
        for batch in batches:
            texts = [b"".join(map(spell, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column(ids_at)]
            columns = [batch.column(i) for i in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], names=schema.names)

    return df.mapInArrow(run, schema)
