"""Texts of an Arrow batch as one run of UTF-8 bytes, for numpy code inside tasks.

The operators of this package read whole texts.  Spark deals out the rows; inside
a task a batch of texts is seen as one byte array with the place where each text
begins, so that per-byte work runs in numpy without a Python object per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15 | 1


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the start of each plus the end of the last.

    A null text counts as an empty one.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def slices(
    data: np.ndarray, starts: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes, which bound the size of temporary arrays.

    A longer text makes a slice of its own.
    """
    first, count = 0, len(starts) - 1
    while first < count:
        last = int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1
        last = min(count, max(first + 1, last))
        yield first, last, data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def add_from_text(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[[np.ndarray, np.ndarray], list],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Every row with further columns that ``compute(bytes, starts)`` derives from its text.

    ``compute`` returns one array or list per column of ``schema``.  A column of
    ``df`` with the name of a new one is replaced.
    """
    added = StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in taken]
    text_at = df.columns.index(text_col)
    out = StructType([df.schema[i] for i in kept] + added.fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added).types
        for batch in batches:
            data, starts = utf8(batch.column(text_at))
            parts = [compute(d, s) for _, _, d, s in slices(data, starts, limit)]
            new = [
                pa.concat_arrays([pa.array(p[i], kind) for p in parts]) if parts else pa.array([], kind)
                for i, kind in enumerate(types)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + new, names=out.names)

    return df.mapInArrow(run, out)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over the whole range; equal values stay equal, others stay different."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def byte_values(word_bytes: np.ndarray, folded: bool = True) -> np.ndarray:
    """A fixed random 64-bit value for each byte that belongs to words, 0 for the others.

    With ``folded``, A-Z have the values of a-z.
    """
    values = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    if folded:
        values[65:91] = values[97:123]
    values[~word_bytes] = 0
    return values


class Words(NamedTuple):
    """Words of several texts: byte range and hash of each, and the first word of each text."""

    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def words(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> Words:
    """Split texts into words, the runs of bytes with a value other than 0.

    A word never goes over the end of its text.  Its hash depends on its bytes'
    values and their order alone.
    """
    v = values[data]
    inside = v != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = starts[1:] > starts[:-1]
    at = starts[:-1][full]
    begins[at] = inside[at]
    at = starts[1:][full] - 1
    ends[at] = inside[at]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(v * power[: len(data)], out=total[1:])
    hashes = mixed((total[end] - total[begin]) * inverse[begin])
    return Words(begin, end, hashes, np.searchsorted(begin, starts))
