"""Benchmark passages inside corpus documents, found by Wu-Manber search over words.

Every run of ``WINDOW`` words of a benchmark item is a search pattern; an item
with fewer words is one pattern.  Patterns of equal length are searched together:

- a shift table over hashed blocks of two words says how far the search may jump
  without passing the end of a pattern, which is nearly the whole pattern length
  at most places of clean text;
- where the shift is 0, the block's full hash selects the patterns that end so;
- comparing the words themselves confirms an occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored
from churnlens.llm.text import add_from_text, byte_values, mixed, words

WINDOW = 13
ITEM_BLOCK_BYTES = 1 << 21

_IS_WORD = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
_VALUES = byte_values(_IS_WORD)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _block(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    if size == 1:
        return hashes[at]
    return mixed(hashes[at - 1] * np.uint64(0xA24BAED4963EE407) + hashes[at])


class PatternTables:
    """Shift table and suffix buckets of all patterns with ``length`` words."""

    def __init__(self, length: int, patterns: dict[bytes, set[str]]):
        self.length, self.block = length, min(2, length)
        self.reach = length - self.block + 1
        joined = list(patterns)
        starts = np.cumsum([0] + [len(p) for p in joined])
        found = words(np.frombuffer(b"".join(joined), np.uint8), starts, _VALUES)
        bits = max(16, (64 * len(joined)).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.shift = np.full(1 << bits, self.reach, np.uint8)
        for place in range(self.block - 1, length):
            ends = _block(found.hash, found.first[:-1] + place, self.block)
            np.minimum.at(self.shift, ends & self.mask, length - 1 - place)
        self.buckets = defaultdict(dict)
        for suffix, pattern in zip(ends.tolist(), joined):
            self.buckets[suffix][pattern] = patterns[pattern]
        self.suffixes = np.array(sorted(self.buckets), np.uint64)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Last words of the places where a pattern may end.

        The text is cut into stretches as long as the farthest jump, each searched
        from its first word; all stretches advance together.
        """
        at = np.arange(self.length - 1, len(hashes), self.reach)
        stop = np.minimum(at + self.reach, len(hashes))
        found = []
        while len(at):
            ends = _block(hashes, at, self.block)
            jump = self.shift[ends & self.mask].astype(np.int64)
            near = np.flatnonzero(jump == 0)
            if len(near):
                place = np.minimum(np.searchsorted(self.suffixes, ends[near]), len(self.suffixes) - 1)
                found.append(at[near][self.suffixes[place] == ends[near]])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def pattern_tables(items: list[tuple[str, str]], window: int = WINDOW) -> list[PatternTables]:
    """Search tables, one for each pattern length, of (item id, text) pairs."""
    patterns: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        parts = _WORD.findall((text or "").encode().lower())
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if parts else 0):
            patterns[size][b" ".join(parts[i : i + size])].add(item)
    return [PatternTables(size, dict(found)) for size, found in sorted(patterns.items())]


def _search(tables: list[PatternTables], data: np.ndarray, starts: np.ndarray) -> list:
    text = words(data, starts, _VALUES)
    count = np.diff(text.first)
    items: list[set[str]] = [set() for _ in count]
    change = np.zeros(len(text.hash) + 1, np.int64)
    for table in tables:
        last = table.candidates(text.hash)
        doc = np.searchsorted(text.first, last, side="right") - 1
        inside = last - table.length + 1 >= text.first[doc]
        last, doc = last[inside], doc[inside]
        suffixes = _block(text.hash, last, table.block).tolist()
        for end, owner, suffix in zip(last.tolist(), doc.tolist(), suffixes):
            begin = end - table.length + 1
            spans = zip(text.begin[begin : end + 1].tolist(), text.end[begin : end + 1].tolist())
            here = b" ".join([data[b:e].tobytes() for b, e in spans]).lower()
            if here in table.buckets[suffix]:
                items[owner] |= table.buckets[suffix][here]
                change[begin] += 1
                change[end + 1] -= 1
    covered = np.cumsum(change[:-1]) > 0
    opens, closes = covered.copy(), covered.copy()
    opens[1:] &= ~covered[:-1]
    closes[:-1] &= ~covered[1:]
    full = count > 0
    opens[text.first[:-1][full]] = covered[text.first[:-1][full]]
    closes[text.first[1:][full] - 1] = covered[text.first[1:][full] - 1]
    hits: list[list[dict]] = [[] for _ in count]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    owner = np.searchsorted(text.first, begin, side="right") - 1
    for doc, b, e in zip(owner.tolist(), begin.tolist(), end.tolist()):
        hits[doc].append({"begin": b - int(text.first[doc]), "end": e - int(text.first[doc])})
    return [count, hits, [sorted(x) for x in items]]


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """All items in blocks of bounded size, so that no table sent to the tasks grows with the benchmark."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")), F.col(text_col))
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Every document with the benchmark passages that it holds.

    Adds ``n_words``, ``hits`` (word ranges ``begin`` to before ``end`` covered by
    patterns; ranges of different item blocks may overlap) and ``items`` (ids of
    the items with occurring patterns, as text, null as "null").  A null or empty
    text has no words and no hits; a text without words in the benchmark gives no
    pattern; equal items are all named.  Columns of ``docs`` with these names are
    replaced.
    """
    blocks = _item_blocks(benchmark, item_col, item_text_col)
    first, block = next(blocks, []), next(blocks, None)
    if block is None:
        return _search_block(docs, text_col, first, window)
    # Texts are stored once, with a number for each row.  One block at a time holds its tables in
    # the tasks' memory, and all after the first write only the rows that they hit.
    rows = stored(docs.withColumn("_searched_row", F.monotonically_increasing_id()), "searched-texts")
    hit = []
    while block is not None:
        found = _search_block(rows.select("_searched_row", text_col), text_col, block, window).where(F.size("items") > 0)
        hit.append(stored(found.select("_searched_row", "hits", "items"), "benchmark-hits"))
        block = next(blocks, None)
    more = reduce(DataFrame.union, hit).groupBy("_searched_row").agg(
        F.flatten(F.collect_list("hits")).alias("_more_hits"), F.flatten(F.collect_list("items")).alias("_more_items")
    )
    none = F.array()
    return (
        _search_block(rows, text_col, first, window)
        .join(more, "_searched_row", "left")
        .withColumn("hits", F.concat("hits", F.coalesce("_more_hits", none)))
        .withColumn("items", F.array_sort(F.array_union("items", F.coalesce("_more_items", none))))
        .drop("_searched_row", "_more_hits", "_more_items")
    )


def _search_block(docs: DataFrame, text_col: str, items: list[tuple[str, str]], window: int) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast(pattern_tables(items, window))
    schema = "n_words long, hits array<struct<begin:long,end:long>>, items array<string>"
    return add_from_text(docs, text_col, schema, lambda data, starts: _search(tables.value, data, starts))


def hit_words() -> "F.Column":
    """How many words of a row of ``find_benchmark`` lie in a benchmark passage."""
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["begin"], h["end"] - 1)))
    return F.size(F.array_distinct(places)).cast("long")


def contaminated() -> "F.Column":
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))
