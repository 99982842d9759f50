"""Text quality classifier: averaged n-gram vectors under a softmax.

Words, word pairs and character n-grams are hashed into one table of learned
vectors.  A document is the mean of its features' vectors; a softmax over the two
classes gives the probability of good text.  Vectors and softmax weights are
learned together by stochastic gradient descent in numpy on a bounded sample.

At scoring time both learned parts are fixed, so the mean vector times the softmax
weights equals the mean of one number per table place; tasks look up that number.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from churnlens.llm.text import add_from_text, byte_values, mixed, slices, words

TABLE_BITS = 17
UNIT = 1 << 24
CHARACTERS = (3, 4)
_WORD_BYTES = np.array([b > 32 for b in range(256)])
_VALUES = byte_values(_WORD_BYTES, folded=False)
_REPEATED = np.uint64(0x5EED)


def features(data: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Table places per kind of feature, with the first and the end of every text's own.

    Those that reach into the next text belong to none.

    A word that repeats the one before it counts as one and the same pair,
    whatever the word.
    """
    mask = np.uint64((1 << TABLE_BITS) - 1)
    text = words(data, starts, _VALUES)
    found = [((text.hash & mask).astype(np.int32), text.first[:-1], text.first[1:])]
    pair = mixed(text.hash[:-1] * np.uint64(3) + text.hash[1:])
    pair[text.hash[:-1] == text.hash[1:]] = _REPEATED
    found.append(((pair & mask).astype(np.int32), text.first[:-1], np.maximum(text.first[1:] - 1, text.first[:-1])))
    for size in CHARACTERS:
        length = max(len(data) - size + 1, 0)
        key = np.full(length, size, np.uint64)
        for i in range(size):
            key = (key << np.uint64(8)) | data[i : length + i]
        found.append(((mixed(key) & mask).astype(np.int32), starts[:-1], np.maximum(starts[1:] - size + 1, starts[:-1])))
    return found


def _sums(weight: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the mean over kinds of features of the mean weight of that kind.

    Weights are whole numbers, so that a text's sum does not depend on the texts beside it.
    """
    total = np.zeros(len(starts) - 1)
    kinds = features(data, starts)
    for place, first, end in kinds:
        running = np.concatenate([[0], np.cumsum(weight[place], dtype=np.int64)])
        # A text at the end may be shorter than one feature and begin behind the last place.
        low, high = np.minimum(first, len(place)), np.minimum(end, len(place))
        total += (running[high] - running[low]) / np.maximum(end - first, 1)
    return total / len(kinds) / UNIT


class QualityModel:
    """Learned vectors and softmax weights of the two classes."""

    def __init__(self, vectors: np.ndarray, output: np.ndarray, bias: np.ndarray):
        self.vectors, self.output, self.bias = vectors, output, bias

    def collapsed(self) -> tuple[np.ndarray, float]:
        """Per table place its part of the log odds of class 1 in parts of ``UNIT``, and the constant part."""
        difference = self.output[:, 1] - self.output[:, 0]
        return np.rint((self.vectors @ difference) * UNIT).astype(np.int64), float(self.bias[1] - self.bias[0])


def fit_quality_model(
    sample: list[tuple[str, int]], dims: int = 8, epochs: int = 12, rate: float = 0.5, batch: int = 32, seed: int = 1
) -> QualityModel:
    """Learn from (text, 0 or 1) pairs; null counts as empty text.

    Both classes weigh the same in total.  Without rows of both classes the model
    gives every text probability one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << TABLE_BITS, dims)).astype(np.float32)
    output, bias = np.zeros((dims, 2), np.float32), np.zeros(2, np.float32)
    labels = np.array([label for _, label in sample], int)
    if len(set(labels.tolist())) < 2:
        return QualityModel(vectors, output, bias)
    raw = [(text or "").encode() for text, _ in sample]
    data = np.frombuffer(b"".join(raw), np.uint8)
    starts = np.cumsum([0] + [len(text) for text in raw])
    documents = []
    for _, _, part, begin in slices(data, starts):
        kinds = features(part, begin)
        for i in range(len(begin) - 1):
            own = [place[first[i] : end[i]] for place, first, end in kinds]
            place = np.concatenate(own)
            share = np.concatenate([np.full(len(p), 1 / len(p) / len(own)) for p in own if len(p)] or [np.zeros(0)])
            unique, at = np.unique(place, return_inverse=True)
            documents.append((unique, np.bincount(at, share, len(unique)).astype(np.float32)))
    weight = len(labels) / 2 / np.bincount(labels, minlength=2)
    steps = epochs * -(-len(documents) // batch)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for low in range(0, len(order), batch):
            chosen = order[low : low + batch]
            mean = np.array([documents[i][1] @ vectors[documents[i][0]] for i in chosen])
            score = mean @ output + bias
            score = np.exp(score - score.max(1, keepdims=True))
            error = score / score.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= weight[labels[chosen]][:, None]
            now = rate * (1 - step / steps)
            back = error @ output.T
            output -= now * mean.T @ error / len(chosen)
            bias -= now * error.mean(0)
            for i, pull in zip(chosen, back):
                # Each place stands once in its document, so plain indexing adds up rightly.
                vectors[documents[i][0]] -= now * np.outer(documents[i][1] * 50, pull)
            step += 1
    return QualityModel(vectors, output, bias)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Every document with ``score``, the probability (0 to 1) that it is good text.

    Null and empty texts get the score of the constant part alone.  A column
    named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.collapsed())

    def score(data: np.ndarray, starts: np.ndarray) -> list:
        weight, constant = shared.value
        return [1 / (1 + np.exp(-np.clip(_sums(weight, data, starts) + constant, -30, 30)))]

    return add_from_text(docs, text_col, "score double", score)
