"""Language of a text by error-correcting output codes over byte n-grams.

Each language has a codeword of +1 and -1 bits.  One binary classifier per bit
tells from the n-grams of a text on which side of the bit its language lies.
Decoding sums a loss over the bits for each codeword and takes the smallest sum,
so that a few wrong bits do no harm; two codewords with nearly the same loss mark
an ambiguous text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import top_n_per_group
from churnlens.llm.text import add_from_text, mixed, slices

UNKNOWN = "und"
TABLE_BITS = 16
SIZES = (2, 3, 4)

# Letters keep their lower-case form; every other ASCII byte counts as a blank.
_FOLDED = np.array([b | 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256)], np.uint64)


def labelled_sample(df: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, the same ones on every run.

    Only ids travel to choose them; null labels are left out.
    """
    order = [F.xxhash64(id_col), F.col(id_col)]
    ids = df.where(F.col(label_col).isNotNull()).select(id_col, label_col)
    chosen = top_n_per_group(ids, [label_col], order, per_label, id_col, 32).select(id_col)
    return df.where(F.col(label_col).isNotNull()).join(F.broadcast(chosen.distinct()), id_col, "left_semi")


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """Table place of the n-gram of ``size`` bytes that begins at each byte but the last few."""
    folded = _FOLDED[data]
    key = folded[: len(folded) - size + 1].copy()
    for i in range(1, size):
        key = (key << np.uint64(8)) | folded[i : len(folded) - size + 1 + i]
    return (mixed(key + np.uint64(size)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int32)


def codewords(count: int, seed: int = 1) -> np.ndarray:
    """A row of +1 and -1 per language, no column constant.

    Up to five languages get every distinct two-way split; more get the random
    code with the largest smallest distance out of 200.
    """
    if count <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=count - 1) if -1 in rest]
        return np.array(splits or [(1,) * count]).T
    rng, best, far = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice((-1, 1), (count, int(10 * np.log2(count))))
        code = code[:, np.abs(code.sum(0)) < count]
        apart = code.shape[1] - code @ code.T
        near = apart[~np.eye(count, dtype=bool)].min()
        if near > far:
            best, far = code, near
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and each bit's weight per n-gram place."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def losses(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean loss per bit of each text (row) against each codeword (column)."""
        total = np.zeros((len(starts) - 1, self.code.shape[1]))
        seen = np.zeros(len(starts) - 1)
        for size in SIZES:
            place = grams(data, size) if len(data) >= size else np.zeros(0, np.int32)
            # n-grams that reach into the next text are left out.
            stop = np.maximum(np.minimum(starts[1:] - size + 1, len(place)), np.minimum(starts[:-1], len(place)))
            begin = np.minimum(starts[:-1], len(place))
            seen += stop - begin
            for bit, weight in enumerate(self.weights):
                sums = np.concatenate([[0.0], np.cumsum(weight[place], dtype=np.float64)])
                total[:, bit] += sums[stop] - sums[begin]
        margin = total / np.sqrt(np.maximum(seen, 1))[:, None]
        return np.logaddexp(0, -margin[:, None, :] * self.code[None]).mean(2)


def fit_language_model(sample: list[tuple[str, str]]) -> LanguageModel:
    """Learn from (text, language) pairs; null and empty texts teach nothing."""
    languages = sorted({language for _, language in sample})
    counts = np.zeros((len(languages), 1 << TABLE_BITS))
    for row, language in enumerate(languages):
        text = " \n ".join(text for text, own in sample if own == language and text)
        data = np.frombuffer(text.encode(), np.uint8)
        for _, _, part, _ in slices(data, np.arange(0, len(data) + (1 << 20), 1 << 20).clip(max=len(data))):
            for size in SIZES:
                if len(part) >= size:
                    counts[row] += np.bincount(grams(part, size), minlength=1 << TABLE_BITS)
    share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    code = codewords(len(languages)) if languages else np.zeros((0, 1), int)
    weights = [
        np.log(share[bit > 0].mean(0)) - np.log(share[bit < 0].mean(0)) if (bit < 0).any() else np.ones(1 << TABLE_BITS)
        for bit in code.T
        if len(bit)
    ]
    return LanguageModel(languages, code, np.array(weights, np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", margin: float = 0.02) -> DataFrame:
    """Every document with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    The score is the nearest codeword's share among all codewords.  A text is
    ambiguous if the two nearest codewords' mean losses differ by less than
    ``margin``.  A text that is null or has no letter is ``und`` with score 0 and
    not ambiguous; so is every text if the model knows no language.  Equal losses
    go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decode(data: np.ndarray, starts: np.ndarray) -> list:
        model = shared.value
        if not model.languages:
            return [[UNKNOWN] * (len(starts) - 1), np.zeros(len(starts) - 1), np.zeros(len(starts) - 1, bool)]
        loss = model.losses(data, starts)
        best = loss.argmin(1)
        share = np.exp(-model.code.shape[1] * (loss - loss.min(1, keepdims=True)))
        ranked = np.sort(loss, axis=1)
        close = ranked[:, 1] - ranked[:, 0] < margin if loss.shape[1] > 1 else np.zeros(len(loss), bool)
        return [[model.languages[i] for i in best], 1 / share.sum(1), close]

    found = add_from_text(docs, text_col, "lang_pred string, score double, ambiguous boolean", decode)
    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (
        found.withColumn("lang_pred", F.when(readable, F.col("lang_pred")).otherwise(UNKNOWN))
        .withColumn("score", F.when(readable & (F.col("lang_pred") != UNKNOWN), F.col("score")).otherwise(0.0))
        .withColumn("ambiguous", readable & F.col("ambiguous"))
    )
