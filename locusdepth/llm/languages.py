"""Language identification with error-correcting output codes over byte trigrams.

Every language has a codeword of bits, and one binary classifier a bit tells the
languages with a 1 from those with a 0 by the text's trigrams. Decoding takes the
codeword with the smallest summed logistic loss over the classifiers' margins, so
a few wrong bits do no harm; a small lead over the next codeword marks the text
as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusdepth.llm import words as W

FEATURES = 1 << 15
UNKNOWN = "und"
CLEAR = 0.6

#: Bytes of letters (and of all characters beyond ASCII) stand for themselves, all others for a gap.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every byte position of a lower-case text column, and each row's first position.

    Feature 0 is that of positions without a trigram of their own text or with two gaps.
    """
    data, offsets = W.text_bytes(column)
    letters = _LETTERS[data]
    features = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        a, b, c = letters[:-2], letters[1:-1], letters[2:]
        mixed = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
        mixed[((a == 32) & (b == 32)) | ((b == 32) & (c == 32))] = 0
        features[:-2] = mixed
    for back in (1, 2):
        at = offsets[1:] - back
        features[at[at >= offsets[:-1]]] = 0
    return features, offsets


def codewords(classes: int, seed: int = 0) -> np.ndarray:
    """A row of +1 and -1 for each class: all distinct splits of up to five classes, else random ones.

    Of 100 random codes the one whose closest rows differ most is taken; its length
    grows with the logarithm of the number of classes.
    """
    if classes <= 5:
        splits = np.arange(1, 2 ** max(0, classes - 1))
        return np.array([[1 if i == classes - 1 or not s >> i & 1 else -1 for s in splits] for i in range(classes)]
                        ).reshape(classes, len(splits))
    rng = np.random.Generator(np.random.PCG64(seed))
    drawn = rng.choice([-1, 1], (100, classes, 10 * int(np.ceil(np.log2(classes)))))
    apart = [np.max(code @ code.T - 2 * code.shape[1] * np.eye(classes)) for code in drawn]
    return drawn[int(np.argmin(apart))]


@dataclass
class Model:
    """The languages in order, their codewords, and each classifier's weight of each feature."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the language, its probability) of each lower-case text."""
        features, offsets = trigrams(column)
        margins = np.zeros((len(offsets) - 1, self.code.shape[1]))
        held = np.flatnonzero(np.diff(offsets))
        if len(held) and self.code.shape[1]:
            margins[held] = np.add.reduceat(self.weights[features], offsets[held], axis=0)
        margins /= np.sqrt(np.maximum(1, np.diff(offsets)))[:, None]
        loss = np.logaddexp(0, -margins[:, None] * self.code[None]).sum(2)
        chance = np.exp(loss.min(1)[:, None] - loss)
        return loss.argmin(1), chance.max(1) / chance.sum(1)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit the classifiers to all rows with a language.

    A task sums the trigrams of each language over its rows; the driver gets the
    corpus totals, at most 32,768 numbers a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in W.slices(batch, "text"):
                features, offsets = trigrams(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                code = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    found = np.bincount(features[code == i], minlength=FEATURES)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()),
                                              pa.array(found[at], pa.int64())], names=["lang", "feature", "n"])

    text = F.col(text_col)
    labelled = docs.where(F.col(lang_col).isNotNull() & has_letter(text))
    found = (labelled.select(F.lower(text).alias("text"), F.col(lang_col).alias("lang"))
             .mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
             .toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), FEATURES))
    counts[np.searchsorted(languages, found["lang"].to_numpy()), found["feature"].to_numpy(int)] = found["n"].to_numpy()
    counts[:, 0] = 0
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True) if len(languages) else counts
    code = codewords(len(languages))
    weights = np.zeros((FEATURES, code.shape[1]), np.float32)
    for bit, side in enumerate(code.T):
        weights[:, bit] = np.log(shares[side > 0].mean(0)) - np.log(shares[side < 0].mean(0))
    weights[0] = 0
    return Model(languages, code, weights)


def identify(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) with ``lang_pred``, ``score`` and ``ambiguous``.

    The score is the language's probability next to the other codewords. A null
    text, one without a letter, or a model without languages gives ``und`` with
    score 0, marked as ambiguous. Columns with the new names are replaced.
    """
    made = ("lang_pred", "score", "ambiguous")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in made]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*keep, F.lit("").alias(made[0]), F.lit(0.0).alias(made[1]), F.lit(True).alias(made[2])).schema
    for field in schema:
        field.nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in W.slices(batch, "_text"):
                known = part.column("_known").to_numpy(zero_copy_only=False) & bool(model.languages)
                best, score = model.predict(part.column("_text")) if model.languages else (known * 0, known * 0.0)
                names = [model.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)),
                     pa.array(~known | (score < CLEAR))], names=schema.names)

    text = F.col(text_col)
    return docs.select(*keep, F.lower(text).alias("_text"), has_letter(text).alias("_known")).mapInArrow(run, schema)
