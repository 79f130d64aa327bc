"""Text quality scores learned from trusted good texts and unlabelled web text.

Only good examples are trusted: what is bad is learned from the difference
between them and ordinary, unlabelled documents, of which a known share (the
class prior) is good. The loss is the non-negative unbiased risk of
positive-unlabelled learning. The model is linear over the shape of a text: how
often kinds of characters follow each other, how much it repeats itself, how
long its words are. It looks at neither language nor source.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.words import hash_spans, text_slices, word_spans
from lendwise.sources.shipping import ship_library

#: Kinds of bytes: lower case, upper case, digit, space, line end, sentence mark, other ASCII, part of a longer character.
_KINDS = np.full(256, 6, np.uint8)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 11, 12, 13), b".,;:?'\"()-", (), range(128, 256))):
    _KINDS[list(_bytes)] = _kind
N_FEATURES = 64 + 4


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text; null and empty texts have all zeros."""
    out = np.zeros((len(column), N_FEATURES))
    for texts in text_slices(column):
        n = len(texts.offsets) - 1
        kinds, row = _KINDS[texts.data].astype(np.int64), np.repeat(np.arange(n), np.diff(texts.offsets))
        inside = row[1:] == row[:-1]
        pairs = np.bincount((row[1:] * 64 + kinds[:-1] * 8 + kinds[1:])[inside], minlength=64 * n).reshape(n, 64)
        starts, ends, bounds = word_spans(texts)
        words, count = hash_spans(texts.data, starts, ends), np.diff(bounds)
        owner = np.repeat(np.arange(n), count)
        again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
        order = np.lexsort((words, owner))
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        some = np.maximum(count, 1)
        part = out[texts.first : texts.first + n]
        part[:, :64] = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))
        part[:, 64] = again / some
        part[:, 65] = np.bincount(owner[fresh], minlength=n) / np.sqrt(some) / 10
        part[:, 66] = np.bincount(owner, ends - starts, minlength=n) / some / 10
        part[:, 67] = np.log1p(count) / 10
    return out


class QualityModel(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        z = (features - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.06, penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk of a linear model with the logistic loss.

    Without good examples or unlabelled texts, every text scores the prior.
    """
    prior = min(max(prior, 0.01), 0.99)
    rest = np.log(prior / (1 - prior))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.append(np.zeros(N_FEATURES), rest))
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 0.01
    p, u = (np.column_stack([(x - centre) / scale, np.ones(len(x))]) for x in (good, unlabelled))
    w = np.append(np.zeros(N_FEATURES), rest)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
        bad_part = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        grad_bad = (1 / (1 + np.exp(-zu))) @ u / len(u) - prior * ((1 / (1 + np.exp(-zp))) @ p) / len(p)
        # A negative estimate of the risk on bad texts is overfitting: step back from it.
        grad = -prior * ((1 / (1 + np.exp(zp))) @ p) / len(p) + grad_bad if bad_part >= 0 else -grad_bad
        grad = grad + penalty * w
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, scale, w)


def held_out(id_col: str, folds: int = 5) -> Column:
    """Whether a row's label is kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 10_000) -> QualityModel:
    """Fit the model on at most ``sample`` trusted good texts and as many unlabelled ones.

    Both samples are chosen by a hash of the id among the rows outside the
    held-out fold. The class prior is the share of good texts among all labels
    outside that fold. Null labels and labels without a text are left out.
    """
    key = F.xxhash64(F.col(id_col), F.lit(17))
    judged = labels.where(~held_out(id_col) & F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label)
    prior = judged.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    open_rows = docs.where(~held_out(id_col) & F.col(id_col).isNotNull()).select(id_col, text)
    trusted = judged.where(F.col(label) == 1).select(id_col).distinct().orderBy(key, id_col).limit(sample)

    def features(rows: DataFrame) -> np.ndarray:
        def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = pa.array(text_features(batch.column(0)).ravel())
                yield pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(values, N_FEATURES).cast(pa.list_(pa.float64()))], ["f"])

        found = rows.select(text).mapInArrow(make, "f array<double>").toArrow().column("f").combine_chunks()
        return np.asarray(found.flatten()).reshape(-1, N_FEATURES)

    ship_library(docs.sparkSession)
    good = features(open_rows.join(trusted, id_col))
    chosen = open_rows.select(id_col).orderBy(key, id_col).limit(sample)
    return fit_positive_unlabelled(good, features(open_rows.join(chosen.distinct(), id_col)), 0.5 if prior is None else prior)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: how likely the text is good, from 0 to 1.

    Null and empty texts are scored like any other text. A column that already
    has this name is replaced.
    """
    ship_library(docs.sparkSession)
    keep = [c for c in docs.columns if c != name]
    at = keep.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.scores(text_features(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*keep, name])

    rows = docs.select(*keep)
    return rows.mapInArrow(score, T.StructType([*rows.schema, T.StructField(name, T.DoubleType())]))
