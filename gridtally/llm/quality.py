"""A quality classifier: support vectors on n-gram indicators scaled by naive Bayes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.hashing import BASE, mix, text_slices, word_hashes, word_spans

BUCKETS = 1 << 18


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What each word looks like: letter case, digits, marks, length, and whether it repeats the last."""
    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
        return total[ends + 1] - total[starts]

    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    mark = (data < 128) & ~upper & ~digit & ((data < 97) | (data > 122))
    last = np.where(mark[ends], data[ends], 0).astype(np.uint64)
    size = np.minimum(np.log2(ends - starts + 1), 7).astype(np.uint64)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    parts = [(np.minimum(count(upper), 2), 3), (np.minimum(count(digit), 2), 3), (np.minimum(count(mark), 3), 4), (repeats, 2)]
    shape = last * np.uint64(8) + size
    for values, n in parts:
        shape = shape * np.uint64(n) + values.astype(np.uint64)
    return mix((shape + np.uint64(1)) * BASE)


def ngram_slices(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The distinct n-grams of every text as sorted bucket numbers: words, and runs of one to three word shapes."""
    for _, data, offsets in text_slices(column):
        out = []
        words, bounds = word_hashes(data, offsets)
        shapes = _shapes(data, *word_spans(data, offsets), words)
        grams = [words, shapes]
        for _ in range(2):
            longer = np.zeros_like(shapes)
            longer[:-1] = mix(grams[-1][:-1] * BASE + shapes[1:])
            grams.append(longer)
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = np.concatenate([g[a : max(a, b - max(0, k - 1))] for k, g in enumerate(grams)])
            out.append(np.unique((own % np.uint64(BUCKETS)).astype(np.int32)))
        yield out


@dataclass
class QualityModel:
    """Weights of n-gram buckets, and the line that turns margins into probabilities."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() / np.sqrt(max(1, len(r))) for r in rows]) + self.weights[-1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of every text; one slice of them is held as n-grams at a time."""
        margins = [self.margins(rows) for rows in ngram_slices(texts)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate([np.zeros(0), *margins]) + self.offset, -30, 30)))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much likelier each n-gram is in class 1 than in class 0, as a logarithm, smoothed by one."""
    counts = np.ones((2, BUCKETS))
    for r, y in zip(rows, labels):
        counts[y, r] += 1  # a text's n-grams are distinct
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def hinge_weights(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Dual coordinate descent for the squared hinge loss; the last weight is the bias.

    Both classes weigh the same in total.
    """
    signs, weights = np.where(labels == 1, 1.0, -1.0), np.zeros(BUCKETS + 1)
    sizes = np.sqrt([max(1, len(r)) for r in rows])
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
    extra = share / cost  # the diagonal term 1 / (2 C)
    norms = np.array([(ratios[r] / n) @ (ratios[r] / n) for r, n in zip(rows, sizes)]) + 1 + extra
    alphas, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            own, value = rows[i], ratios[rows[i]] / sizes[i]
            slope = signs[i] * (weights[own] @ value + weights[-1]) - 1 + extra[i] * alphas[i]
            new = max(0.0, alphas[i] - slope / norms[i])
            if new != alphas[i]:
                step = (new - alphas[i]) * signs[i]
                weights[own] += step * value
                weights[-1] += step
                alphas[i] = new
    weights[:-1] *= ratios
    return weights


def fit_quality(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fits on four fifths of the rows, and the probabilities on the rest.

    With labels of one class only, every text gets that class; without any,
    every text counts as good.
    """
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS + 1), 1.0, 4.0 if not len(labels) or labels[0] == 1 else -4.0)
    apart = np.arange(len(rows)) % 5 == 0
    if len(set(labels[apart].tolist())) < 2 or len(set(labels[~apart].tolist())) < 2:
        apart = np.ones(len(rows), bool)
        used = np.arange(len(rows))
    else:
        used = np.flatnonzero(~apart)
    own = [rows[i] for i in used]
    model = QualityModel(hinge_weights(own, labels[used], log_count_ratios(own, labels[used])), 1.0, 0.0)
    x, y = model.margins([rows[i] for i in np.flatnonzero(apart)]), labels[apart].astype(float)
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps on the log loss
        p = 1 / (1 + np.exp(-np.clip(line[0] * x + line[1], -30, 30)))
        d = p * (1 - p)
        slope = np.array([((p - target) * x).sum() + 1e-3 * line[0], (p - target).sum()])
        curve = np.array([[(d * x * x).sum() + 1e-3, (d * x).sum()], [(d * x).sum(), d.sum() + 1e-6]])
        step = np.linalg.solve(curve, slope)
        line -= np.clip(step, -2, 2)
    return QualityModel(model.weights, *map(float, line))


def train_quality(docs: DataFrame, labels: DataFrame, at_most: int = 10_000, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fits a model on the texts of labelled rows: all, or ``at_most`` picked by the hash of their id.

    Labels other than 0 and 1 are ignored.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "label").limit(at_most)
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(picked), "doc_id")

    def run(batches):
        for batch in batches:
            rows = [r.tobytes() for part in ngram_slices(batch["text"]) for r in part]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.binary())], names=["doc_id", "label", "grams"])

    found = sorted(own.select(F.col("doc_id").cast("long").alias("doc_id"), "label", "text").mapInArrow(run, "doc_id long, label int, grams binary").collect())
    return fit_quality([np.frombuffer(r.grams, np.int32) for r in found], np.array([r.label for r in found], int))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is good; null counts as empty."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(pa.array(texts, pa.string(), from_pandas=True)), dtype=float)

    return run(text)


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns.

    Whole rows pass through the tasks as they are, a small part at a time, so
    long texts don't pile up in memory.
    """
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = pa.array(model.scores(batch.column(place)) >= least)
            for at in range(0, batch.num_rows, 500):
                yield batch.slice(at, 500).filter(good.slice(at, 500))

    return docs.mapInArrow(run, docs.schema)
