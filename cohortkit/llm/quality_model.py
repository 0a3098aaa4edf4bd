"""Text quality from a linear model over successive words and their forms.

The n-grams of a text are its words and pairs of words, hashed, and runs of one to three
word forms (case, signs, digits, repetition). A run of forms counts at several levels: that
it occurs, and that it makes up a set share of the text, so short and long texts compare. The indicators are scaled by the log ratio of their counts in both classes, and a
linear model with hinge loss is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.held_out import held_out, sample_labelled
from cohortkit.llm.line_quality import WINDOW
from cohortkit.llm.logistic import fit_logistic
from cohortkit.llm.udfs import arrow_function
from cohortkit.llm.words import hashed_words, text_blocks, window_hashes, word_spans

FORMS = 64
#: Shares of a text from which an n-gram counts at the next level.
LEVELS = (0.0, 1 / 64, 1 / 16, 1 / 4, 1 / 2)
_GRAMS = FORMS + FORMS**2 + FORMS**3
#: Numbers that words and pairs of words are hashed to, which bounds the indicators of a text.
WORD_HASHES = 1 << 18


def word_forms(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A number under FORMS for each word of a text: upper case, signs, digits, and where it was seen before."""

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[ends] - sums[starts]

    size = ends - starts
    upper, lower = count((raw >= 65) & (raw <= 90)), count((raw >= 97) & (raw <= 122))
    digits, wide = count((raw >= 48) & (raw <= 57)), count(raw >= 128)
    signs = size - upper - lower - digits - wide
    case = np.where(upper == 0, 0, np.where(lower == 0, np.where(upper > 1, 3, 1), 1))
    sign = np.minimum(signs, 2) + (signs == size)
    repeat = np.zeros(len(h), np.int64)
    repeat[1:] = h[1:] == h[:-1]
    windows = window_hashes(h, WINDOW)
    _, back, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.zeros(len(h), np.int64)
    again[:len(windows)] = counts[back] > 1
    return (case * 16 + sign * 4 + np.maximum(repeat, again * 2))


def text_features(forms: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Numbers of the indicators that hold for a text, given the forms and hashes of its words."""
    n = len(forms)
    grams = [forms, FORMS + forms[:-1] * FORMS + forms[1:],
             FORMS + FORMS**2 + (forms[:-2] * FORMS + forms[1:-1]) * FORMS + forms[2:]]
    out = []
    for gram in grams[:max(0, n)]:
        found, counts = np.unique(gram, return_counts=True)
        for level, share in enumerate(LEVELS):
            out.append(found[counts > share * n] + level * _GRAMS)
    for width in (1, 2):
        hashed = window_hashes(h, width) % np.uint64(WORD_HASHES)
        out.append(np.unique(hashed).astype(np.int64) + len(LEVELS) * _GRAMS + (width - 1) * WORD_HASHES)
    return np.concatenate(out).astype(np.int32)


def features_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """Indicators of every text, in order."""
    for (_, raw, at), (_, h, bounds) in zip(text_blocks(texts), hashed_words(texts), strict=True):
        starts, ends = word_spans(raw, at)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            text = raw[at[i]:at[i + 1]]
            yield text_features(word_forms(text, starts[a:b] - at[i], ends[a:b] - at[i], h[a:b]), h[a:b])


@dataclass
class QualityModel:
    """Scale and weight by indicator, with the line that turns a margin into a probability."""

    features: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        at = positions(self.features, found)
        return float(self.weights[at] @ self.scale[at] / (np.linalg.norm(self.scale[at]) or 1.0) + self.bias)

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -30, 30))))


def positions(features: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where the known ones of ``found`` stand in the sorted ``features``."""
    if not len(features):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(features, found), len(features) - 1).astype(np.int32)
    return at[features[at] == found]


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: float = 1.0,
              rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-regularised linear model with hinge loss, by dual coordinate descent.

    ``rows`` hold the positions of each example's indicators and ``values`` their scale; every
    example is scaled to unit length. Both classes weigh the same in total.
    """
    y = np.where(labels > 0, 1.0, -1.0)
    n = len(y)
    limit = cost * np.where(y > 0, n / (2 * max(1, (y > 0).sum())), n / (2 * max(1, (y < 0).sum())))
    w, bias, alpha = np.zeros(len(values)), 0.0, np.zeros(n)
    lengths = np.array([np.linalg.norm(values[r]) or 1.0 for r in rows])
    norms = 1 + np.array([bool(values[r].any()) for r in rows])
    random = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(n):
            r = rows[i]
            x = values[r] / lengths[i]
            gradient = y[i] * (w[r] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), limit[i])
            step = (new - alpha[i]) * y[i]
            if step:
                w[r] += step * x
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return w, bias


def fit_quality(rows: list[np.ndarray], labels: np.ndarray, min_count: int = 3) -> QualityModel:
    """Fit the model to examples given by their indicators; a fifth of them set the probabilities.

    With examples of one class only, or none, every text scores that class's share (0.5 without examples).
    """
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(*np.zeros((3, 0)), bias=float(np.log(share / (1 - share))))
    part = np.arange(len(rows)) % 5 == 4
    fitted = np.flatnonzero(~part)
    features, counts = np.unique(np.concatenate([rows[i] for i in fitted]), return_counts=True)
    features = features[counts >= min_count]
    at = [positions(features, rows[i]) for i in fitted]
    y = labels[fitted]
    sums = np.ones((2, len(features)))  # one occurrence added, so that no ratio is infinite
    for found, label in zip(at, y, strict=True):
        sums[int(label), found] += 1
    ratio = np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum())
    weights, bias = fit_hinge(at, ratio, y)
    model = QualityModel(features, ratio, weights, bias)
    checked = np.flatnonzero(part) if len(set(labels[part].tolist())) == 2 else np.arange(len(rows))
    margins = np.array([[model.margin(rows[i])] for i in checked])
    model.slope, model.shift = fit_logistic(margins, labels[checked]).tolist()
    return model


def text_indicators(text: Column) -> Column:
    """The indicators of a text, as an array."""

    @arrow_function("array<int>")
    def indicators(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            yield pa.array(list(features_of(texts)), pa.list_(pa.int32()))

    return indicators(text)


def train_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000) -> QualityModel:
    """Learn from labels (doc_id, quality) of ``docs``: at most ``max_documents`` of each class."""
    known = sample_labelled(docs, labels, "quality", max_documents)
    table = known.select(text_indicators(F.col("text")).alias("found"), "label").toArrow()
    # views of the received buffers, so the sample is held once
    rows = [found for chunk in table["found"].chunks
            if len(chunk) for found in np.split(chunk.flatten().to_numpy(), chunk.offsets.to_numpy()[1:-1] - chunk.offsets[0].as_py())]
    return fit_quality(rows, table["label"].to_numpy().astype(np.int64))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality. Null and empty texts get the model's score for no words."""

    @arrow_function("double")
    def score(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            yield pa.array([model.score(f) for f in features_of(texts)], pa.float64())

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold``) of every row of ``docs`` (doc_id, text).

    The model is learnt from the ``labels`` (doc_id, quality) of documents that are not held out.
    """
    model = train_quality(docs, labels.where(~held_out("doc_id", 5, 0)))
    return (docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of a folder; a fifth of the labels is held out from learning."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
