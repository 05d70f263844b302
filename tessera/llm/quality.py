"""Quality scores of documents from the shape of their text.

Every text is described by a few statistics (lengths, character classes,
repetition). Random Fourier features approximate a Gaussian kernel over them;
ridge regression on those features needs only sums over rows, which Spark adds
over partitions; isotonic regression turns the raw value into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, keep_texts, labels, remainder, whole_text, written
from tessera.operators.partials import sum_partials

FEATURES = 256
BANDWIDTH = 3.0
RIDGE = 1e-3
BINS = 2000
ACCEPT = 0.7
HELD_OUT = 2

STATISTICS = ("log_words", "word_length", "upper", "digit", "space", "line", "punctuation", "symbol", "other",
              "distinct_words", "top_word", "marked_words", "log_line_words", "repeated_lines", "long_words")

_CLASS = np.full(256, 8)
for _group, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                 b"\r\n", b".,;:'\"-()?!", b"#$%&*+/<=>@[\\]^_`{|}~")):
    _CLASS[list(_chars)] = _group
_CLASS[128:] = 7


def statistics(text: str) -> list[float]:
    """The numbers of ``STATISTICS`` for one text; all finite, also for an empty one."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    n = max(1, len(raw))
    share = np.bincount(_CLASS, weights=np.bincount(raw, minlength=256), minlength=9) / n
    split = text.split()
    m = max(1, len(split))
    counts = Counter(split)
    lines = [x for x in text.split("\n") if x]
    return [np.log1p(len(split)), min(50.0, len(text) / m), share[1], share[2], share[3], share[4], share[5], share[6],
            share[7] + share[8], len(counts) / m, max(counts.values(), default=0) / m,
            sum(n for w, n in counts.items() if not w[-1].isalnum()) / m, np.log1p(m / max(1, len(lines))),
            1 - len(set(lines)) / max(1, len(lines)), sum(n for w, n in counts.items() if len(w) > 30) / m]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def kernel_features(self, x: np.ndarray) -> np.ndarray:
        """cos(W x + b) for fixed random W and b, with a constant column."""
        rng = np.random.default_rng(11)
        w = rng.normal(size=(x.shape[1], FEATURES)) / BANDWIDTH
        b = rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.sqrt(2 / FEATURES) * np.cos(np.clip((x - self.mean) / self.scale, -8, 8) @ w + b)
        return np.column_stack([z, np.ones(len(x))])

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.kernel_features(x) @ self.weights, self.knots, self.levels)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every document's whole text. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stats = [statistics(t) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "stats": pa.array(stats, pa.list_(pa.float64()))})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id {kind}, stats array<double>")


def _matrix(b: pa.RecordBatch) -> np.ndarray:
    return b.column("stats").flatten().to_numpy().reshape(b.num_rows, len(STATISTICS))


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Non-decreasing fit to good/total by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for g, t in zip(good, total):
        blocks.append([g, t, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, t, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + t, blocks[-1][2] + k]
    return np.concatenate([np.full(int(k), g / t) for g, t, k in blocks]) if blocks else np.zeros(0)


def fit(described: DataFrame, marks: DataFrame) -> QualityModel:
    """Fit on all labelled rows of ``marks`` (doc_id, quality) that are not held out.

    ``described`` comes from :func:`with_statistics`, so no text is shuffled.
    Calibration uses values that a model fitted without the row's own half
    gave. Without labels of both kinds every text gets the same score.
    """
    known = marks.where((remainder(4) != HELD_OUT) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("y"))
    rows = written(described.join(known, "doc_id").select(F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"), "y", "stats"),
                   "labelled-statistics").persist()
    s = len(STATISTICS)

    def moments(b: pa.RecordBatch) -> np.ndarray:
        x = _matrix(b)
        return np.concatenate([[len(x), b.column("y").to_numpy().sum()], x.sum(axis=0), (x * x).sum(axis=0)])

    m = sum_partials(rows, moments, 2 + 2 * s)
    n, good = m[0], m[1]
    if good in (0.0, n):
        level = 0.5 if n == 0 else good / n
        return QualityModel(np.zeros(s), np.ones(s), np.zeros(FEATURES + 1), np.array([0.0]), np.array([level]))
    mean = m[2:2 + s] / n
    model = QualityModel(mean, np.sqrt(np.maximum(m[2 + s:] / n - mean**2, 1e-8)), np.zeros(0), np.zeros(0), np.zeros(0))
    d = FEATURES + 1

    def normal_equations(b: pa.RecordBatch) -> np.ndarray:
        z, y, half = model.kernel_features(_matrix(b)), b.column("y").to_numpy(), b.column("half").to_numpy()
        parts = [(z[half == h], y[half == h]) for h in (0, 1)]
        return np.concatenate([np.concatenate([(a.T @ a).ravel(), a.T @ t]) for a, t in parts])

    sums = sum_partials(rows, normal_equations, 2 * (d * d + d)).reshape(2, d * d + d)

    def solve(total: np.ndarray) -> np.ndarray:
        gram = total[:d * d].reshape(d, d)
        return np.linalg.solve(gram + RIDGE * max(1.0, gram[-1, -1]) * np.diag(np.r_[np.ones(d - 1), 1e-6]), total[d * d:])

    without = [solve(sums[1]), solve(sums[0])]
    model.weights = solve(sums.sum(axis=0))
    low, high = -0.5, 1.5

    def histogram(b: pa.RecordBatch) -> np.ndarray:
        z, y, half = model.kernel_features(_matrix(b)), b.column("y").to_numpy(), b.column("half").to_numpy()
        raw = np.where(half == 0, z @ without[0], z @ without[1])
        at = np.clip((raw - low) / (high - low) * BINS, 0, BINS - 1).astype(int)
        return np.concatenate([np.bincount(at, weights=y, minlength=BINS), np.bincount(at, minlength=BINS)])

    counts = sum_partials(rows, histogram, 2 * BINS).reshape(2, BINS)
    rows.unpersist()
    used = np.flatnonzero(counts[1])
    centres = low + (used + 0.5) * (high - low) / BINS
    levels = isotonic(counts[0][used], counts[1][used])
    # one knot per pooled block, at its mean raw value, and a slight slope beyond: ranks survive the pooling
    cuts = np.flatnonzero(np.diff(levels)) + 1
    weight = np.split(counts[1][used], cuts)
    knots = [np.average(c, weights=w) for c, w in zip(np.split(centres, cuts), weight)]
    steps = [(g.sum() + 0.5) / (w.sum() + 1) for g, w in zip(np.split(counts[0][used], cuts), weight)]
    model.knots = np.array([low - 1, *knots, high + 1])
    model.levels = np.maximum.accumulate([steps[0] / 2, *steps, (1 + steps[-1]) / 2])
    return model


def score(described: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted) for every row of :func:`with_statistics`.

    The score is the probability of good quality; 1 is predicted where it reaches 0.7.
    """
    kind = dict(described.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = model.probability(_matrix(b))
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "score": pa.array(p),
                                              "predicted": pa.array((p >= ACCEPT).astype(np.int32))})

    return described.mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def drop_poor(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Documents likelier good than poor, columns unchanged; the model is fitted on ``docs`` that ``marks`` covers."""
    model = fit(written(with_statistics(docs), "text-statistics"), marks)
    return keep_texts(docs, lambda texts: model.probability(
        np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))) >= 0.5)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fixed quarter of the ids is never learned from."""
    described = written(with_statistics(documents(spark, root)), "text-statistics")
    scored = score(described, fit(described, labels(spark, root)))
    return scored.select("doc_id", (remainder(4) == HELD_OUT).alias("held_out"), "score", "predicted")
