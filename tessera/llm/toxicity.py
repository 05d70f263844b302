"""Toxicity grades of documents by cumulative-link ordinal regression.

A document has a severity grade from 0 (clean) to 3. The model gives
P(grade <= k) = sigmoid(threshold_k - w·x): one weight vector shared by all
grades, and ordered thresholds. The features x are sparse: log(1 + count) of
the few hundred words that tell toxic from clean labelled documents best. The
fit is a Newton method whose gradient and Hessian Spark sums over partitions.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, keep_texts, labels, whole_text, written
from tessera.operators.partials import spread, sum_partials

# The model is fitted on about this many labelled rows, chosen by a hash of the id.
SAMPLE_ROWS = 50_000
VOCABULARY = 256
# A telling word occurs in at least this share of the distinct toxic documents.
LEAST_SHARE = 0.01
GRADES = 4
PENALTY = 0.05
WORD = re.compile(r"[^\W_]+")


def words(text: str) -> list[str]:
    """Runs of letters and digits, in lower case."""
    return WORD.findall(text.lower())


@dataclass
class SeverityModel:
    vocabulary: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        index = {w: i for i, w in enumerate(self.vocabulary)}
        x = np.zeros((len(texts), len(index)))
        for row, text in enumerate(texts):
            for word, n in Counter(filter(index.__contains__, words(text))).items():
                x[row, index[word]] = np.log1p(n)
        return x

    def at_most(self, x: np.ndarray) -> np.ndarray:
        """P(grade <= k) for k = 0 .. highest grade - 1."""
        return 1 / (1 + np.exp(-np.clip(self.thresholds - (x @ self.weights)[:, None], -500, 500)))


def sketch(text: str) -> int:
    """Least hash of the text's five-word runs: mostly equal for edited copies of one text."""
    w = words(text)
    return min(zlib.crc32(" ".join(w[i:i + 5]).encode()) for i in range(max(1, len(w) - 4)))


def labelled_sample(docs: DataFrame, marks: DataFrame, rows: int) -> DataFrame:
    """(text, toxic) of about ``rows`` labelled documents, all of them if there are fewer.

    Of exact and edited copies one stays, so that a text which was copied often
    does not teach its own odd words.
    """
    known = marks.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, marks.count()))
    # about ``rows`` ids, so they can travel to the texts
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("sketch", pa.array([sketch(t) for t in b.column("text").to_pylist()], pa.int64()))

    rows_of = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("string").alias("id"), F.col("toxic").cast("int").alias("toxic"), "text")
    return (rows_of.mapInArrow(sketched, "id string, toxic int, text string, sketch long")
            .groupBy("sketch").agg(F.min(F.struct("id", "toxic", "text")).alias("one")).select("one.text", "one.toxic"))


def telling_words(sample: DataFrame, size: int) -> list[str]:
    """The words with the largest surplus of log-odds in toxic documents, weighted by how many hold them."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({
                "toxic": b.column("toxic").cast(pa.int64()),
                "word": pa.array([sorted(set(words(t))) for t in b.column("text").to_pylist()], pa.list_(pa.string()))})

    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = (totals[0] or 0) + 1, totals[1] - (totals[0] or 0) + 1
    found = (sample.mapInArrow(distinct, "toxic long, word array<string>").select("toxic", F.explode("word").alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(F.col("t") >= max(3, LEAST_SHARE * toxic)))
    odds = F.log((F.col("t") + 0.5) / toxic / ((F.col("n") - F.col("t") + 0.5) / clean))
    best = found.select("word", (F.col("t") * odds).alias("gain"), odds.alias("odds")).where("odds > 1")
    return [r["word"] for r in best.orderBy(F.desc("gain"), "word").limit(size).collect()]


def severity_grades(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade of a labelled row: 0 if clean, else 1, 2 or 3 by how many telling words it holds."""
    held = np.expm1(x).round().sum(axis=1)
    return np.where(toxic > 0, 1 + (held >= 3) + (held >= 8), 0).astype(int)


def loss_terms(x: np.ndarray, grade: np.ndarray, params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Negative log-likelihood of the grades with its gradient and Hessian over (weights, thresholds).

    With u and l the thresholds above and below a row's grade less its score,
    the row's loss is softplus(-u) + softplus(l) - log(1 - exp(l - u)), which
    is convex in all parameters.
    """
    n, v = x.shape
    theta = params[v:]
    score = x @ params[:v]
    k = len(theta)
    sig = lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    value, grad, hess = 0.0, np.zeros(v + k), np.zeros((v + k, v + k))
    for side in (0, 1):
        has = grade < k if side == 0 else grade > 0
        at = grade[has] - side
        z = (theta[at] - score[has]) * (1 if side == 0 else -1)
        value += np.logaddexp(0, -z).sum()
        a = np.zeros((has.sum(), v + k))
        a[:, :v] = -x[has]
        a[np.arange(len(at)), v + at] = 1
        slope = -sig(-z) * (1 if side == 0 else -1)
        grad += a.T @ slope
        hess += a.T @ (a * (sig(z) * sig(-z))[:, None])
    inner = np.bincount(grade[(grade > 0) & (grade < k)], minlength=k + 1)
    for g in range(1, k):
        gap, m = max(theta[g] - theta[g - 1], 1e-9), inner[g]
        e = np.expm1(gap)
        value -= m * np.log(-np.expm1(-gap))
        grad[v + g] -= m / e
        grad[v + g - 1] += m / e
        bend = m * (e + 1) / e**2
        hess[v + g, v + g] += bend
        hess[v + g - 1, v + g - 1] += bend
        hess[v + g, v + g - 1] -= bend
        hess[v + g - 1, v + g] -= bend
    return value, grad, hess


def fit(docs: DataFrame, marks: DataFrame, sample_rows: int = SAMPLE_ROWS, vocabulary: int = VOCABULARY) -> SeverityModel:
    """Fit the severity model on labelled documents; ``marks`` holds (doc_id, toxic).

    Without any toxic label, or without words that tell toxic documents apart,
    the model calls everything clean.
    """
    sample = written(labelled_sample(docs, marks, sample_rows), "toxicity-sample")
    model = SeverityModel(telling_words(sample, vocabulary), np.zeros(0), np.array([20.0, 21.0, 22.0]))
    v, k = len(model.vocabulary), GRADES - 1
    model.weights = np.zeros(v)
    if not v:
        return model

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = model.features(b.column("text").to_pylist())
            grade = severity_grades(x, b.column("toxic").to_numpy(zero_copy_only=False))
            held = [np.flatnonzero(row) for row in x]
            yield pa.RecordBatch.from_pydict({
                "grade": pa.array(grade, pa.int32()), "at": pa.array(held, pa.list_(pa.int32())),
                "x": pa.array([row[i] for row, i in zip(x, held)], pa.list_(pa.float64()))})

    rows = spread(written(sample.mapInArrow(described, "grade int, at array<int>, x array<double>"), "toxicity-features")).persist()
    params = np.concatenate([np.zeros(v), [2.0, 3.0, 4.0]])
    penalty = np.concatenate([np.full(v, PENALTY), np.full(k, 1e-3)])

    def terms(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def of_batch(b: pa.RecordBatch) -> np.ndarray:
            x = np.zeros((b.num_rows, v))
            row = np.repeat(np.arange(b.num_rows), b.column("at").value_lengths().to_numpy())
            x[row, b.column("at").flatten().to_numpy()] = b.column("x").flatten().to_numpy()
            grade = b.column("grade").to_numpy()
            value, grad, hess = loss_terms(x, grade, at)
            return np.concatenate([[value], grad, hess.ravel()])

        out = sum_partials(rows, of_batch, 1 + v + k + (v + k) ** 2)
        return (out[0] + 0.5 * penalty @ at**2, out[1:1 + v + k] + penalty * at,
                out[1 + v + k:].reshape(v + k, v + k) + np.diag(penalty))

    value, grad, hess = terms(params)
    for _ in range(25):
        step = np.linalg.solve(hess, grad)
        if grad @ step < 1e-6 * max(1.0, value):
            break
        size = 1.0
        while True:
            trial = params - size * step
            if np.all(np.diff(trial[v:]) > 1e-6):
                new = terms(trial)
                if new[0] <= value - 1e-4 * size * (grad @ step) or size < 1e-4:
                    break
            size /= 2
        params, (value, grad, hess) = trial, new
    rows.unpersist()
    model.weights, model.thresholds = params[:v], params[v:]
    return model


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, expected_severity, severity, toxic) for every document and its whole text.

    ``expected_severity`` lies between 0 and 3, ``severity`` is the likeliest
    grade, and ``toxic`` says that a grade above 0 is likelier than grade 0.
    Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            low = model.at_most(model.features(b.column("text").to_pylist()))
            share = np.diff(low, axis=1, prepend=0, append=1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id"), "expected_severity": pa.array(share @ np.arange(share.shape[1])),
                "severity": pa.array(share.argmax(axis=1).astype(np.int32)), "toxic": pa.array(low[:, 0] < 0.5)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        run, f"doc_id {kind}, expected_severity double, severity int, toxic boolean")


def drop_toxic(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Documents that are likelier clean than toxic, columns unchanged; the model is fitted on ``docs`` that ``marks`` covers."""
    model = fit(docs, marks)
    return keep_texts(docs, lambda texts: model.at_most(model.features(texts))[:, 0] >= 0.5)


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity and grade of every document."""
    docs = documents(spark, root)
    return score(docs, fit(docs, labels(spark, root)))
