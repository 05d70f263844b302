"""Linear models without intercept: scoring, objectives and fitting.

Scoring a given weight vector is one projection: the weights are literals and
the margin ``w·x`` unrolls into multiply-adds inside generated code. Fitting
uses the Newton solver of :mod:`tessera.operators.newton` for the narrow
presets, ``pyspark.ml`` for wide or multiclass problems, and one pass per step
for the exact recipe of full-batch subgradient descent. Only the weight
vector and a few sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import dot, element_columns
from tessera.operators.partials import collect_bounded, column_values, stack_vectors, sum_partials

# Bounds on model tables read to the driver.
MAX_WEIGHTS = 1_000_000
MAX_MODELS = 10_000


def margin(features: Sequence, weights: Sequence[float]) -> Column:
    return dot(features, weights)


def margin_of_array(vector: str, weights: Sequence[float]) -> Column:
    return dot(element_columns(vector, len(weights)), weights)


def class_from_margin(m: Column) -> Column:
    """1.0 when the margin is strictly positive, else 0.0 (a zero margin gives 0)."""
    return F.when(m > F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0))


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def class_from_probability(p: Column) -> Column:
    return F.when(p > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))


def sign_from_label(label: Column) -> Column:
    """s = 2·label - 1 for labels 0 and 1."""
    return label * F.lit(2.0) - F.lit(1.0)


def hinge(sm: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(1.0) - sm)


def logistic_loss(sm: Column) -> Column:
    """log(1 + exp(-sm)), stable for large |sm|."""
    return F.log1p(F.exp(-F.abs(sm))) + F.greatest(-sm, F.lit(0.0))


def weights_from_table(weights: DataFrame, model_name: str) -> list[float]:
    """The weight vector of a model from a (model_name, feature_index, weight) table.

    Rows equal in (model_name, feature_index) are copies, so each index is
    read once. The vector is model-sized; its width is checked against the
    largest index so that a gap is an error instead of a silent zero.
    """
    rows = collect_bounded(weights.where(F.col("model_name") == F.lit(model_name))
                           .groupBy("feature_index").agg(F.first("weight").alias("weight"))
                           .orderBy("feature_index"), MAX_WEIGHTS, f"weights of {model_name!r}")
    if not rows:
        raise ValueError(f"no weights for model {model_name!r}")
    idx = [r["feature_index"] for r in rows]
    if idx != list(range(len(idx))):
        raise ValueError(f"model {model_name!r} has feature indexes {idx}, expected 0..{len(idx) - 1}")
    return [float(r["weight"]) for r in rows]


def model_names(weights: DataFrame, kind: str | None = None) -> list[tuple[str, str]]:
    q = weights.select("model_name", "kind").distinct()
    if kind is not None:
        q = q.where(F.col("kind") == F.lit(kind))
    return sorted((r["model_name"], r["kind"]) for r in collect_bounded(q, MAX_MODELS, "model list"))


def _vectorised(df: DataFrame, vector: str) -> DataFrame:
    return df.withColumn("__features", array_to_vector(F.col(vector)))


def fit_multinomial(df: DataFrame, vector: str = "x", label: str = "label", max_iter: int = 300,
                    tol: float = 1e-10, num_classes: int | None = None):
    """Unpenalised softmax regression without intercept; returns the fitted pyspark.ml model."""
    est = LogisticRegression(featuresCol="__features", labelCol=label, maxIter=max_iter, regParam=0.0,
                             elasticNetParam=0.0, fitIntercept=False, standardization=True, tol=tol,
                             family="multinomial")
    return est.fit(_vectorised(df, vector))


def svm_gradient_descent(df: DataFrame, vector: str, label: str, width: int, steps: int = 100,
                         step_size: float = 1.0, reg: float = 1.0, tol: float = 1e-3) -> list[dict]:
    """Full-batch subgradient descent on the SVM objective, one pass per step.

    From w_0 = 0, step t (η = step/√t) uses the rows with s·w·x < 1 (the active
    set): w_t = (1 - ηλ)·w_{t-1} + η·(Σ_active s·x)/n. It stops after step t when
    |w_t - w_{t-1}| < tol·max(|w_t|, 1). Each pass also sums the hinge loss at
    the weights it scores, which gives the objective of the previous step, so
    k steps take k + 1 passes. Returns one dict per step done.
    """
    data = df.select(F.col(vector).alias("x"), sign_from_label(F.col(label)).alias("s"))

    def aggregate(w):
        w = np.asarray(w, dtype=float)

        def per_batch(batch):
            x = stack_vectors(batch, "x", width)
            s = column_values(batch, "s")
            sm = s * (x @ w)
            active = sm < 1.0
            grad = (x[active] * s[active][:, None]).sum(axis=0)
            return np.concatenate([[len(x), active.sum(), np.maximum(0.0, 1.0 - sm).sum()], grad])

        v = sum_partials(data, per_batch, 3 + width)
        return int(round(v[0])), int(round(v[1])), float(v[2]), v[3:]

    n, n_active, _, gsum = aggregate(np.zeros(width))
    if n == 0:
        return []
    w = np.zeros(width)
    out: list[dict] = []
    for t in range(1, steps + 1):
        eta = step_size / math.sqrt(t)
        new_w = (1.0 - eta * reg) * w + eta * gsum / n
        _, next_active, hinge_sum, next_g = aggregate(new_w)
        objective = hinge_sum / n + 0.5 * reg * float(new_w @ new_w)
        out.append({"step": t, "n_active": n_active, "weights": [float(v) for v in new_w],
                    "objective": objective})
        done = np.linalg.norm(new_w - w) < tol * max(np.linalg.norm(new_w), 1.0)
        w, n_active, gsum = new_w, next_active, next_g
        if done:
            break
    return out


def coefficients(model) -> list[float]:
    return [float(v) for v in model.coefficients.toArray()]


class LinearModel:
    """A weight vector without intercept, saved as a Parquet weight table plus metadata.

    ``kind`` is 'svm' (class 1 when w·x > 0) or 'logreg' (class 1 when
    sigmoid(w·x) > 0.5, the same rule). ``columns`` names the source column of
    each weight, so a reloaded model scores the same columns.
    """

    def __init__(self, kind: str, weights: Sequence[float], columns: Sequence[str]):
        if len(weights) != len(columns):
            raise ValueError("one column name per weight")
        self.kind = kind
        self.weights = [float(w) for w in weights]
        self.columns = list(columns)

    def margin(self, vector: str = "x") -> Column:
        return margin_of_array(vector, self.weights)

    def transform(self, df: DataFrame, vector: str = "x", out: str = "prediction") -> DataFrame:
        return df.withColumn(out, class_from_margin(self.margin(vector)))

    def weight_table(self, spark: SparkSession) -> DataFrame:
        rows = [(i, c, w) for i, (c, w) in enumerate(zip(self.columns, self.weights))]
        return spark.createDataFrame(rows, "feature_index int, column string, weight double")

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        from tessera.session import path_exists
        if path_exists(spark, path) and not overwrite:
            raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
        mode = "overwrite" if overwrite else "errorifexists"
        self.weight_table(spark).coalesce(1).write.mode(mode).parquet(f"{path}/weights")
        spark.createDataFrame([(self.kind,)], "kind string").coalesce(1).write.mode(mode).parquet(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        kind = spark.read.parquet(f"{path}/metadata").first()["kind"]
        rows = spark.read.parquet(f"{path}/weights").orderBy("feature_index").collect()
        return cls(kind, [r["weight"] for r in rows], [r["column"] for r in rows])
