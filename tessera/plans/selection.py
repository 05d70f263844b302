"""Jobs that choose between models or settings: backtests over time, cross-validation, the number of clusters."""

from __future__ import annotations

from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import is_binary_code, label_binary
from tessera.functions.presets import FEATURE_COLUMNS, SPLIT_SEED, field_positions
from tessera.functions.split import split_u
from tessera.functions.vectors import dot
from tessera.operators import kmeans as K
from tessera.operators import tree as TR
from tessera.operators.newton import NewtonSolver, sign_of, svm_steps
from tessera.operators.partials import collect_bounded
from tessera.operators.prepare import complete_rows
from tessera.operators.shared_fits import GroupedFit, fit_together, logistic_losses
from tessera.operators.silhouette import silhouettes
from tessera.plans.records import rounded_kmeans_vectors
from tessera.session import keep, materialize, release, run_folder
from tessera.sources.lines import MIN_FIELDS, field, number, valid_for, with_fields
from tessera.sources.tables import landed_lines, records, save_mode

MAX_MONTHS = 1200
FOLDS = 5


# ---------------------------------------------------------------- backtest

def monthly_examples(lines: DataFrame) -> DataFrame:
    """(month_no, label, x) of every distinct landed line that logistic regression can use.

    ``month_no`` counts UTC calendar months, 12 a year. Lines are parsed before
    copies are merged, so their text stays out of the shuffle.
    """
    fields = F.col("fields")
    names = [f"x{p}" for p in field_positions("logreg")]
    # days since the epoch, so that the session's time zone plays no part
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    usable = (F.col("n_fields") >= MIN_FIELDS) & is_binary_code(field(fields, 20)) & valid_for(field_positions("logreg"))
    parsed = with_fields(lines).where(usable).select(
        "file_name", "line_no", (F.year(day) * 12 + F.month(day) - 1).alias("month_no"),
        label_binary(field(fields, 20)).alias("label"),
        *[number(p).alias(name) for p, name in zip(field_positions("logreg"), names)])
    return parsed.distinct().select("month_no", "label", F.array(*names).alias("x"))


def backtest_by_month(examples: DataFrame) -> list[tuple]:
    """(month, n_train, n_test, train_loss, test_loss, accuracy) of every month but the first.

    Each month's model learns from all earlier months and is tested on its own.
    All models are fitted in shared passes. The figures are None where the
    earlier months hold one class only. ``examples`` is read many times.
    """
    counted = examples.groupBy("month_no").agg(F.count("*").alias("n"), F.sum("label").alias("yes")).orderBy("month_no")
    months = collect_bounded(counted, MAX_MONTHS, "the list of months")
    if len(months) < 2:
        return []
    first, width = months[0]["month_no"], len(field_positions("logreg"))
    rows = examples.select("x", sign_of("label").alias("s"), (F.col("month_no") - F.lit(first)).alias("g"))
    numbers = np.arange(months[-1]["month_no"] - first + 1)
    n, yes, before, fits = 0, 0.0, {}, {}
    for m in months:
        g = m["month_no"] - first
        before[g] = n
        if 0 < yes < n:
            fits[g] = GroupedFit(NewtonSolver(width).steps("logistic"), list(range(width)), numbers < g)
        n, yes = n + m["n"], yes + m["yes"]
    fitted = fit_together(rows, width, fits)
    tested = logistic_losses(rows, width, {g: w for g, (w, _, _) in fitted.items()}) if fitted else {}
    out = []
    for m in months[1:]:
        g = m["month_no"] - first
        figures = (None, None, None)
        if g in fitted:
            loss, right = tested[g]
            figures = (float(fitted[g][1]), loss / m["n"], right / m["n"])
        out.append((date(m["month_no"] // 12, m["month_no"] % 12 + 1, 1), before[g], m["n"], *figures))
    return out


def logreg_backtest_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """What logistic regression, retrained every month on all lines landed before it, would have achieved in that month."""
    examples = materialize(monthly_examples(landed_lines(spark, root)), "monthly-examples")
    try:
        out = backtest_by_month(examples)
    finally:
        release(examples)
    return spark.createDataFrame(out, "month date, n_train bigint, n_test bigint, train_loss double, "
                                      "test_loss double, accuracy double")


# ---------------------------------------------------------------- cross-validation

def held_out_predictions(records_: DataFrame, out_dir: str, overwrite: bool = False) -> DataFrame:
    """(row_id, fold, label, model_name, prediction): every record predicted by models that never saw its fold.

    Records with all attributes and a yes or no are dealt to five folds by their
    key. For each fold an SVM, a logistic regression and a tree learn from the
    other folds. The ten linear models are fitted in shared passes. Where no
    other fold has rows, the prediction is 0. The table is written to
    ``out_dir``.
    """
    spark = records_.sparkSession
    fold = F.floor(F.lit(FOLDS) * split_u("row_id", seed=SPLIT_SEED)).cast("int")
    rows = keep(complete_rows(records_, FEATURE_COLUMNS).where(is_binary_code("label_code")).select(
        "row_id", fold.alias("g"), label_binary("label_code").alias("label"), F.array(*FEATURE_COLUMNS).alias("x"))
        .withColumn("s", sign_of("label")))
    try:
        sizes = {r["g"]: r["count"] for r in rows.groupBy("g").count().collect()}
        learnable = [f for f in range(FOLDS) if sum(sizes.values()) > sizes.get(f, 0)]
        fits = {}
        for f in learnable:
            svm, logreg = (NewtonSolver(len(field_positions("svm")), reg=1.0), NewtonSolver(len(field_positions("logreg"))))
            others = np.arange(FOLDS) != f
            fits["svm", f] = GroupedFit(svm_steps(svm), field_positions("svm"), others)
            fits["logreg", f] = GroupedFit(logreg.steps("logistic"), field_positions("logreg"), others)
        fitted = fit_together(rows, len(FEATURE_COLUMNS), fits)
        scored = [_scored_fold(rows, f, fitted if f in learnable else None) for f in range(FOLDS)]
        table = reduce(DataFrame.union, scored).unpivot(["row_id", "fold", "label"], ["svm", "logreg", "tree"],
                                                        "model_name", "prediction")
        table.write.mode(save_mode(overwrite)).parquet(out_dir)
    finally:
        rows.unpersist()
    return spark.read.schema(table.schema).parquet(out_dir)


def _scored_fold(rows: DataFrame, fold: int, fitted: dict | None) -> DataFrame:
    """(row_id, fold, label, svm, logreg, tree) of one fold's rows; without models every prediction is 0."""
    own = rows.where(F.col("g") == fold)
    keys = ["row_id", F.col("g").alias("fold"), "label"]
    if fitted is None:
        return own.select(*keys, *[F.lit(0.0).alias(name) for name in ("svm", "logreg", "tree")])
    x = F.col("x")
    branches = F.array(*[x[p] for p in field_positions("tree")]).alias("branches")
    tree = TR.fit_tree(rows.where(F.col("g") != fold).select("label", branches), "branches", "label", max_depth=13, num_classes=2)
    linear = [(dot([x[p] for p in field_positions(name)], fitted[name, fold][0]) > 0).cast("double").alias(name)
              for name in ("svm", "logreg")]
    return TR.score_tree(tree, own.select(*keys, *linear, branches), "branches", out="tree").drop("branches")


def prediction_counts(predictions: DataFrame) -> DataFrame:
    """Per model: rows, the four cells of the confusion matrix, accuracy, precision and recall of label 1."""
    said, true = F.col("prediction") == 1, F.col("label") == 1
    cells = predictions.groupBy("model_name").agg(
        F.count("*").alias("n_rows"), F.count_if(said & true).alias("tp"), F.count_if(said & ~true).alias("fp"),
        F.count_if(~said & true).alias("fn"), F.count_if(~said & ~true).alias("tn"))
    tp = F.col("tp")
    return cells.select("*", ((tp + F.col("tn")) / F.col("n_rows")).alias("accuracy"),
                        F.try_divide(tp, tp + F.col("fp")).alias("precision"), F.try_divide(tp, tp + F.col("fn")).alias("recall"))


def classifier_cross_validation_job(spark: SparkSession, root: str, out_dir: str | None = None,
                                    overwrite: bool = False) -> DataFrame:
    """Five-fold comparison of SVM, logistic regression and tree; every held-out prediction is written to ``out_dir``."""
    out_dir = out_dir or run_folder(spark, "held-out-predictions")
    return prediction_counts(held_out_predictions(records(spark, root), out_dir, overwrite))


# ---------------------------------------------------------------- number of clusters

def compare_cluster_numbers(vectors: DataFrame, most: int = 10, seed: int = 11) -> list[tuple]:
    """(k, centres, wssse, silhouette, best) for 2 to ``most`` clusters, at most as many as there are distinct vectors.

    Every k starts from the first k of the same randomly chosen distinct
    vectors. All fits share each pass over ``vectors`` (column ``v``), which
    should be cached. ``best`` marks the greatest silhouette, ties to fewer clusters.
    """
    most = vectors.select("v").distinct().limit(most).count()
    if most < 2:
        return []
    start = K.random_start(vectors, most, seed)
    fits = K.lloyd_many(vectors, {k: start[:k] for k in range(2, most + 1)}, max_iter=1000, tol=1e-4, confirm=True)
    centres = {k: K.renumber(fit.centres) for k, fit in fits.items()}
    measured = silhouettes(vectors, centres)
    best = max(measured, key=lambda k: (measured[k][1], -k))
    return [(k, centres[k].tolist(), *measured[k], k == best) for k in sorted(measured)]


def kmeans_choose_k_job(spark: SparkSession, root: str) -> DataFrame:
    """Which number of groups, from two to ten, separates the scaled records best."""
    vectors = keep(rounded_kmeans_vectors(spark, root).select("v"))
    try:
        out = compare_cluster_numbers(vectors)
    finally:
        vectors.unpersist()
    return spark.createDataFrame(out, "k int, centres array<array<double>>, wssse double, silhouette double, best boolean")
