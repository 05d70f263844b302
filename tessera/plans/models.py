"""Jobs that fit models on the typed records and report, save or reload them.

Training rows are selected and projected once, then cached for the
iterative passes. On a cluster the cache is rebuilt from the Parquet scan if
an executor is lost; the scan is cheap next to the fit. Fitted models are
model-sized: weights, centres or tree nodes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import is_binary_code, label_three_way
from tessera.functions.presets import SPLIT_SEED, TRAIN_FRACTIONS, preset_columns
from tessera.functions.split import split_u
from tessera.operators import kmeans as K
from tessera.operators import linear as LIN
from tessera.operators import newton as NW
from tessera.operators import tree as TR
from tessera.operators.partials import spread
from tessera.operators.prepare import complete_rows
from tessera.plans.records import rounded_kmeans_vectors
from tessera.session import run_folder
from tessera.sources.tables import centre_sets, records

KMEANS_SEED = 11


def preset_rows(spark: SparkSession, root: str, preset: str, binary_only: bool) -> DataFrame:
    """row_id, u, label (three-way), x for the preset's complete records."""
    cols = preset_columns(preset)
    rec = complete_rows(records(spark, root), cols)
    if binary_only:
        rec = rec.where(is_binary_code("label_code"))
    return rec.select("row_id", split_u("row_id", seed=SPLIT_SEED).alias("u"),
                      label_three_way("label_code").alias("label"),
                      F.array(*[F.col(c) for c in cols]).alias("x"))


def training_rows(spark: SparkSession, root: str, preset: str, binary_only: bool = True) -> DataFrame:
    frac = TRAIN_FRACTIONS[preset]
    return preset_rows(spark, root, preset, binary_only).where(F.col("u") < F.lit(frac))


def fit_svm(spark: SparkSession, root: str) -> LIN.LinearModel:
    train = spread(training_rows(spark, root, "svm")).cache()
    try:
        w, _ = NW.fit_svm_newton(train, "x", "label", len(preset_columns("svm")), reg=1.0)
    finally:
        train.unpersist()
    return LIN.LinearModel("svm", w, preset_columns("svm"))


def fit_logreg(spark: SparkSession, root: str) -> LIN.LinearModel:
    train = spread(training_rows(spark, root, "logreg")).cache()
    try:
        w, _ = NW.fit_logistic_newton(train, "x", "label", len(preset_columns("logreg")))
    finally:
        train.unpersist()
    return LIN.LinearModel("logreg", w, preset_columns("logreg"))


def weight_rows(spark: SparkSession, model: LIN.LinearModel) -> DataFrame:
    return model.weight_table(spark)


def svm_fit_job(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Linear SVM (hinge + ½|w|², no intercept) on the 50% training records: one row per weight.

    The fitted model is also saved (to ``model_dir`` or a fresh run folder),
    so that later scoring reads the same weights.
    """
    model = fit_svm(spark, root)
    model.save(spark, model_dir or run_folder(spark, "svm-model"))
    return weight_rows(spark, model)


def logreg_fit_job(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised logistic regression without intercept on the 60% training records."""
    return weight_rows(spark, fit_logreg(spark, root))


def svm_gradient_descent_job(spark: SparkSession, root: str) -> DataFrame:
    """100 full-batch subgradient steps (step 1/√t, penalty 1) from zero, one row per step."""
    train = spread(training_rows(spark, root, "svm")).cache()
    try:
        steps = LIN.svm_gradient_descent(train, "x", "label", len(preset_columns("svm")), steps=100,
                                         step_size=1.0, reg=1.0, tol=1e-3)
    finally:
        train.unpersist()
    rows = [(s["step"], s["n_active"], s["weights"], s["objective"]) for s in steps]
    return spark.createDataFrame(rows, "step int, n_active bigint, weights array<double>, objective double")


def logreg_multinomial_job(spark: SparkSession, root: str) -> DataFrame:
    """Softmax regression over the three outcome classes: training log loss and test accuracy."""
    rows = spread(preset_rows(spark, root, "logreg", binary_only=False)).cache()
    train = rows.where(F.col("u") < F.lit(TRAIN_FRACTIONS["logreg"]))
    test = rows.where(F.col("u") >= F.lit(TRAIN_FRACTIONS["logreg"]))
    out = softmax_report(spark, train, test, "x", "label", len(preset_columns("logreg")), 3)
    rows.unpersist()
    return out


def multinomial_report(model, train: DataFrame, test: DataFrame, label: str = "label",
                       vector: str = "x") -> DataFrame:
    """n_train, n_test, training mean log loss and test accuracy of a fitted pyspark.ml softmax model."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    tr = model.transform(train.withColumn("__features", array_to_vector(F.col(vector))))
    p_true = F.get(vector_to_array(F.col("probability")), F.col(label).cast("int"))
    loss = tr.agg(F.count(F.lit(1)).alias("n_train"),
                  F.avg(-F.log(F.greatest(p_true, F.lit(1e-300)))).alias("log_loss")).first()
    te = model.transform(test.withColumn("__features", array_to_vector(F.col(vector))))
    acc = te.agg(F.count(F.lit(1)).alias("n_test"),
                 F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("test_accuracy")).first()
    spark = train.sparkSession
    return spark.createDataFrame([(loss["n_train"], acc["n_test"], loss["log_loss"], acc["test_accuracy"])],
                                 "n_train bigint, n_test bigint, log_loss double, test_accuracy double")


def softmax_scores(weights: np.ndarray, vector: str):
    """Class of greatest score w_c·x (ties to the lower class), as a column expression."""
    from tessera.functions.vectors import dot, element_columns
    xs = element_columns(vector, weights.shape[1])
    pairs = [F.struct((-dot(xs, list(w))).alias("neg"), F.lit(float(c)).alias("cls")) for c, w in enumerate(weights)]
    return F.least(*pairs).getField("cls")


def softmax_report(spark: SparkSession, train: DataFrame, test: DataFrame, vector: str, label: str,
                   width: int, n_classes: int) -> DataFrame:
    """Fit by distributed Newton; report n_train, n_test, training log loss and test accuracy."""
    w, log_loss = NW.fit_softmax_newton(train, vector, label, width, n_classes)
    n_train = train.count()
    acc = test.agg(F.count(F.lit(1)).alias("n"),
                   F.avg((softmax_scores(w, vector) == F.col(label)).cast("double")).alias("acc")).first()
    return spark.createDataFrame([(n_train, acc["n"], float(log_loss), acc["acc"])],
                                 "n_train bigint, n_test bigint, log_loss double, test_accuracy double")


# ---------------------------------------------------------------- trees

def tree_rows(spark: SparkSession, root: str) -> DataFrame:
    return preset_rows(spark, root, "tree", binary_only=False)


def tree_fit_job(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Gini tree of depth ≤ 13 on the 70% training records, as a node table with row counts."""
    rows = tree_rows(spark, root)
    train = spread(rows.where(F.col("u") < F.lit(TRAIN_FRACTIONS["tree"]))).cache()
    model = TR.fit_tree(train, "x", "label", max_depth=13, num_classes=3)
    train.unpersist()
    path = model_dir or run_folder(spark, "tree-model")
    TR.save_tree(spark, model, path)
    return TR.node_table_from_saved(spark, path)


def tree_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """The tree refitted with depth limits 5, 13, 20 and minimum leaf sizes 1, 10, scored on the test rows."""
    rows = spread(tree_rows(spark, root)).cache()
    train = rows.where(F.col("u") < F.lit(TRAIN_FRACTIONS["tree"]))
    test = rows.where(F.col("u") >= F.lit(TRAIN_FRACTIONS["tree"]))
    out = []
    for depth in (5, 13, 20):
        for leaf in (1, 10):
            model = TR.fit_tree(train, "x", "label", max_depth=depth, min_instances=leaf, num_classes=3)
            scored = TR.score_tree(model, test, "x", out="pred")
            r = scored.agg(F.count(F.lit(1)).alias("n"),
                           F.avg((F.col("pred") == F.col("label")).cast("double")).alias("acc")).first()
            out.append((depth, leaf, int(model.depth), int(model.numNodes), int(r["n"]), r["acc"]))
    rows.unpersist()
    return spark.createDataFrame(out, "max_depth int, min_leaf int, depth int, n_nodes int, n_test bigint, "
                                      "test_accuracy double")


def tree_save_job(spark: SparkSession, root: str, model_dir: str | None = None,
                  overwrite: bool = False) -> DataFrame:
    """Fit the tree, save it, load it back and score every complete record with both."""
    rows = tree_rows(spark, root)
    train = spread(rows.where(F.col("u") < F.lit(TRAIN_FRACTIONS["tree"]))).cache()
    model = TR.fit_tree(train, "x", "label", max_depth=13, num_classes=3)
    train.unpersist()
    path = model_dir or run_folder(spark, "tree-model")
    TR.save_tree(spark, model, path, overwrite=overwrite)
    loaded = TR.load_tree(path)
    if loaded.depth != model.depth or loaded.numNodes != model.numNodes:
        raise AssertionError("reloaded tree differs in shape")
    scored = TR.score_tree(model, rows, "x", out="prediction_saved")
    scored = TR.score_tree(loaded, scored, "x", out="prediction_loaded")
    return scored.select("row_id", "prediction_saved", "prediction_loaded")


def svm_save_load_job(spark: SparkSession, root: str, model_dir: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Fit the SVM, save it, load it back and score every complete record with both."""
    model = fit_svm(spark, root)
    path = model_dir or run_folder(spark, "svm-model")
    model.save(spark, path, overwrite=overwrite)
    loaded = LIN.LinearModel.load(spark, path)
    rows = preset_rows(spark, root, "svm", binary_only=False)
    out = rows.select("row_id", LIN.class_from_margin(model.margin("x")).alias("prediction_saved"),
                      LIN.class_from_margin(loaded.margin("x")).alias("prediction_loaded"))
    return out


# ---------------------------------------------------------------- k-means

def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return spread(rounded_kmeans_vectors(spark, root)).cache()


def fit_kmeans(vec: DataFrame, k: int = 2, seed: int = KMEANS_SEED) -> K.LloydResult:
    return K.fit_random(vec, k, seed, max_iter=1000, tol=1e-4)


def kmeans_fit_job(spark: SparkSession, root: str, seed: int = KMEANS_SEED) -> DataFrame:
    """Two-cluster Lloyd k-means from a seeded random start, centres numbered lexicographically."""
    vec = _vectors(spark, root)
    res = fit_kmeans(vec, 2, seed)
    vec.unpersist()
    return K.CentroidModel(res.centres, res.iterations).centre_table(spark)


def kmeans_save_load_job(spark: SparkSession, root: str, model_dir: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Fit k-means, save the centres, load them back and assign every vector with both."""
    vec = _vectors(spark, root)
    res = fit_kmeans(vec, 2)
    model = K.CentroidModel(res.centres, res.iterations)
    path = model_dir or run_folder(spark, "kmeans-model")
    model.save(spark, path, overwrite=overwrite)
    loaded = K.CentroidModel.load(spark, path)
    if not np.array_equal(loaded.centres, model.centres):
        raise AssertionError("reloaded centres differ")
    a = model.transform(vec).select("row_id", F.col("cluster").alias("cluster_saved"), "v")
    return loaded.transform(a).select("row_id", "cluster_saved", F.col("cluster").alias("cluster_loaded"))


def kmeans_from_given_start_job(spark: SparkSession, root: str) -> DataFrame:
    """Lloyd k-means to convergence from every given bank centre set, all sets sharing each pass."""
    vec = _vectors(spark, root)
    sets = K.centre_sets_from_table(centre_sets(spark, root), target="bank")
    results = K.lloyd_many(vec, sets, max_iter=1000, tol=1e-4)
    final = K.lloyd_step_many(vec, {name: res.centres for name, res in results.items()})
    rows = []
    for name, res in results.items():
        step = final[name]
        for j, c in enumerate(res.centres):
            rows.append((name, j, res.iterations, [float(v) for v in c], int(step.counts[j]), step.wssse))
    vec.unpersist()
    return spark.createDataFrame(rows, "set_name string, cluster int, iterations int, centre array<double>, "
                                       "n_rows bigint, wssse double")


def kmeans_iteration_sweep_job(spark: SparkSession, root: str, start_set: str = "km2-a",
                               caps=(10, 100, 200, 1000)) -> DataFrame:
    """Cost after at most 10, 100, 200 and 1000 Lloyd steps from one given start.

    The run to the largest cap keeps every step's centres, so each smaller
    cap reads its state from the same run instead of starting again, and the
    costs of all caps come from one more pass.
    """
    vec = _vectors(spark, root)
    start = K.centre_sets_from_table(centre_sets(spark, root), target="bank")[start_set]
    res = K.lloyd(vec, start, max_iter=max(caps), tol=1e-4, keep_history=True)
    done = {cap: min(cap, res.iterations) for cap in caps}
    costs = K.lloyd_step_many(vec, {cap: (res.history[done[cap] - 1] if done[cap] > 0 else start) for cap in caps})
    rows = [(int(cap), int(done[cap]), costs[cap].sum_distance, costs[cap].wssse) for cap in caps]
    vec.unpersist()
    return spark.createDataFrame(rows, "max_iterations int, iterations int, sum_distance double, wssse double")


def kmeans_restarts_job(spark: SparkSession, root: str, n_starts: int = 5, base_seed: int = KMEANS_SEED) -> DataFrame:
    """Two-cluster k-means from several seeded starts run side by side; the fit with least squared cost is kept."""
    vec = _vectors(spark, root)
    results = K.fit_random_many(vec, 2, [base_seed + i for i in range(n_starts)], max_iter=1000, tol=1e-4)
    final = K.lloyd_step_many(vec, {seed: res.centres for seed, res in results.items()})
    best = None
    for seed in sorted(results):
        step = final[seed]
        if best is None or step.wssse < best[1].wssse:
            best = (results[seed], step)
    res, step = best
    vec.unpersist()
    rows = [(j, [float(v) for v in c], int(step.counts[j]), step.wssse, n_starts) for j, c in enumerate(res.centres)]
    return spark.createDataFrame(rows, "cluster int, centre array<double>, n_rows bigint, wssse double, "
                                       "n_starts int")


def tree_feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Gini importance of each source column in the depth-13 tree fitted on the 70% training records.

    pyspark.ml sums each split's weighted impurity decrease per feature
    position and normalises the totals to 1. Positions that read the same
    column (c15 appears twice in the tree preset) are added together.
    """
    rows = tree_rows(spark, root)
    train = spread(rows.where(F.col("u") < F.lit(TRAIN_FRACTIONS["tree"]))).cache()
    model = TR.fit_tree(train, "x", "label", max_depth=13, num_classes=3)
    train.unpersist()
    totals: dict[str, float] = {}
    for position, column in enumerate(preset_columns("tree")):
        totals[column] = totals.get(column, 0.0) + float(model.featureImportances[position])
    return spark.createDataFrame(sorted(totals.items()), "column string, importance double")


def kmeans_start_comparison_job(spark: SparkSession, root: str, n_starts: int = 5,
                                base_seed: int = KMEANS_SEED) -> DataFrame:
    """How much the start matters: two-cluster k-means from several seeded starts, one row per start.

    The starts run side by side, sharing every pass. Each row gives the steps
    the start took, its final costs, and whether it is the fit of least
    squared cost (the one a restart strategy keeps; ties go to the lower seed).
    """
    vec = _vectors(spark, root)
    seeds = [base_seed + i for i in range(n_starts)]
    results = K.fit_random_many(vec, 2, seeds, max_iter=1000, tol=1e-4)
    steps = K.lloyd_step_many(vec, {seed: results[seed].centres for seed in seeds})
    vec.unpersist()
    best = min(seeds, key=lambda s: (steps[s].wssse, s))
    rows = [(seed, results[seed].iterations, steps[seed].wssse, steps[seed].sum_distance, seed == best)
            for seed in seeds]
    return spark.createDataFrame(rows, "seed int, iterations int, wssse double, sum_distance double, kept boolean")
