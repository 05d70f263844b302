"""Jobs that score records with given models: linear weights, tree node tables, centre sets.

Given models are small, fixed-shape tables. Weights and centres are read once,
and their size is checked, before they enter the plan as literals. Scoring is
then a narrow projection over the record scan, with filters and column
pruning pushed into the Parquet reader. Tree node tables are joined level by
level (see :mod:`tessera.operators.tree`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import is_binary_code, label_three_way
from tessera.functions.presets import SPLIT_SEED, TRAIN_FRACTIONS, preset_columns
from tessera.functions.split import split_u
from tessera.functions.vectors import dot
from tessera.operators import kmeans as K
from tessera.operators import linear as LIN
from tessera.operators import tree as TR
from tessera.operators.partials import collect_bounded, spread
from tessera.operators.prepare import complete_rows
from tessera.plans.records import rounded_kmeans_vectors
from tessera.sources.tables import centre_sets, linear_weights, records, tree_nodes

PRESET_OF_KIND = {"svm": "svm", "logreg": "logreg"}


def _scored(spark: SparkSession, root: str, model_name: str, preset: str) -> DataFrame:
    weights = LIN.weights_from_table(linear_weights(spark, root), model_name)
    cols = preset_columns(preset)
    if len(weights) != len(cols):
        raise ValueError(f"model {model_name!r} has {len(weights)} weights for {len(cols)} {preset} columns")
    rec = complete_rows(records(spark, root), cols)
    return rec.withColumn("margin", dot(cols, weights)).withColumn("u", split_u("row_id", seed=SPLIT_SEED))


def svm_predict_job(spark: SparkSession, root: str) -> DataFrame:
    """The training half scored with the given SVM: margin and class (1 when margin > 0)."""
    df = _scored(spark, root, "svm-main", "svm").where(F.col("u") < F.lit(TRAIN_FRACTIONS["svm"]))
    return df.select("row_id", label_three_way("label_code").alias("label"), "margin",
                     LIN.class_from_margin(F.col("margin")).alias("prediction"))


def svm_predict_first_job(spark: SparkSession, root: str) -> DataFrame:
    """The complete record with the least row_id, scored with the given SVM (an ordered limit of 1)."""
    df = _scored(spark, root, "svm-main", "svm").orderBy("row_id").limit(1)
    return df.select("row_id", "margin", LIN.class_from_margin(F.col("margin")).alias("prediction"))


def svm_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    """The test half scored with the given SVM, each prediction beside its label."""
    df = _scored(spark, root, "svm-main", "svm").where(F.col("u") >= F.lit(TRAIN_FRACTIONS["svm"]))
    return df.select("row_id", label_three_way("label_code").alias("label"),
                     LIN.class_from_margin(F.col("margin")).alias("prediction"))


def logreg_predict_job(spark: SparkSession, root: str) -> DataFrame:
    """The 40% test rows scored with each given logistic model: margin, probability, class.

    One scan for all models: each row carries one (model, margin) struct per
    model in an array, which is exploded.
    """
    table = linear_weights(spark, root)
    cols = preset_columns("logreg")
    per_model = []
    for name, _ in LIN.model_names(table, kind="logreg"):
        weights = LIN.weights_from_table(table, name)
        if len(weights) != len(cols):
            raise ValueError(f"model {name!r} has {len(weights)} weights for {len(cols)} logreg columns")
        per_model.append(F.struct(F.lit(name).alias("model_name"), dot(cols, weights).alias("margin")))
    rec = complete_rows(records(spark, root), cols).where(
        split_u("row_id", seed=SPLIT_SEED) >= F.lit(TRAIN_FRACTIONS["logreg"]))
    scored = rec.select("row_id", label_three_way("label_code").alias("label"),
                        F.explode(F.array(*per_model)).alias("m"))
    p = LIN.sigmoid(F.col("m.margin"))
    return scored.select(F.col("m.model_name").alias("model_name"), "row_id", "label",
                         F.col("m.margin").alias("margin"), p.alias("probability"),
                         LIN.class_from_probability(p).alias("prediction"))


def training_error_job(spark: SparkSession, root: str) -> DataFrame:
    """Training error of the given SVM over training rows and over all rows, in one aggregate."""
    df = _scored(spark, root, "svm-main", "svm")
    train = F.col("u") < F.lit(TRAIN_FRACTIONS["svm"])
    wrong = LIN.class_from_margin(F.col("margin")) != label_three_way("label_code")
    one = df.agg(F.count_if(train).alias("n_train"), F.count(F.lit(1)).alias("n_all"),
                 F.count_if(train & wrong).alias("n_wrong"))
    return one.select("n_train", "n_all", "n_wrong",
                      (F.col("n_wrong") / F.col("n_train")).alias("train_error"),
                      (F.col("n_wrong") / F.col("n_all")).alias("error_over_all_rows"),
                      (F.lit(1.0) - F.col("n_wrong") / F.col("n_all")).alias("reported_accuracy"))


def linear_model_objective_job(spark: SparkSession, root: str) -> DataFrame:
    """Each given linear model's training objective on its preset's training split, in one aggregate.

    Every model's loss is a conditional sum over the rows that its preset and
    split admit, so all models share one scan of the records.
    """
    table = linear_weights(spark, root)
    rec = records(spark, root).where(is_binary_code("label_code")).withColumn(
        "u", split_u("row_id", seed=SPLIT_SEED))
    s_col = F.when(F.col("label_code") == F.lit("21"), F.lit(1.0)).otherwise(F.lit(-1.0))
    aggs, models = [], []
    for i, (name, kind) in enumerate(LIN.model_names(table)):
        preset = PRESET_OF_KIND[kind]
        cols = preset_columns(preset)
        weights = LIN.weights_from_table(table, name)
        if len(weights) != len(cols):
            raise ValueError(f"model {name!r} has {len(weights)} weights for {len(cols)} {preset} columns")
        used = F.col("u") < F.lit(TRAIN_FRACTIONS[preset])
        for c in dict.fromkeys(cols):
            used = used & F.col(c).isNotNull()
        sm = s_col * dot(cols, weights)
        loss = LIN.hinge(sm) if kind == "svm" else LIN.logistic_loss(sm)
        penalty = 0.5 * float(np.dot(weights, weights)) if kind == "svm" else 0.0
        aggs += [F.count_if(used).alias(f"n{i}"), F.avg(F.when(used, loss)).alias(f"l{i}")]
        models.append((i, name, kind, penalty))
    one = rec.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("model_name"), F.lit(kind).alias("kind"), F.col(f"n{i}").alias("n_rows"),
                     (F.col(f"l{i}") + F.lit(penalty)).alias("objective"))
            for i, name, kind, penalty in models]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- trees

def tree_models(nodes: DataFrame) -> list[str]:
    rows = collect_bounded(nodes.select("model_name").distinct(), 10_000, "tree model list")
    return sorted(r[0] for r in rows)


def tree_predict_job(spark: SparkSession, root: str) -> DataFrame:
    """Each 30% test record routed through each given tree to its leaf."""
    nodes = tree_nodes(spark, root)
    cols = preset_columns("tree")
    rec = complete_rows(records(spark, root), cols)
    rows = (rec.where(split_u("row_id", seed=SPLIT_SEED) >= F.lit(TRAIN_FRACTIONS["tree"]))
            .select("row_id", label_three_way("label_code").alias("label"),
                    F.array(*[F.col(c) for c in cols]).alias("x"),
                    F.explode(F.array(*[F.lit(m) for m in tree_models(nodes)])).alias("model_name")))
    routed = TR.route(rows, nodes, "x")
    return routed.select("model_name", "row_id", "label", "leaf_id", "prediction")


def tree_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Depth, node count and leaf count of each given tree (reachable nodes only)."""
    return TR.tree_summary(tree_nodes(spark, root))


def tree_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Every reachable split and leaf of each given tree, splits named by source column."""
    return TR.tree_rules(tree_nodes(spark, root), preset_columns("tree"))


# ---------------------------------------------------------------- k-means with given centres

def _bank_sets(spark: SparkSession, root: str) -> dict:
    return K.centre_sets_from_table(centre_sets(spark, root), target="bank")


def assigned_all_sets(spark: SparkSession, root: str) -> DataFrame:
    vec = rounded_kmeans_vectors(spark, root)
    return K.assign_all_sets(vec, _bank_sets(spark, root))


def kmeans_assign_job(spark: SparkSession, root: str) -> DataFrame:
    """Nearest centre of each given bank centre set for every complete record."""
    return assigned_all_sets(spark, root).select("set_name", "row_id", "cluster")


def kmeans_distance_job(spark: SparkSession, root: str) -> DataFrame:
    """Distance (and its square) from every record to its nearest centre, per centre set."""
    return assigned_all_sets(spark, root).select("set_name", "row_id", "cluster", "distance", "dist2")


def kmeans_cost_job(spark: SparkSession, root: str) -> DataFrame:
    """Sum of distances and of squared distances to the nearest centre, per centre set."""
    return (assigned_all_sets(spark, root).groupBy("set_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("distance").alias("sum_distance"),
                 F.sum("dist2").alias("wssse")))


def label_cluster_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Each record's binary label beside its nearest-centre cluster, per centre set."""
    return assigned_all_sets(spark, root).select("set_name", "row_id", "label", "cluster")


def cluster_matching_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts by binary label and cluster per centre set, zero cells included."""
    sets = _bank_sets(spark, root)
    counts = (K.assign_all_sets(rounded_kmeans_vectors(spark, root), sets)
              .groupBy("set_name", "label", "cluster").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.createDataFrame(
        [(name, float(lab), int(c)) for name, cs in sets.items() for lab in (0, 1) for c in range(len(cs))],
        "set_name string, label double, cluster int")
    return (grid.join(counts, ["set_name", "label", "cluster"], "left")
            .select("set_name", "label", "cluster", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def kmeans_refine_job(spark: SparkSession, root: str) -> DataFrame:
    """One Lloyd step from each given centre set: new coordinates and cluster sizes."""
    vec = spread(rounded_kmeans_vectors(spark, root)).cache()
    sets = _bank_sets(spark, root)
    steps = K.lloyd_step_many(vec, sets)  # one pass for every set
    rows = []
    for name, centres in sets.items():
        step = steps[name]
        for j in range(len(centres)):
            new = step.sums[j] / step.counts[j] if step.counts[j] > 0 else centres[j]
            for i, v in enumerate(new):
                rows.append((name, j, i, float(v), int(step.counts[j])))
    vec.unpersist()
    return spark.createDataFrame(rows, "set_name string, cluster int, feature_index int, value double, "
                                       "n_rows bigint")
