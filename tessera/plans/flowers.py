"""Multiclass jobs on flower measurements: labelled points, a tree, softmax regression, k-means.

The loader is not tied to the 21-field record layout. Any table with numeric
measurement columns and a class name column works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.split import split_u
from tessera.operators.partials import collect_bounded
from tessera.operators import kmeans as K
from tessera.operators import tree as TR
from tessera.plans.models import softmax_report
from tessera.plans.workflows import confusion_and_accuracy
from tessera.session import keep, release, run_folder
from tessera.sources.tables import centre_sets, flower_samples

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
MAX_CLASSES = 10_000


def trimmed(col: str) -> Column:
    """The text without surrounding white space (case kept)."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def class_index(names: list[str], col: Column) -> Column:
    """0-based rank of a class name among ``names`` (already sorted)."""
    expr = None
    for i, name in enumerate(names):
        expr = F.when(col == F.lit(name), F.lit(float(i))) if expr is None else expr.when(col == F.lit(name), F.lit(float(i)))
    return expr


def labelled_samples(samples: DataFrame, id_col: str = "sample_id", class_col: str = "species",
                     features: list[str] = MEASUREMENTS) -> DataFrame:
    """(id, species, label, features) for rows with every measurement and a non-blank class.

    Classes are numbered by ascending code point among the distinct trimmed
    names of the used rows. The distinct names are model-sized (one per class),
    and their count is checked before they are collected.
    """
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    used = samples.where(cond & F.col(class_col).isNotNull()).withColumn("species", trimmed(class_col)) \
        .where(F.length("species") > 0)
    names = sorted(r[0] for r in collect_bounded(used.select("species").distinct(), MAX_CLASSES, "class list"))
    return used.select(id_col, "species", class_index(names, F.col("species")).alias("label"),
                       F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def flower_labeled_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Species class and four-measurement vector of every complete flower sample."""
    return labelled_samples(flower_samples(spark, root))


def _split(df: DataFrame, id_col: str = "sample_id") -> DataFrame:
    return df.withColumn("u", split_u(id_col, seed=11))


def flower_tree_workflow(spark: SparkSession, root: str, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Three-species Gini tree on a 70/30 split: hold-out accuracy, confusion matrix, saved model."""
    pts = keep(_split(labelled_samples(flower_samples(spark, root))))
    train = pts.where(F.col("u") < 0.7)
    test = pts.where(F.col("u") >= 0.7)
    n_classes = pts.select("label").distinct().count()
    model = TR.fit_tree(train, "features", "label", max_depth=13, num_classes=n_classes)
    TR.save_tree(spark, model, f"{out_dir}/model", overwrite=overwrite)
    n_test, acc = confusion_and_accuracy(TR.score_tree(model, test, "features"), f"{out_dir}/confusion", overwrite)
    counts = pts.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("u") < 0.7).alias("n_train")).first()
    release(pts)
    return spark.createDataFrame([(counts["n"], counts["n_train"], n_test, int(n_classes), int(model.depth),
                                   int(model.numNodes), acc)],
                                 "n_rows bigint, n_train bigint, n_test bigint, n_classes int, depth int, "
                                 "n_nodes int, accuracy double")


def flower_tree_workflow_job(spark: SparkSession, root: str) -> DataFrame:
    """Flower samples → 70/30 split → three-species tree → hold-out accuracy."""
    return flower_tree_workflow(spark, root, run_folder(spark, "flower-tree"))


def flower_multinomial_workflow_job(spark: SparkSession, root: str, train_fraction: float = 0.6) -> DataFrame:
    """Softmax regression over the species (no intercept, no penalty) on a 60/40 split.

    One species is linearly separable from the others, so the unpenalised
    optimum lies at infinity along that direction; the Newton iterations
    stop when the loss no longer falls, with the training loss near zero
    on that species.
    """
    pts = keep(_split(labelled_samples(flower_samples(spark, root))))
    train = pts.where(F.col("u") < train_fraction)
    test = pts.where(F.col("u") >= train_fraction)
    n_classes = int(pts.agg(F.max("label")).first()[0]) + 1
    out = softmax_report(spark, train, test, "features", "label", len(MEASUREMENTS), n_classes)
    release(pts)
    return out


def flower_kmeans_workflow(spark: SparkSession, root: str, out_dir: str, start_set: str = "fl3-a") -> DataFrame:
    """Lloyd k-means of the raw measurements from a given start; species counted per cluster."""
    pts = keep(labelled_samples(flower_samples(spark, root)).withColumnRenamed("features", "v"))
    start = K.centre_sets_from_table(centre_sets(spark, root), target="flower")[start_set]
    res = K.lloyd(pts, start, max_iter=1000, tol=1e-4)
    model = K.CentroidModel(res.centres, res.iterations)
    model.centre_table(spark).write.mode("errorifexists").parquet(f"{out_dir}/centres")
    counts = (model.transform(pts).groupBy("cluster", "species").agg(F.count(F.lit(1)).alias("n")).collect())
    release(pts)
    return spark.createDataFrame([tuple(r) for r in counts], "cluster int, species string, n bigint")


def flower_kmeans_workflow_job(spark: SparkSession, root: str) -> DataFrame:
    """Flower samples → k-means from the given start → species per cluster."""
    return flower_kmeans_workflow(spark, root, run_folder(spark, "flower-kmeans"))
