"""Jobs over logged predictions (scored_pairs): accuracy, micro and per-class metrics, reports.

Groups are models. The busiest model takes almost half of all rows, so every
job here aggregates with partial (map-side) aggregation first; at most one
row per model and cell per partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import utc_month
from tessera.operators import evaluation as E
from tessera.sources.tables import scored_pairs

MODEL = ["model_name"]


def accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of used predictions equal to the label, per model."""
    return E.accuracy_by(scored_pairs(spark, root), MODEL).select("model_name", "n_rows", "n_correct", "accuracy")


def precision_job(spark: SparkSession, root: str) -> DataFrame:
    """Micro-averaged precision per model."""
    return E.micro_metrics(scored_pairs(spark, root), MODEL).select("model_name", "precision")


def recall_job(spark: SparkSession, root: str) -> DataFrame:
    """Micro-averaged recall per model."""
    return E.micro_metrics(scored_pairs(spark, root), MODEL).select("model_name", "recall")


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts by true and predicted class per model, zero cells included."""
    return E.confusion_matrix(scored_pairs(spark, root), MODEL)


def per_class_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each class of each model."""
    return E.per_class_metrics(scored_pairs(spark, root), MODEL)


def model_evaluation_report_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per model: used and skipped rows, distinct records, accuracy, error rate, macro recall."""
    return E.evaluation_report(scored_pairs(spark, root))


def misclassified_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged predictions that differ from a known label."""
    return E.misclassified(scored_pairs(spark, root)).select("pair_id", "model_name", "row_id", "label",
                                                             "prediction")


def model_drift_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Per model and calendar month of scoring: rows used and skipped, accuracy, class-1 shares.

    A drop in accuracy, or a gap between the predicted and the true share of
    class 1, shows a model drifting away from the records it scores. One
    grouped aggregate over (model, month) with map-side partial aggregation.
    """
    pairs = scored_pairs(spark, root)
    used = F.col("label").isNotNull() & F.col("prediction").isNotNull()
    month = utc_month(spark, "scored_at").alias("month_start")
    agg = pairs.groupBy("model_name", month).agg(
        F.count_if(used).alias("n_rows"),
        F.count_if(~used).alias("n_skipped"),
        F.count_if(used & (F.col("label") == F.col("prediction"))).alias("n_correct"),
        F.count_if(used & (F.col("prediction") == F.lit(1.0))).alias("n_pred1"),
        F.count_if(used & (F.col("label") == F.lit(1.0))).alias("n_label1"))
    def rate(c):
        return F.when(F.col("n_rows") > 0, F.col(c) / F.col("n_rows"))

    return agg.select("model_name", "month_start", "n_rows", "n_skipped", rate("n_correct").alias("accuracy"),
                      rate("n_pred1").alias("predicted_class1_share"), rate("n_label1").alias("true_class1_share"))


def compared_models(pairs: DataFrame) -> DataFrame:
    """How every two models fare on the records that both have scored; each model's latest scoring of a record counts.

    Records are first counted by which models scored them and which were right.
    Pairs of models are then formed per such pattern, not per record.
    """
    latest = pairs.where("label is not null and prediction is not null").groupBy("row_id", "model_name").agg(
        F.max(F.struct("scored_at", "pair_id", (F.col("prediction") == F.col("label")).alias("right"))).alias("last"))
    patterns = latest.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("model_name", "last.right"))).alias("models")).groupBy("models").agg(F.count("*").alias("n"))
    both = patterns.select("n", "models", F.posexplode("models").alias("at", "a")).select(
        "n", "a", F.explode(F.expr("slice(models, at + 2, size(models))")).alias("b"))
    a, b, n = F.col("a.right"), F.col("b.right"), F.col("n")
    total = lambda condition: F.sum(F.when(condition, n).otherwise(0))
    counts = both.groupBy(F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")).agg(
        F.sum("n").alias("n_common"), total(a & b).alias("both_right"), total(a & ~b).alias("only_a_right"),
        total(~a & b).alias("only_b_right"), total(~a & ~b).alias("both_wrong"))
    only_a, only_b = F.col("only_a_right"), F.col("only_b_right")
    return counts.select("*", ((F.col("both_right") + only_a) / F.col("n_common")).alias("accuracy_a"),
                         ((F.col("both_right") + only_b) / F.col("n_common")).alias("accuracy_b"),
                         F.try_divide(only_a - only_b, F.sqrt(only_a + only_b)).alias("z"))


def compare_models_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether one model should replace another: McNemar's z for every two models on the records both have scored."""
    return compared_models(scored_pairs(spark, root))
