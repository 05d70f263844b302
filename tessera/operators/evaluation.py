"""Evaluation of (label, prediction) pairs: accuracy, micro and per-class metrics, confusion.

Every metric comes from one grouped count by (model, label, prediction): a
partial hash aggregate whose output has at most models × classes² rows, so
nothing data-sized is shuffled beyond that map-side result. Classes of a model
are the distinct label and prediction values of its used rows; the zero cells
of a confusion matrix are produced by pairing those classes within each model
(a join on the model key over the tiny class lists, never over data rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def used_pairs(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose label and prediction are both known; every such row counts."""
    return pairs.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def cell_counts(pairs: DataFrame, group: list[str], label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """(group..., label, prediction, n) for the observed cells."""
    return (used_pairs(pairs, label, prediction)
            .groupBy(*group, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def accuracy_by(pairs: DataFrame, group: list[str]) -> DataFrame:
    """(group..., n_rows, n_correct, accuracy) for groups with at least one used row."""
    used = used_pairs(pairs)
    return (used.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_rows")))


def model_classes(cells: DataFrame, group: list[str]) -> DataFrame:
    """Distinct classes (labels and predictions) of each group's used rows."""
    return (cells.select(*group, F.col("label").alias("class"))
            .unionByName(cells.select(*group, F.col("prediction").alias("class")))
            .distinct())


def confusion_matrix(pairs: DataFrame, group: list[str]) -> DataFrame:
    """(group..., label, prediction, n) over every ordered pair of a group's classes, zeros included."""
    cells = cell_counts(pairs, group)
    classes = model_classes(cells, group)
    grid = (classes.withColumnRenamed("class", "label")
            .join(classes.withColumnRenamed("class", "prediction"), on=group, how="inner"))
    return (grid.join(cells, on=[*group, "label", "prediction"], how="left")
            .select(*group, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def per_class_metrics(pairs: DataFrame, group: list[str]) -> DataFrame:
    """(group..., class, tp, n_label, n_predicted, precision, recall); null when a denominator is 0."""
    cells = cell_counts(pairs, group)
    by_label = cells.groupBy(*group, F.col("label").alias("class")).agg(F.sum("n").alias("n_label"))
    by_pred = cells.groupBy(*group, F.col("prediction").alias("class")).agg(F.sum("n").alias("n_predicted"))
    tp = (cells.where(F.col("label") == F.col("prediction"))
          .select(*group, F.col("label").alias("class"), F.col("n").alias("tp")))
    classes = model_classes(cells, group)
    out = (classes.join(tp, [*group, "class"], "left")
           .join(by_label, [*group, "class"], "left")
           .join(by_pred, [*group, "class"], "left"))
    tp_c = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    nl = F.coalesce(F.col("n_label"), F.lit(0)).cast("bigint")
    np_ = F.coalesce(F.col("n_predicted"), F.lit(0)).cast("bigint")
    return out.select(
        *group, "class", tp_c.alias("tp"), nl.alias("n_label"), np_.alias("n_predicted"),
        F.when(np_ > 0, tp_c / np_).alias("precision"),
        F.when(nl > 0, tp_c / nl).alias("recall"),
    )


def micro_metrics(pairs: DataFrame, group: list[str]) -> DataFrame:
    """(group..., precision, recall): sums of true positives over sums of predicted / actual positives.

    Every used row is one predicted positive and one actual positive of some
    class, so both equal accuracy; they are still computed from their own sums.
    """
    cells = cell_counts(pairs, group)
    agg = cells.groupBy(*group).agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))).alias("tp"),
        F.sum("n").alias("n"))
    # sum over classes of (tp + fp) is the number of predictions; of (tp + fn) the number of labels
    return agg.select(*group, (F.col("tp") / F.col("n")).alias("precision"),
                      (F.col("tp") / F.col("n")).alias("recall"))


def evaluation_report(pairs: DataFrame, model: str = "model_name", record: str = "row_id",
                      time_col: str = "scored_at") -> DataFrame:
    """One row per model: n_rows, n_skipped, n_records, accuracy, error_rate, macro_recall, time range."""
    used_flag = F.col("label").isNotNull() & F.col("prediction").isNotNull()
    base = pairs.groupBy(model).agg(
        F.count_if(used_flag).alias("n_rows"),
        F.count_if(~used_flag).alias("n_skipped"),
        F.count_distinct(F.when(used_flag, F.col(record))).alias("n_records"),
        F.count_if(used_flag & (F.col("label") == F.col("prediction"))).alias("n_correct"),
        F.min(time_col).alias("first_scored"),
        F.max(time_col).alias("last_scored"),
    )
    cells = cell_counts(pairs, [model])
    recall = (cells.groupBy(model, "label")
              .agg((F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)))
                    / F.sum("n")).alias("r"))
              .groupBy(model).agg(F.avg("r").alias("macro_recall")))
    acc = F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows"))
    return (base.join(recall, model, "left")
            .select(model, "n_rows", "n_skipped", "n_records", acc.alias("accuracy"),
                    (F.lit(1.0) - acc).alias("error_rate"), "macro_recall", "first_scored", "last_scored"))


def misclassified(pairs: DataFrame) -> DataFrame:
    return used_pairs(pairs).where(F.col("label") != F.col("prediction"))
