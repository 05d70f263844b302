"""Jobs that need a global order: ranking quality of linear models, campaign gains, drift of distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import is_binary_code
from tessera.functions.presets import SPLIT_SEED, TRAIN_FRACTIONS, preset_columns
from tessera.functions.split import split_u
from tessera.functions.vectors import dot
from tessera.operators import linear as LIN
from tessera.operators.prepare import complete_rows
from tessera.operators.running import running_sums
from tessera.sources.lines import parse_records
from tessera.sources.tables import landed_lines, linear_weights, records

COLUMNS = [f"c{i}" for i in range(20)]


def held_out_margins(records_: DataFrame, weights: DataFrame, kind: str | None = None) -> DataFrame:
    """(model_name, kind, row_id, yes, margin) of every given linear model on the complete records held out from its fit."""
    parts = []
    for name, own in LIN.model_names(weights, kind=kind):
        cols = preset_columns(own)
        rows = complete_rows(records_, cols).where(is_binary_code("label_code")).where(
            split_u("row_id", seed=SPLIT_SEED) >= F.lit(TRAIN_FRACTIONS[own]))
        parts.append(rows.select(F.lit(name).alias("model_name"), F.lit(own).alias("kind"), "row_id",
                                 (F.col("label_code") == "21").cast("long").alias("yes"),
                                 dot(cols, LIN.weights_from_table(weights, name)).alias("margin")))
    if not parts:
        raise ValueError("there is no linear model to evaluate")
    return reduce(DataFrame.union, parts)


def area_under_roc(margins: DataFrame) -> DataFrame:
    """(model_name, n_yes, n_no, auc): how often a yes has the greater margin than a no, equal margins counting half.

    Rows of one margin are counted together first, so pairs are never formed.
    """
    counts = margins.groupBy("model_name", "margin").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no"))
    # twice the number of pairs won, so that halves stay whole numbers
    won = F.col("yes").cast("decimal(19,0)") * (2 * F.col("upto") - F.col("no")).cast("decimal(19,0)")
    out = running_sums(counts, ["model_name"], ["margin"], "no").groupBy("model_name").agg(
        F.sum("yes").alias("n_yes"), F.sum("no").alias("n_no"), F.sum(won).cast("double").alias("won"))
    pairs = 2.0 * F.col("n_yes") * F.col("n_no")
    return out.select("model_name", "n_yes", "n_no", F.when(pairs > 0, F.col("won") / F.nullif(pairs, F.lit(0.0))).alias("auc"))


def area_under_roc_job(spark: SparkSession, root: str) -> DataFrame:
    """Ranking quality of each given linear model on its held-out records; models without such records are listed too."""
    weights = linear_weights(spark, root)
    found = area_under_roc(held_out_margins(records(spark, root), weights))
    none = F.lit(0).cast("long")
    return weights.select("model_name", "kind").distinct().join(found, "model_name", "left").select(
        "model_name", "kind", F.coalesce("n_yes", none).alias("n_yes"), F.coalesce("n_no", none).alias("n_no"), "auc")


def gains(margins: DataFrame) -> DataFrame:
    """What each tenth of the rows yields when those of greatest margin are contacted first; ties go to the lower row_id."""
    rows = margins.select("model_name", "row_id", "yes", "margin", (-F.col("margin")).alias("behind"), F.lit(1).cast("long").alias("one"))
    sizes = margins.groupBy("model_name").agg(F.count("*").alias("n"), F.sum("yes").alias("all_yes"))
    tenth = F.expr("cast((10 * upto + n - 1) div n as int)")
    ranked = running_sums(rows, ["model_name"], ["behind", "row_id"], "one").join(F.broadcast(sizes), "model_name")
    per = ranked.groupBy("model_name", tenth.alias("tenth")).agg(
        F.count("*").alias("n_rows"), F.sum("yes").alias("n_yes"), F.avg(LIN.sigmoid(F.col("margin"))).alias("mean_probability"),
        F.first("n").alias("n"), F.first("all_yes").alias("all_yes"))
    # ten rows for each model
    upto = per.select("model_name", F.col("tenth").alias("earlier"), F.col("n_yes").alias("some"))
    reached = per.select("model_name", "tenth").join(upto, "model_name").where("earlier <= tenth").groupBy("model_name", "tenth").agg(
        F.sum("some").alias("reached"))
    rate, any_yes = F.col("n_yes") / F.col("n_rows"), F.col("all_yes") > 0
    return per.join(reached, ["model_name", "tenth"]).select(
        "model_name", "tenth", "n_rows", "n_yes", "mean_probability", rate.alias("yes_rate"),
        F.when(any_yes, F.col("reached") / F.nullif("all_yes", F.lit(0))).alias("cum_yes_share"),
        F.when(any_yes, rate / F.nullif(F.col("all_yes") / F.col("n"), F.lit(0.0))).alias("lift"))


def campaign_gains_job(spark: SparkSession, root: str) -> DataFrame:
    """Gains of each given logistic model by tenths of its held-out records."""
    return gains(held_out_margins(records(spark, root), linear_weights(spark, root), kind="logreg"))


def unpivoted(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, *COLUMNS).unpivot(keys, COLUMNS, "column", "value")


def distribution_drift(now: DataFrame, reference: DataFrame) -> DataFrame:
    """(month, column, n_lines, n_missing, ks): the greatest gap between the distributions of a month and of the reference.

    ``now`` holds (month, c0..c19) and ``reference`` c0..c19; a null is a
    missing value. Equal values are counted together first. The gap is greatest
    at one of the month's values, or just below one.
    """
    counts = unpivoted(now, ["month"]).groupBy("month", "column", "value").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("month", "column").agg(
        F.sum("n").alias("n_lines"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"))
    known = unpivoted(reference, []).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("old"))
    old_sizes = known.groupBy("column").agg(F.sum("old").alias("n_old"))
    valued = counts.where("value is not null")
    # every value of either side, with the reference's count of it
    every = known.union(valued.select("column", "value", F.lit(0).cast("long"))).groupBy("column", "value").agg(F.sum("old").alias("old"))
    below = running_sums(every, ["column"], ["value"], "old").withColumnRenamed("upto", "old_upto")
    here = running_sums(valued, ["month", "column"], ["value"], "n").join(below, ["column", "value"]).join(
        F.broadcast(sizes), ["month", "column"]).join(F.broadcast(old_sizes), "column")
    n = F.col("n_lines") - F.col("n_missing")
    at = F.abs(F.col("upto") / n - F.col("old_upto") / F.col("n_old"))
    before = F.abs((F.col("upto") - F.col("n")) / n - (F.col("old_upto") - F.col("old")) / F.col("n_old"))
    gaps = here.groupBy("month", "column").agg(F.max(F.greatest(at, before)).alias("ks"))
    return sizes.join(gaps, ["month", "column"], "left").select("month", "column", "n_lines", "n_missing", "ks")


def feature_drift_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each attribute of each month's landed lines has moved from the typed records."""
    # days since the epoch, so that the session's time zone plays no part
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    lines = parse_records(landed_lines(spark, root)).select(F.trunc(day, "month").alias("month"), *COLUMNS)
    return distribution_drift(lines, records(spark, root).select(*COLUMNS))
