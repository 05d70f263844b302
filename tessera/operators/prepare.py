"""Turning records into labelled feature vectors, splits and scaled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.labels import label_for
from tessera.functions.presets import PRESET_LABELS, SPLIT_SEED, distinct_columns, preset_columns
from tessera.functions.split import split_u
from tessera.functions.vectors import round_half_up_2


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose listed columns are all non-null (pushed down to the scan as IsNotNull filters)."""
    cond = F.lit(True)
    for c in dict.fromkeys(columns):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def labeled_points(records: DataFrame, preset: str, label_rule: str | None = None) -> DataFrame:
    """row_id, label, features (array<double>) for rows whose preset columns are all non-null."""
    cols = preset_columns(preset)
    rule = label_rule or PRESET_LABELS[preset]
    return complete_rows(records, distinct_columns(preset)).select(
        "row_id",
        label_for(rule, "label_code").alias("label"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
    )


def train_test_assignments(records: DataFrame, fractions=(0.5, 0.7, 0.6), seed: int = SPLIT_SEED) -> DataFrame:
    """One row per (fraction, row_id): u and 'train' or 'test'.

    u is computed once per row; each fraction then reuses it, so a row that
    trains at a smaller fraction trains at every larger one.
    """
    base = records.select("row_id", split_u("row_id", seed=seed).alias("u"))
    frac = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction")
    out = base.select(frac, "row_id", "u")
    return out.withColumn("split", F.when(F.col("u") < F.col("fraction"), F.lit("train")).otherwise(F.lit("test")))


def minmax_bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Whole-table (min, max) of each column in one aggregate; only 2 numbers per column reach the driver."""
    uniq = list(dict.fromkeys(columns))
    row = df.agg(*[F.min(c).alias(f"mn_{i}") for i, c in enumerate(uniq)],
                 *[F.max(c).alias(f"mx_{i}") for i, c in enumerate(uniq)]).first()
    return {c: (row[f"mn_{i}"], row[f"mx_{i}"]) for i, c in enumerate(uniq)}


def scaled_expr(col, lo, hi):
    """(x - min) / (max - min), or 0.5 for a constant column."""
    c = F.col(col) if isinstance(col, str) else col
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(c.isNotNull(), F.lit(0.5))
    return (c - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def minmax_scaled(df: DataFrame, columns: list[str], bounds: dict | None = None,
                  rounded: bool = False, out: str = "scaled") -> DataFrame:
    """Add an array column of min-max scaled values, optionally rounded half-up to 2 decimals.

    The bounds are model-sized (two numbers per column), so they enter the
    plan as literals and scaling stays a narrow projection with no join.
    """
    bounds = bounds if bounds is not None else minmax_bounds(df, columns)
    exprs = []
    for c in columns:
        lo, hi = bounds[c]
        e = scaled_expr(c, lo, hi)
        exprs.append(round_half_up_2(e) if rounded else e)
    return df.withColumn(out, F.array(*exprs))


def kmeans_vectors(records: DataFrame, rounded: bool = True) -> tuple[DataFrame, dict]:
    """row_id, label (binary), label_code, v: the scaled (and rounded) k-means vectors of complete rows."""
    cols = preset_columns("kmeans")
    used = complete_rows(records, cols)
    bounds = minmax_bounds(used, cols)
    vec = minmax_scaled(used, cols, bounds, rounded=rounded, out="v")
    return vec.select("row_id", label_for("binary", "label_code").alias("label"), "label_code", "v"), bounds
