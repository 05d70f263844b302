"""Jobs over the typed record table: labels, presets, splits, profiles and scaling.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. Where a job reports several presets or columns, the
table is scanned once. A single aggregate computes every figure, and a small
``explode`` then turns that one-row result into the report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import label_binary, label_for, label_three_way
from tessera.functions.numbers import parse_number
from tessera.functions.presets import (FEATURE_COLUMNS, PRESET_LABELS, PRESETS, SPLIT_SEED, TRAIN_FRACTIONS,
                                       distinct_columns, preset_columns)
from tessera.functions.split import split_u
from tessera.operators import prepare
from tessera.session import path_exists, run_folder
from tessera.sources import lines as L
from tessera.sources.tables import landed_lines, records
from tessera.sources.text import read_landed_text


def label_three_way_job(spark: SparkSession, root: str) -> DataFrame:
    """Each record's outcome code mapped to 0 (no), 1 (yes) or 2 (anything else)."""
    return records(spark, root).select("row_id", "label_code", label_three_way("label_code").alias("label"))


def label_binary_job(spark: SparkSession, root: str) -> DataFrame:
    """Each record's outcome code mapped to 0 for exactly '20', else 1."""
    return records(spark, root).select("row_id", "label_code", label_binary("label_code").alias("label"))


def _complete(cols: list[str]):
    cond = F.lit(True)
    for c in dict.fromkeys(cols):
        cond = cond & F.col(c).isNotNull()
    return cond


def labeled_points_job(spark: SparkSession, root: str) -> DataFrame:
    """(preset, row_id, label, features) for each preset's complete rows, in one scan."""
    rec = records(spark, root)
    per_preset = []
    for name in PRESETS:
        cols = preset_columns(name)
        per_preset.append(F.struct(
            F.lit(name).alias("preset"),
            _complete(cols).alias("ok"),
            label_for(PRESET_LABELS[name], "label_code").alias("label"),
            F.array(*[F.col(c) for c in cols]).alias("features")))
    out = rec.select("row_id", F.explode(F.array(*per_preset)).alias("p")).where(F.col("p.ok"))
    return out.select(F.col("p.preset").alias("preset"), "row_id", F.col("p.label").alias("label"),
                      F.col("p.features").alias("features"))


def train_test_split_job(spark: SparkSession, root: str) -> DataFrame:
    """(fraction, row_id, u, split) for the 0.5, 0.7 and 0.6 splits with seed 11."""
    return prepare.train_test_assignments(records(spark, root), fractions=(0.5, 0.7, 0.6), seed=SPLIT_SEED)


def split_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Training, test, total and class-2 counts per classifier preset, from one aggregate."""
    rec = records(spark, root).withColumn("u", split_u("row_id", seed=SPLIT_SEED))
    class2 = label_three_way("label_code") == F.lit(2.0)
    aggs = []
    for name, frac in TRAIN_FRACTIONS.items():
        ok = _complete(distinct_columns(name))
        aggs += [F.count_if(ok & (F.col("u") < F.lit(frac))).alias(f"{name}_train"),
                 F.count_if(ok).alias(f"{name}_total"),
                 F.count_if(ok & class2).alias(f"{name}_class2")]
    one = rec.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("preset"), F.lit(frac).alias("fraction"),
                     F.col(f"{name}_train").alias("n_train"),
                     (F.col(f"{name}_total") - F.col(f"{name}_train")).alias("n_test"),
                     F.col(f"{name}_total").alias("n_total"),
                     F.col(f"{name}_class2").alias("n_class2"))
            for name, frac in TRAIN_FRACTIONS.items()]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def column_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """count, min, max and mean of each k-means column over the rows used for clustering."""
    cols = preset_columns("kmeans")
    used = records(spark, root).where(_complete(cols))
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}"), F.avg(c).alias(f"av_{c}")]
    one = used.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"), F.col("n").alias("n"),
                     F.col(f"mn_{c}").alias("min"), F.col(f"mx_{c}").alias("max"), F.col(f"av_{c}").alias("mean"))
            for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def minmax_scale_job(spark: SparkSession, root: str) -> DataFrame:
    """Each complete record's k-means columns scaled to [0, 1] with whole-table bounds."""
    vec, _ = prepare.kmeans_vectors(records(spark, root), rounded=False)
    return vec.select("row_id", "label", F.col("v").alias("scaled"))


def scaled_lines(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, line): rounded scaled values with two decimals, then the raw outcome code."""
    vec, _ = prepare.kmeans_vectors(records(spark, root), rounded=True)
    width = len(preset_columns("kmeans"))
    values = [F.format_string("%.2f", F.col("v")[i]) for i in range(width)]
    line = F.concat_ws(",", *values, F.coalesce(F.col("label_code"), F.lit("")))
    return vec.select("row_id", line.alias("line"))


def format_scaled_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scaled lines, also written to a text folder (one line per record)."""
    lines = scaled_lines(spark, root)
    out_dir = out_dir or run_folder(spark, "scaled-lines")
    lines.select("line").write.mode("errorifexists").text(out_dir)
    return lines


def export_labeled_points(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write (row_id, label, features) to a Parquet folder and read it back.

    Fails rather than replace an existing folder unless ``overwrite`` is set.
    """
    spark = df.sparkSession
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return spark.read.parquet(path)


def export_rows_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The logistic preset's labelled points, written to a folder and read back unchanged."""
    pts = prepare.labeled_points(records(spark, root), "logreg", "three_way")
    return export_labeled_points(pts, out_dir or run_folder(spark, "labeled-points"))


def records_through_text(rec: DataFrame, out_dir: str) -> DataFrame:
    """Write records as headerless comma-separated text under ``out_dir`` and read them back typed.

    A line holds c0..c19, the outcome code and the row id; a null is an empty
    field. Codes with a comma or a line end do not fit the format: their rows
    go to ``<out_dir>/quarantine``. Read back, a null code is the empty string,
    and attributes that are not finite numbers are null.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in [*FEATURE_COLUMNS, "label_code", "row_id"]]
    fits = ~F.coalesce(F.col("label_code"), F.lit("")).rlike("[,\n\r]")
    rec.where(~fits).write.parquet(f"{out_dir}/quarantine")
    rec.where(fits).select(F.concat_ws(",", *fields).alias("value")).write.text(f"{out_dir}/lines")
    field = F.split("value", ",", -1)
    return read_landed_text(rec.sparkSession, f"{out_dir}/lines").select(
        field[21].cast("bigint").alias("row_id"), *[parse_number(field[i]).alias(c) for i, c in enumerate(FEATURE_COLUMNS)],
        field[20].alias("label_code"))


def scan_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The records after a round trip through headerless text files."""
    return records_through_text(records(spark, root), run_folder(spark, "record-text"))


def feature_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Null, non-null and empty-string counts of every record column, in one aggregate."""
    rec = records(spark, root)
    cols = FEATURE_COLUMNS + ["label_code"]
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs.append(F.count(c).alias(f"nn_{c}"))
    aggs.append(F.count_if(F.col("label_code") == F.lit("")).alias("empty_label_code"))
    one = rec.agg(*aggs)
    rows = []
    for c in cols:
        empty = F.col("empty_label_code") if c == "label_code" else F.lit(0).cast("bigint")
        rows.append(F.struct(F.lit(c).alias("column"), (F.col("n") - F.col(f"nn_{c}")).alias("n_null"),
                             F.col(f"nn_{c}").alias("n_non_null"), empty.alias("n_empty")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def label_code_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw outcome code (null is its own code) with both class mappings."""
    return (records(spark, root).groupBy("label_code").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("label_code", "n_rows", label_three_way("label_code").alias("label3"),
                    label_binary("label_code").alias("label2")))


def duplicate_record_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more records equal in every attribute and code (null equals null).

    Row ids are gathered only for keys seen at least twice: a first aggregate
    counts each key (map-side partial counts), a semi-join keeps the repeated
    keys, and only their rows are collected into sorted id lists.
    """
    rec = records(spark, root)
    key = FEATURE_COLUMNS + ["label_code"]
    counts = rec.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where(F.col("n") >= 2).drop("n")
    cond = [rec[c].eqNullSafe(repeated[c]) for c in key]
    rows = rec.join(repeated, cond, "left_semi")
    return (rows.groupBy(*key)
            .agg(F.min("row_id").alias("group_id"), F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_list("row_id")).alias("row_ids"))
            .select("group_id", "n_rows", "row_ids"))


QUANTILE_PROBS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_feature_quantiles_job(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each tree column: mergeable sketches, one aggregate for all columns.

    ``accuracy`` 10000 bounds the rank error by n/10000, well inside 1% of n.
    """
    cols = distinct_columns("tree")
    rec = records(spark, root)
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    one = rec.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).alias("values")) for c in cols]
    per_col = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return per_col.select("column", F.posexplode("values").alias("i", "value")).select(
        "column", F.element_at(F.array(*[F.lit(p) for p in QUANTILE_PROBS]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"))


def approx_distinct_per_feature_job(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates (1% standard error) and exact non-null counts per column.

    Values are unpivoted to (column, value) pairs and grouped by column, so one
    sketch per column is merged across partitions, not 20 sketches side by
    side in one aggregation buffer.
    """
    rec = records(spark, root)
    pairs = rec.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS
    ])).alias("p")).select("p.column", "p.value")
    return (pairs.groupBy("column")
            .agg(F.approx_count_distinct("value", rsd).cast("double").alias("n_distinct"),
                 F.count("value").alias("n_non_null")))


def scale_with_reference_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """New landed lines scaled with the records' k-means bounds, unclipped."""
    cols = preset_columns("kmeans")
    used = records(spark, root).where(_complete(cols))
    bounds = prepare.minmax_bounds(used, cols)
    new = L.preset_lines(landed_lines(spark, root), "kmeans")
    scaled = [prepare.scaled_expr(F.col("x")[i], *bounds[c]) for i, c in enumerate(cols)]
    return new.select("file_name", "line_no", F.array(*scaled).alias("scaled"))


def rounded_kmeans_vectors(spark: SparkSession, root: str) -> DataFrame:
    """row_id, label, v: rounded scaled k-means vectors of the records (for clustering jobs)."""
    vec, _ = prepare.kmeans_vectors(records(spark, root), rounded=True)
    return vec



def feature_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of record attributes over the complete records.

    Two passes: one aggregate for the column means, then one pass in which
    each task adds the cross-products of its rows' centred values with
    NumPy, and Spark sums the partial d×d matrices. Centring on the exact
    means keeps the sums stable when a column's mean dwarfs its spread. A
    pair with a constant column has no correlation (null).
    """
    import numpy as np

    from tessera.operators.partials import stack_vectors, sum_partials

    used = records(spark, root).where(_complete(FEATURE_COLUMNS)).select(
        F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("x"))
    d = len(FEATURE_COLUMNS)
    stats = used.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)]).first()
    n = int(stats["n"])
    means = np.array([stats[f"m{i}"] or 0.0 for i in range(d)])

    def per_batch(batch):
        xc = stack_vectors(batch, "x", d) - means
        return (xc.T @ xc).ravel()

    cross = sum_partials(used, per_batch, d * d).reshape(d, d) if n else np.zeros((d, d))
    rows = []
    for i, a in enumerate(FEATURE_COLUMNS):
        for j in range(i + 1, d):
            denom = np.sqrt(cross[i, i] * cross[j, j])
            corr = float(cross[i, j] / denom) if denom > 0 else None
            rows.append((a, FEATURE_COLUMNS[j], n, corr))
    return spark.createDataFrame(rows, "column_a string, column_b string, n_rows bigint, correlation double")
