"""Reading the input tables.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Reads select the
needed columns up front so that the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def save_mode(overwrite: bool) -> str:
    """Writer mode of a run's outputs: an existing one is replaced only when asked."""
    return "overwrite" if overwrite else "errorifexists"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def records(spark: SparkSession, root: str) -> DataFrame:
    """Typed records: row_id, c0..c19, label_code."""
    return read_table(spark, root, "bank_records")


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed CSV lines: file_name, line_no, value, loaded_at."""
    return read_table(spark, root, "bank_lines", ["file_name", "line_no", "value", "loaded_at"])


def scored_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_pairs")


def linear_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "linear_weights")


def tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tree_nodes")


def centre_sets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "centre_sets")


def flower_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flower_samples")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings")
