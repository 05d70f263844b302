"""Helpers that the corpus operators share: reading, intermediate tables and row filters."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import delete_folder, run_folder

# folders written for each result that is being built, innermost last
_building: ContextVar[tuple[list[str], ...]] = ContextVar("_building", default=())


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def whole_text(column: str = "text") -> Column:
    """The text itself; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its own tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    for folders in _building.get()[-1:]:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``build`` returns and delete the intermediate tables that :func:`written` made meanwhile."""
    folders: list[str] = []
    token = _building.set((*_building.get(), folders))
    try:
        result = build()
        spark = result.sparkSession
        path = run_folder(spark, name)
        result.write.parquet(path)
    finally:
        _building.reset(token)
    for folder in folders:
        delete_folder(spark, folder)
    for outer in _building.get()[-1:]:
        outer.append(path)
    return spark.read.schema(result.schema).parquet(path)


def shard_count(rows: int, rows_per_shard: int) -> int:
    return max(1, math.ceil(rows / rows_per_shard))


def remainder(divisor: int, column: str = "doc_id") -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a split that needs no stored state."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def keep_texts(docs: DataFrame, accept: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """Rows whose whole text ``accept`` says yes to, with all columns unchanged. Null texts are judged as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield b.filter(pa.array(accept([t or "" for t in b.column("text").to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``decisions`` (doc_id, kept) lets stay, with the columns of ``docs``.

    Rows without an id stay. Rows that repeat a kept id are reduced to one,
    because the decision was taken for the id.
    """
    ids = decisions.where(F.col("doc_id").isNotNull())
    dropped = ids.where(~F.col("kept")).select("doc_id").distinct()
    repeated = written(ids.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return left
    again = left.join(repeated, "doc_id", "left_semi").select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(again.dropDuplicates(["doc_id"]))


def keep_decided(docs: DataFrame, decide: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that stay by the decisions (doc_id, kept) of ``decide``, columns unchanged.

    Rows of one id may hold different texts. Where ids repeat, ``decide`` gets
    every row under an id of its own, which sorts as the given ids do. Its
    second argument names the given id.
    """
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"), "repeated-ids")
    if repeated.isEmpty():
        return keep_rows(docs, decide(docs, "doc_id"))
    own = F.struct(F.col("doc_id").alias("given"), F.monotonically_increasing_id().alias("row"))
    rows = written(docs.withColumn("doc_id", F.when(F.col("doc_id").isNotNull(), own)), "own-ids")
    return keep_rows(rows, decide(rows, "doc_id.given")).withColumn("doc_id", F.col("doc_id.given"))
