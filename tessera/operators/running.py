"""Running sums over a whole table, without one task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import run_folder


def running_sums(df: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``upto``: the sum of ``value`` over the rows of the same ``keys`` that come no later in ``order``.

    Rows of equal keys and order should be added up before. The table is
    written once in ranges of keys and order. Each range is summed on its own,
    and what the earlier ranges hold is added to it.
    """
    spark = df.sparkSession
    path = run_folder(spark, "ranges")
    df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.schema(df.withColumn("_range", F.lit(0)).schema).parquet(path)
    # one row for each range and key in it
    totals = rows.groupBy(*keys, "_range").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_within", F.sum(value).over(within)).join(before, [*keys, "_range"])
            .withColumn("upto", F.col("_before") + F.col("_within")).drop("_range", "_before", "_within"))
