"""Reading headerless delimited files as landed lines with exact line numbers.

``spark.read.text`` splits files into blocks and gives no line numbers. The
number of a line is recovered from Spark's hidden file metadata. A block is
read by one task, sequentially, so its rows are contiguous and in file order,
and ``monotonically_increasing_id`` numbers them in that order. A small
aggregate, with one row per (file, block) rather than per line, gives each
block's line count, its first id and, through a running sum per file, the
number of lines in the file's earlier blocks. Joining that back numbers every
line; Spark broadcasts the block table where its size in bytes allows that, and
then the lines themselves are not shuffled.

Only ``\n`` ends a line, so a file with ``\r\n`` endings keeps the ``\r``
at the end of each value. Hadoop's line reader drops a UTF-8 byte-order mark
at the start of a file, so, unlike a landed table that kept it, the first
line's first field can then parse as a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landed_text(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """(file_name, line_no, value, loaded_at) for every line of the text files under ``path``.

    ``file_name`` is the path relative to ``base`` (default: ``path``), line
    numbers start at 1 in each file, and ``loaded_at`` is the file's
    modification time.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select("value",
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("_metadata.file_modification_time").alias("loaded_at"),
                   F.monotonically_increasing_id().alias("row_order")))
    blocks = (raw.groupBy("file_path", "block_start")
              .agg(F.count(F.lit(1)).alias("n"), F.min("row_order").alias("first_order"))
              .withColumn("before", F.coalesce(
                  F.sum("n").over(Window.partitionBy("file_path").orderBy("block_start")
                                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("file_path", "block_start", "first_order", "before"))
    numbered = raw.join(blocks, ["file_path", "block_start"])
    line_no = F.col("before") + (F.col("row_order") - F.col("first_order")) + F.lit(1)
    prefix = _qualified(spark, base or path)
    name = F.regexp_replace(F.col("file_path"), "^" + _escape(prefix.rstrip("/")) + "/?", "")
    return numbered.select(name.alias("file_name"), line_no.cast("bigint").alias("line_no"), "value", "loaded_at")


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)
