"""Document fingerprints by winnowing, in DataFrame expressions only.

A text's five-word runs are hashed, and of every 4 neighbouring runs the one
with the least hash is kept, the rightmost one on ties. Two texts that share a
passage of at least 8 words therefore share a kept hash. Positions are kept,
so a match can be located.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import documents, whole_text

RUN_WORDS = 5
WINDOW = 4
# A kept run is one number: 36 bits of hash above 27 bits of reversed position,
# so that the least number has the least hash and, among equals, the last position.
POSITION_BITS = 27


def lesser(column: str, ahead: int) -> Callable[[Column, Column], Column]:
    """Function of an element and its index: the lesser of it and the element of ``column`` further ahead."""
    return lambda x, i: F.least(x, F.get(column, i + ahead))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the array column ``out``: the kept runs of the string column ``text`` in order of position.

    A text of fewer than five words is one run; a text without words has an
    empty fingerprint.
    """
    hashes, runs = f"_{out}_words", f"_{out}_runs"
    df = df.withColumn(hashes, F.transform(F.array_remove(F.split(text, r"\s+"), ""), lambda w: F.xxhash64(w)))
    count = F.greatest(F.size(hashes) - (RUN_WORDS - 1), F.least(F.size(hashes), F.lit(1)))
    top = F.lit((1 << POSITION_BITS) - 1)

    def run(first: Column, i: Column) -> Column:
        whole = F.xxhash64(first, *(F.get(hashes, i + j) for j in range(1, RUN_WORDS)))
        return F.shiftleft(F.shiftrightunsigned(whole, POSITION_BITS + 1), POSITION_BITS).bitwiseOR(top - i)

    df = df.withColumn(runs, F.transform(F.slice(hashes, F.lit(1), count), run))
    width = 1
    while width < WINDOW:
        # the least of 2·width runs from the least of width runs, here and width further on
        df = df.withColumn(f"{runs}{width}", F.transform(runs, lesser(runs, width)))
        runs, width = f"{runs}{width}", 2 * width
    whole_windows = F.greatest(F.size(runs) - (WINDOW - 1), F.least(F.size(runs), F.lit(1)))
    df = df.withColumn(out, F.array_distinct(F.slice(runs, F.lit(1), whole_windows)))
    return df.drop(*[c for c in df.columns if c.startswith(f"_{out}_")])


def run_hashes(fingerprint: str) -> Column:
    """The kept hashes without their positions."""
    return F.transform(fingerprint, lambda x: F.shiftright(x, POSITION_BITS))


def as_text(fingerprint: str) -> Column:
    """The fingerprint as ``hash@position`` items, hashes in hex, positions counted in words from 0."""
    top = F.lit((1 << POSITION_BITS) - 1)
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(
        F.lower(F.hex(F.shiftright(x, POSITION_BITS))), F.lit("@"), (top - x.bitwiseAND(top)).cast("string"))), " ")


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two columns from :func:`run_hashes`; 1 if both are empty."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.size(F.array_union(a, b)))


def id_block(cuts: list[int], column: str = "doc_id") -> Column:
    """Number of ``cuts`` (ascending) below the id, by binary search; ids that are null come last."""
    if not cuts:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    bits = len(cuts).bit_length()

    def halve(below: Column, step: Column) -> Column:
        reach = below + step
        return F.when((reach <= len(cuts)) & (F.get(table, reach - 1) < F.col(column)), reach).otherwise(below)

    return F.when(F.col(column).isNull(), F.lit(len(cuts))).otherwise(
        F.aggregate(F.array(*[F.lit(1 << b) for b in reversed(range(bits))]), F.lit(0), halve))


def blocks_with_followers(docs: DataFrame) -> DataFrame:
    """Deal documents into blocks of neighbouring ids, each with a copy of the document that follows its last one.

    There are about as many blocks as rows in a block. Adds ``_block`` and
    ``_copy``; the first document of all also follows the last one.
    """
    rows, top = docs.agg(F.count("*"), F.max("doc_id")).first()
    blocks = max(1, math.isqrt(rows))
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    found, = docs.agg(F.percentile_approx("doc_id", F.lit(shares), F.lit(max(10_000, 10 * blocks)))).first()
    cuts = sorted({c for c in found or [] if c < top})
    placed = docs.withColumn("_block", id_block(cuts)).withColumn("_copy", F.lit(False))
    # one id per block: about the square root of the number of rows
    first = placed.groupBy("_block").agg(F.min("doc_id").alias("_first"))
    copies = placed.join(F.broadcast(first.withColumnRenamed("_block", "_of")),
                         (F.col("_block") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return placed.union(copies.withColumn("_block", F.pmod(F.col("_block") - 1, F.lit(len(cuts) + 1)))
                        .withColumn("_copy", F.lit(True)))


def beside_next(blocks: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the next document in ascending doc_id; the last one is followed by the first.

    ``blocks`` comes from :func:`blocks_with_followers`. Rows without an id
    come last, and rows with equal ids in the order of the first column.
    """
    order = Window.partitionBy("_block").orderBy("_copy", F.col("doc_id").asc_nulls_last(), columns[0])
    for c in columns:
        blocks = blocks.withColumn(f"next_{c}", F.lead(c).over(order))
    return blocks.where("not _copy").drop("_block", "_copy")


def document_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return edited_fingerprints(documents(spark, root))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The edited text has its last half replaced by the start of the next
    document. Null texts count as empty. Other columns are ignored.
    """
    blocks = with_fingerprint(blocks_with_followers(docs.select("doc_id", whole_text().alias("text"))), "text", "kept")
    pairs = beside_next(blocks, ["text", "kept"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = pairs.withColumn("n_chars", n.cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    marked = with_fingerprint(edited.drop("text", "next_text"), "edited", "edited_kept")
    compared = marked.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("kept").alias("fingerprint"), as_text("edited_kept").alias("edited_fingerprint"),
        run_hashes("kept").alias("a"), run_hashes("edited_kept").alias("b"), run_hashes("next_kept").alias("c"))
    return compared.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                           likeness("a", "b").alias("near_edited"), likeness("a", "c").alias("near_next"))
