"""Dealing documents into shards of equal size that keep linked documents together.

Documents of one group are linked. They start in shards by a hash of their id;
then, round by round, a group's documents move to the shard where most of the
group already is, as far as that shard's quota allows. Last, documents of
overfull shards fill the others, so that sizes differ by one at most.

A group moves in up to 64 lots, which stand for its documents while rounds run.
The largest group so never weighs more on one task than 64 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import documents, shard_count, whole_text, written

SHARDS = 8
LOTS = 64
ROUNDS = 12
ROWS_PER_BLOCK = 10_000


def quota(total: int, shards: int) -> list[int]:
    """Rows of each shard: as equal as whole numbers can be."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def looked_up(values: list[int], at: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(at).cast("int") + 1 if isinstance(at, str) else at + 1)


def propagate(lots: DataFrame, room: list[int], number: int) -> DataFrame:
    """One round over ``lots`` (group, lot, rows, shard): each lot moves to its group's main shard while that has room.

    ``room`` is what each shard can still take in. A shard without room for a
    group's lots attracts none, so such a group gathers in the next best one.
    Adds ``moved``. The round's ``number`` changes the order of admission.
    """
    shares = lots.groupBy("group", "shard").agg(F.sum("rows").alias("held"), F.max("rows").alias("lot_rows"))
    # ties between shards fall alike for all lots of a group
    best = (shares.where(looked_up(room, "shard") >= F.col("lot_rows"))
            .groupBy("group").agg(F.max(F.struct("held", F.xxhash64("group", "shard").alias("tie"), "shard")).alias("best")))
    own = shares.select("group", "shard", F.struct("held", F.xxhash64("group", "shard").alias("tie"), "shard").alias("own"))
    wishes = (lots.join(own, ["group", "shard"]).join(best, "group", "left")
              .withColumn("target", F.when(F.col("best") > F.col("own"), F.col("best.shard"))))
    # whole groups are let in one after another, in an order that a hash gives; the last one may be let in partly
    turn = F.pmod(F.xxhash64("group", F.lit(number)), F.lit(1024))
    asked = wishes.where("target is not null").groupBy("target", turn.alias("turn"), "lot").agg(F.sum("rows").alias("asked"))
    # at most 65,536 rows for each shard
    upto = Window.partitionBy("target").orderBy("turn", "lot")
    let_in = asked.withColumn("upto", F.sum("asked").over(upto)).where(F.col("upto") <= looked_up(room, "target"))
    return (wishes.withColumn("turn", turn).join(let_in.select("target", "turn", "lot", F.lit(True).alias("moved")), ["target", "turn", "lot"], "left")
            .select("group", "lot", "rows", F.when(F.col("moved"), F.col("target")).otherwise(F.col("shard")).alias("shard"),
                    F.coalesce("moved", F.lit(False)).alias("moved")))


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``docs`` (doc_id, group, ...); every shard gets as many rows, give or take one.

    ``group`` is any 64-bit key that linked documents share. A group stays in
    one shard unless it is larger than what the shards have left. Slots number
    a shard's rows from 0 without gaps. Rows with equal or missing ids are
    placed one by one; an empty table gives no rows. Other columns stay as they
    are, except that an own ``shard`` or ``slot`` is replaced.
    """
    lot = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(LOTS)).cast("int")
    others = [f"doc.`{c}`" for c in docs.columns if c not in ("shard", "slot")]
    rows = written(docs.select("doc_id", "group", lot.alias("lot"), F.struct("*").alias("doc")), "rows")
    total = rows.count()
    most = quota(total, shards)
    start = F.pmod(F.xxhash64("group", "lot", F.lit(1)), F.lit(shards)).cast("int")
    linked = rows.groupBy("group", "lot").agg(F.count("*").alias("rows"))
    several = linked.groupBy("group").agg(F.sum("rows").alias("n")).where("n > 1").select("group")
    lots = written(linked.join(several, "group").withColumn("shard", start), "lots")
    for number in range(ROUNDS):
        held = {r["shard"]: r["n"] for r in lots.groupBy("shard").agg(F.sum("rows").alias("n")).collect()}
        after = written(propagate(lots, [max(0, m - held.get(i, 0)) for i, m in enumerate(most)], number), "lots")
        lots = after.drop("moved")
        if after.where("moved").isEmpty():
            break
    placed = rows.join(lots.select("group", "lot", "shard"), ["group", "lot"], "left")
    return levelled(placed.withColumn("linked", F.col("shard").isNotNull()).withColumn("shard", F.coalesce("shard", start)), most).select(*others, "shard", "slot")


def levelled(rows: DataFrame, most: list[int]) -> DataFrame:
    """Move the rows that shards hold beyond ``most`` into those with room, unlinked rows first, and number all slots."""
    shards = len(most)
    blocks = shard_count(sum(most), ROWS_PER_BLOCK * shards)
    # linked rows come first, group by group; a large group's lots lie in blocks of their own
    block = F.when(F.col("linked"), F.pmod(F.xxhash64("group"), F.lit(blocks))).otherwise(F.lit(blocks) + F.pmod(F.xxhash64("group"), F.lit(blocks)))
    rows = written(rows.withColumn("block", block), "placed")
    sizes = written(rows.groupBy("shard", "block", "lot").agg(F.count("*").alias("n")), "block-sizes")
    before = Window.partitionBy("shard").orderBy("block", "lot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    held = {r["shard"]: r["n"] for r in sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    held = [held.get(i, 0) for i in range(shards)]
    within = Window.partitionBy("shard", "block", "lot").orderBy("group", "doc_id")
    ranked = (rows.withColumn("within", F.row_number().over(within) - 1).join(offsets, ["shard", "block", "lot"])
              .withColumn("slot", F.col("before") + F.col("within")))
    extra = [max(0, h - m) for h, m in zip(held, most)]
    room = [max(0, m - h) for h, m in zip(held, most)]
    over = F.col("slot") - looked_up(most, "shard")
    pooled = over + looked_up([sum(extra[:i]) for i in range(shards)], "shard")
    filled = [sum(room[:i + 1]) for i in range(shards)]
    target = F.size(F.filter(F.array(*[F.lit(f).cast("long") for f in filled]), lambda f: f <= F.col("pooled"))).cast("int")
    ranked = ranked.withColumn("over", over >= 0).withColumn("pooled", F.when(over >= 0, pooled)).withColumn("target", F.when(F.col("over"), target))
    begin = looked_up([h - sum(room[:i]) for i, h in enumerate(held)], "target")
    return (ranked.withColumn("slot", F.when(F.col("over"), F.col("pooled") + begin).otherwise(F.col("slot")))
            .withColumn("shard", F.coalesce("target", "shard")))


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of as many rows, with equal texts kept together.

    A null text has no bytes. Texts of one hash count as equal.
    """
    text = whole_text()
    rows = documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"))
    return balanced_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
