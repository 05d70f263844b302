"""Stand-in records built from the order tables.

One record per order joined to its customer and the customer's nation, with
twenty whole-number features: price, balance, priority, segment, nation, date
parts and region, then per-order line statistics (0 for an order without
lines). The outcome code is a synthetic linear rule with some rows flipped and
a few in a third class, so that a trainer has something learnable. It says
nothing about real orders.

Plan shape: lineitem is aggregated per order first (partial aggregation
before the shuffle), then joined to orders on the order key. customer and
nation join on their keys; nation is tiny and fixed-size, so Spark broadcasts
it, and adaptive execution picks broadcast or sort-merge for customer from its
runtime size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Market segment codes, in the order that numbers them 0..4.
SEGMENT_CODES = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD"]  # anything else is 4


def _segment_code(col):
    expr = F.when(col == F.lit(SEGMENT_CODES[0]), F.lit(0))
    for i, name in enumerate(SEGMENT_CODES[1:], start=1):
        expr = expr.when(col == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(4))


def line_stats(lineitem: DataFrame) -> DataFrame:
    return lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("l_quantity").alias("qty"),
        F.min("l_quantity").alias("qmin"),
        F.max("l_quantity").alias("qmax"),
        F.max("l_discount").alias("disc"),
        F.max("l_tax").alias("tax"),
        F.max("l_extendedprice").alias("pmax"),
        F.min("l_extendedprice").alias("pmin"),
        F.count_if(F.col("l_returnflag") == F.lit("R")).alias("n_ret"),
        F.count_if(F.col("l_linestatus") == F.lit("O")).alias("n_open"),
    )


def order_records_from(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                       lineitem: DataFrame) -> DataFrame:
    """row_id bigint, c0..c19 double, label_code string: one row per order with a customer and nation."""
    li = line_stats(lineitem)
    base = (orders.join(customer, orders.o_custkey == customer.c_custkey, "inner")
            .join(nation, F.col("c_nationkey") == nation.n_nationkey, "inner")
            .join(li, F.col("l_orderkey") == F.col("o_orderkey"), "left"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    feats = [
        F.floor(F.col("o_totalprice") / 10000),
        F.floor(F.col("c_acctbal") / 1000),
        F.substring("o_orderpriority", 1, 1).cast("int"),
        _segment_code(F.col("c_mktsegment")),
        F.col("c_nationkey"),
        F.year("o_orderdate") - 1995,
        F.month("o_orderdate"),
        F.dayofmonth("o_orderdate"),
        F.quarter("o_orderdate"),
        F.col("n_regionkey"),
        z("n"),
        z("qty"),
        z("qmin"),
        z("qmax"),
        F.round(z("disc") * 100),
        F.round(z("tax") * 100),
        F.floor(z("pmax") / 10000),
        F.floor(z("pmin") / 10000),
        z("n_ret"),
        z("n_open"),
    ]
    rec = base.select(F.col("o_orderkey").cast("bigint").alias("row_id"),
                      *[f.cast("double").alias(f"c{i}") for i, f in enumerate(feats)])
    row_id = F.col("row_id")
    rule = (F.col("c0") + F.col("c1") + 2 * F.col("c10")) > (14 * F.col("c2"))
    flipped = (row_id % 20) == 7
    label = (F.when(row_id % 97 == 96, F.lit("22"))
             .when(rule != flipped, F.lit("21"))
             .otherwise(F.lit("20")))
    return rec.withColumn("label_code", label)


def build_order_records(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders",
                        ["o_orderkey", "o_custkey", "o_totalprice", "o_orderpriority", "o_orderdate"])
    customer = read_table(spark, root, "customer", ["c_custkey", "c_acctbal", "c_mktsegment", "c_nationkey"])
    nation = read_table(spark, root, "nation", ["n_nationkey", "n_regionkey"])
    lineitem = read_table(spark, root, "lineitem",
                          ["l_orderkey", "l_quantity", "l_discount", "l_tax", "l_extendedprice",
                           "l_returnflag", "l_linestatus"])
    return order_records_from(orders, customer, nation, lineitem)
