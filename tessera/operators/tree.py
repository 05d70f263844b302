"""Decision trees: routing rows through node tables, describing trees, fitting with pyspark.ml.

A tree is a node table ``(model_name, node_id, feature_index, threshold,
left_id, right_id, prediction)``. Node 1 is the root, and a node without a
threshold is a leaf. ``x[feature_index] <= threshold`` goes left.

Routing is one join per tree level: every row carries its current node and
meets that node's split. The node table is model-sized, so it is broadcast
when its row count is under a checked bound. Every row starts at the root, so
the join key is extremely skewed; a broadcast join is unaffected by that.
Beyond the bound the plan falls back to a shuffle join, where adaptive
execution's skew-join handling splits the hot root partition. Describing a
tree (depth, reachable nodes, rules) reads the size-checked node table once
and walks it breadth first on the driver, as one would read any model's
parameters.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.partials import collect_bounded
from tessera.session import path_exists

NODE_COLUMNS = ["node_id", "feature_index", "threshold", "left_id", "right_id", "prediction"]
BROADCAST_NODE_LIMIT = 2_000_000


def distinct_nodes(nodes: DataFrame, group: str = "model_name") -> DataFrame:
    """One row per (model, node); rows equal in those keys are copies."""
    return nodes.groupBy(group, "node_id").agg(
        *[F.first(c).alias(c) for c in NODE_COLUMNS if c != "node_id"])


def collect_model_nodes(nodes: DataFrame, group: str = "model_name") -> dict:
    """{model: {node_id: row}} of a node table, after checking that it is model-sized."""
    out: dict = {}
    for r in collect_bounded(distinct_nodes(nodes, group), BROADCAST_NODE_LIMIT, "node table"):
        out.setdefault(r[group], {})[r["node_id"]] = r
    return out


def node_depths(model: dict) -> dict:
    """{node_id: depth} for the nodes reachable from node 1 (breadth first, least depth)."""
    depths = {}
    if 1 not in model:
        return depths
    frontier = [1]
    depths[1] = 0
    while frontier:
        nxt = []
        for node_id in frontier:
            row = model[node_id]
            for child in (row["left_id"], row["right_id"]):
                if child is not None and child in model and child not in depths:
                    depths[child] = depths[node_id] + 1
                    nxt.append(child)
        frontier = nxt
    return depths


def reachable_nodes(nodes: DataFrame, group: str = "model_name") -> DataFrame:
    """Nodes reachable from node 1 with their depth (edges from the root).

    A node table describes a model, so it is small and bounded; its size is
    checked, it is read once, and each tree is walked breadth first.
    """
    spark = nodes.sparkSession
    rows = []
    for name, model in sorted(collect_model_nodes(nodes, group).items()):
        for node_id, depth in node_depths(model).items():
            r = model[node_id]
            rows.append((name, int(node_id), int(depth), r["feature_index"], r["threshold"], r["left_id"],
                         r["right_id"], r["prediction"]))
    schema = (f"{group} string, node_id bigint, depth int, feature_index int, threshold double, "
              "left_id bigint, right_id bigint, prediction double")
    return spark.createDataFrame(rows, schema)


def tree_summary(nodes: DataFrame, group: str = "model_name") -> DataFrame:
    """(model, depth, n_nodes, n_leaves) over reachable nodes."""
    spark = nodes.sparkSession
    rows = []
    for name, model in sorted(collect_model_nodes(nodes, group).items()):
        depths = node_depths(model)
        leaves = sum(1 for n in depths if model[n]["threshold"] is None)
        rows.append((name, max(depths.values()) if depths else 0, len(depths), leaves))
    return spark.createDataFrame(rows, f"{group} string, depth int, n_nodes int, n_leaves int")


def tree_rules(nodes: DataFrame, feature_names: list[str], group: str = "model_name") -> DataFrame:
    """Every reachable split and leaf, splits named by their source column."""
    reach = reachable_nodes(nodes, group)
    names = F.array(*[F.lit(n) for n in feature_names])
    is_leaf = F.col("threshold").isNull()
    source = F.when(~is_leaf, F.get(names, F.col("feature_index")))
    rule = F.when(~is_leaf, F.concat(source, F.lit(" <= "), F.col("threshold").cast("string")))
    return reach.select(group, "node_id", F.col("depth").cast("int").alias("depth"), is_leaf.alias("is_leaf"),
                        source.alias("source_column"), rule.alias("rule"), "threshold", "left_id", "right_id",
                        "prediction")


def routing_table(spark: SparkSession, models: dict, group: str = "model_name") -> DataFrame:
    """Node table ready for routing: a child that is null or absent from its tree becomes null.

    A walk that reaches such a split stops there, so every row still ends on
    exactly one node. Built from the size-checked model dict, so it is small.
    """
    rows = []
    for name, model in models.items():
        for node_id, r in model.items():
            left = r["left_id"] if r["left_id"] in model else None
            right = r["right_id"] if r["right_id"] in model else None
            rows.append((name, int(node_id), r["feature_index"], r["threshold"], left, right, r["prediction"]))
    schema = (f"{group} string, node_id bigint, feature_index int, threshold double, left_id bigint, "
              "right_id bigint, prediction double")
    return spark.createDataFrame(rows, schema)


def route(rows: DataFrame, nodes: DataFrame, features: str, group: str = "model_name") -> DataFrame:
    """Add leaf_id and prediction by walking each row from node 1, one broadcast join per level.

    ``rows`` must carry the ``group`` column naming its tree. At a split the
    row goes left when ``x[feature_index] <= threshold`` and right otherwise
    (also when the comparison is unknown). It stops at a node without a
    threshold, or where the next node does not exist.
    """
    spark = rows.sparkSession
    models = collect_model_nodes(nodes, group)
    depth = max((max(node_depths(m).values(), default=0) for m in models.values()), default=0)
    # collect_model_nodes has checked the number of nodes
    small = F.broadcast(routing_table(spark, models, group))
    step_nodes = small.select(group, F.col("node_id").alias("__node"),
                              F.col("feature_index").alias("__f"), F.col("threshold").alias("__t"),
                              F.col("left_id").alias("__l"), F.col("right_id").alias("__r"))
    rooted = [name for name, m in models.items() if 1 in m]
    cur = rows.where(F.col(group).isin(rooted)).withColumn("__node", F.lit(1).cast("bigint"))
    x = F.col(features)
    for _ in range(depth):
        cur = cur.join(step_nodes, [group, "__node"], "left")
        nxt = (F.when(F.col("__t").isNull(), F.col("__node"))
               .when(F.get(x, F.col("__f")) <= F.col("__t"), F.col("__l"))
               .otherwise(F.col("__r")))
        cur = cur.withColumn("__node", F.coalesce(nxt, F.col("__node"))).drop("__f", "__t", "__l", "__r")
    leaf = small.select(group, F.col("node_id").alias("__node"), F.col("prediction").alias("prediction"))
    return cur.join(leaf, [group, "__node"], "left").withColumnRenamed("__node", "leaf_id")


def fit_tree(train: DataFrame, features: str = "features", label: str = "label", max_depth: int = 13,
             max_bins: int = 32, min_instances: int = 1, seed: int = 11,
             num_classes: int | None = None) -> DecisionTreeClassificationModel:
    """Gini classification tree with continuous features (pyspark.ml)."""
    df = train.withColumn("__features", array_to_vector(F.col(features)))
    if num_classes is not None:
        meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes)}}
        df = df.withColumn(label, F.col(label).alias(label, metadata=meta))
    est = DecisionTreeClassifier(featuresCol="__features", labelCol=label, maxDepth=max_depth, maxBins=max_bins,
                                 minInstancesPerNode=min_instances, impurity="gini", seed=seed)
    return est.fit(df)


def score_tree(model: DecisionTreeClassificationModel, df: DataFrame, features: str = "features",
               out: str = "prediction") -> DataFrame:
    scored = model.transform(df.withColumn("__features", array_to_vector(F.col(features))))
    keep = [c for c in df.columns if c != out]
    return scored.select(*keep, F.col("prediction").alias(out))


def save_tree(spark: SparkSession, model: DecisionTreeClassificationModel, path: str,
              overwrite: bool = False) -> None:
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_tree(path: str) -> DecisionTreeClassificationModel:
    return DecisionTreeClassificationModel.load(path)


def node_table_from_saved(spark: SparkSession, path: str) -> DataFrame:
    """Node table of a saved pyspark.ml tree: root 1, children renumbered, with training row counts."""
    data = spark.read.parquet(f"{path}/data")
    leaf = F.col("leftChild") < 0
    return data.select(
        (F.col("id") + 1).cast("bigint").alias("node_id"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature_index"),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~leaf, F.col("leftChild") + 1).cast("bigint").alias("left_id"),
        F.when(~leaf, F.col("rightChild") + 1).cast("bigint").alias("right_id"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("rawCount").cast("bigint").alias("n_rows"),
    )
