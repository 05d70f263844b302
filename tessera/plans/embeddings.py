"""Wide multiclass jobs on embedding vectors: softmax regression and k-means with k = 10.

Embedding elements are stored as floats and are cast to double before any
arithmetic. Rows with a null or empty embedding, or with a null element, are
left out. Every used row must have the same width; that is checked once with
an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.split import split_u
from tessera.operators import kmeans as K
from tessera.operators import linear as LIN
from tessera.plans.models import multinomial_report
from tessera.session import keep, release
from tessera.sources.tables import embeddings

EMBEDDING_SEED = 11


def embedding_vectors(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """(vec_id, label, v array<double>) and the common width."""
    emb = embeddings(spark, root).where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)
                                        & F.forall("embedding", lambda x: x.isNotNull()))
    vec = emb.select("vec_id", F.col("label").cast("double").alias("label"),
                     F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    widths = vec.agg(F.min(F.size("v")).alias("lo"), F.max(F.size("v")).alias("hi")).first()
    if widths["lo"] != widths["hi"]:
        raise ValueError(f"embeddings have widths from {widths['lo']} to {widths['hi']}")
    return vec, int(widths["lo"] or 0)


def embeddings_multinomial_job(spark: SparkSession, root: str, train_fraction: float = 0.6) -> DataFrame:
    """Softmax regression on the embedding vectors (no intercept), hold-out accuracy on a 60/40 split."""
    vec, _ = embedding_vectors(spark, root)
    pts = keep(vec.withColumn("u", split_u("vec_id", seed=EMBEDDING_SEED)).where(F.col("label").isNotNull()))
    train = pts.where(F.col("u") < train_fraction)
    test = pts.where(F.col("u") >= train_fraction)
    model = LIN.fit_multinomial(train, "v", "label", max_iter=100)
    out = multinomial_report(model, train, test, vector="v")
    release(pts)
    return out


def embeddings_kmeans_job(spark: SparkSession, root: str, k: int = 10, seed: int = EMBEDDING_SEED) -> DataFrame:
    """k-means (k = 10) of the embeddings from a seeded random start; label counts per cluster."""
    vectors, _ = embedding_vectors(spark, root)
    vec = keep(vectors)
    res = K.fit_random(vec, k, seed, max_iter=1000, tol=1e-4)
    release(vec)
    # the centres are literals, so the counts are a plain aggregate over the table
    return (K.assign(vectors, res.centres)
            .groupBy("cluster", F.col("label").cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("n")))
