"""Vector arithmetic as plain column expressions.

Model parameters (weights, centres) are small and bounded by the model's
shape, so they enter the plan as literals. Each helper below unrolls into
additions and multiplications that Spark compiles into whole-stage code, with
no Python evaluation per row. Sums run left to right over the features, so
results are reproducible bit for bit by any engine that does the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(features: Sequence, weights: Sequence[float]) -> Column:
    """sum_i w_i * x_i, left to right."""
    if len(features) != len(weights):
        raise ValueError(f"{len(features)} features but {len(weights)} weights")
    total = None
    for x, w in zip(features, weights):
        term = _col(x) * F.lit(float(w))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def squared_distance(features: Sequence, centre: Sequence[float]) -> Column:
    """sum_i (x_i - c_i)^2, left to right."""
    if len(features) != len(centre):
        raise ValueError(f"{len(features)} features but a centre of {len(centre)}")
    total = None
    for x, c in zip(features, centre):
        diff = _col(x) - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest_centre(features: Sequence, centres: Sequence[Sequence[float]]) -> Column:
    """Struct(dist2, cluster) of the nearest centre; ties go to the lower cluster.

    The distances form an array of plain numbers. Its least entry is the
    distance, and the first position of that entry is the cluster. A vector
    with a missing coordinate has no distance and falls to cluster 0.
    """
    distances = F.array(*[squared_distance(features, c) for c in centres])
    least = F.array_min(distances)
    cluster = F.coalesce(F.array_position(distances, least) - F.lit(1), F.lit(0)).cast("int")
    return F.struct(least.alias("dist2"), cluster.alias("cluster"))


def round_half_up_2(value) -> Column:
    """floor(100 * v + 0.5) / 100: two-decimal rounding that any engine reproduces."""
    return F.floor(_col(value) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def element_columns(vector, width: int) -> list[Column]:
    """The elements of an array column as separate columns."""
    v = _col(vector)
    return [v.getItem(i) for i in range(width)]
