"""How well clusters are separated, from sums per cluster instead of pairs of rows.

The mean squared distance from x to the n vectors of a cluster with mean m is
``|x - m|² + spread``, where spread is the vectors' own mean squared distance
to m. Two passes are enough: one sums the clusters, one compares every vector
with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.operators.kmeans import squared_distances
from tessera.operators.partials import stack_vectors, sum_partials


def _cluster_sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per cluster: vectors, summed squared distance to the centre, summed offsets from the centre."""
    d2 = squared_distances(x, centres)
    nearest = d2.argmin(axis=1)
    k = len(centres)
    inside = (nearest[None, :] == np.arange(k)[:, None]).astype(float)
    return np.concatenate([inside.sum(axis=1), np.bincount(nearest, d2.min(axis=1), k),
                           (inside @ x - inside.sum(axis=1)[:, None] * centres).ravel()])


def _silhouette_sum(x: np.ndarray, centres: np.ndarray, counts: np.ndarray, means: np.ndarray, spreads: np.ndarray) -> float:
    own = squared_distances(x, centres).argmin(axis=1)
    rows = np.arange(len(x))
    distance = np.where(counts > 0, squared_distances(x, means) + spreads, np.inf)
    n = counts[own]
    # the vector itself is at distance 0 and does not count among the others
    a = distance[rows, own] * n / np.maximum(n - 1, 1)
    distance[rows, own] = np.inf
    b = distance.min(axis=1)
    counted = (n > 1) & (a != b) & np.isfinite(b)
    return float(((b[counted] - a[counted]) / np.maximum(a, b)[counted]).sum())


def silhouettes(vectors: DataFrame, sets: dict, vector: str = "v") -> dict:
    """{name: (wssse, mean silhouette)} of every set of centres, all sharing both passes.

    Squared distances are used throughout. Each vector belongs to its nearest
    centre, ties to the lower one. A vector alone in its cluster counts 0, and
    repeated vectors all count. ``vectors`` must hold at least one row.
    """
    data = vectors.select(vector)
    arrays = {name: np.asarray(c, dtype=float) for name, c in sets.items()}
    width = next(iter(arrays.values())).shape[1]

    def cluster_sums(batch: pa.RecordBatch) -> np.ndarray:
        x = stack_vectors(batch, vector, width)
        return np.concatenate([_cluster_sums(x, c) for c in arrays.values()])

    lengths = [2 * len(c) + c.size for c in arrays.values()]
    parts = np.split(sum_partials(data, cluster_sums, sum(lengths)), np.cumsum(lengths)[:-1])
    clusters, costs = [], []
    for centres, part in zip(arrays.values(), parts):
        k = len(centres)
        counts, cost = np.round(part[:k]), part[k:2 * k]
        n = np.maximum(counts, 1)
        offset = part[2 * k:].reshape(k, width) / n[:, None]
        spreads = np.maximum(cost / n - (offset ** 2).sum(axis=1), 0.0)
        clusters.append((centres, counts, centres + offset, spreads))
        costs.append((float(cost.sum()), counts.sum()))

    def silhouette_sums(batch: pa.RecordBatch) -> np.ndarray:
        x = stack_vectors(batch, vector, width)
        return np.array([_silhouette_sum(x, *c) for c in clusters])

    totals = sum_partials(data, silhouette_sums, len(clusters))
    return {name: (cost, float(total / n)) for name, (cost, n), total in zip(arrays, costs, totals)}
