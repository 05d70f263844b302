"""Lloyd's k-means on DataFrames, from given or seeded random starts.

Vectors live in one array<double> column. A Lloyd step is one pass. Every
Arrow batch assigns its rows to the nearest centre with NumPy and emits
partial per-cluster counts, coordinate sums and costs. Spark sums the
partials by position, and the driver gets k·(d + 1) + 3 numbers. The centres
are model-sized (k × d), so they ship in the task closure; the plan does not
change between steps, so nothing is recompiled. Squared distances are summed
left to right over coordinates, in NumPy and in the column expressions of
:func:`assign`, so both give the same nearest centre, ties included (ties go to
the lower cluster).

Random starts pick k distinct vectors by a seeded hash of the vector, taking
the smallest hashes with an ordered ``limit``, which runs as per-partition
top-k with no full sort. Copies of a vector share its hash, so repeated rows
cannot use up the start.

A fitted model is its centre table ``(cluster, feature_index, value)``, saved
as Parquet with a small metadata file.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import element_columns, nearest_centre
from tessera.operators.partials import collect_bounded, stack_vectors, sum_partials
from tessera.session import path_exists


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(rows × k) squared distances, summing coordinates in order."""
    out = np.zeros((x.shape[0], centres.shape[0]))
    for j in range(centres.shape[0]):
        acc = np.zeros(x.shape[0])
        for i in range(x.shape[1]):
            diff = x[:, i] - centres[j, i]
            acc = acc + diff * diff
        out[:, j] = acc
    return out


def _step_fn(centres: np.ndarray, vector: str):
    k, d = centres.shape

    def per_batch(batch: pa.RecordBatch) -> np.ndarray:
        x = stack_vectors(batch, vector, d)
        d2 = squared_distances(x, centres)
        nearest = np.argmin(d2, axis=1)  # first minimum: ties go to the lower cluster
        best = d2[np.arange(len(x)), nearest]
        counts = np.bincount(nearest, minlength=k).astype(float)
        sums = (nearest[None, :] == np.arange(k)[:, None]).astype(float) @ x
        return np.concatenate([[float(len(x)), best.sum(), np.sqrt(best).sum()], counts, sums.ravel()])

    return per_batch


@dataclass
class StepResult:
    n: int
    wssse: float
    sum_distance: float
    counts: np.ndarray
    sums: np.ndarray


def lloyd_step(vectors: DataFrame, centres: np.ndarray, vector: str = "v") -> StepResult:
    """Assign every vector to its nearest centre and total counts, sums and costs per cluster."""
    centres = np.asarray(centres, dtype=float)
    k, d = centres.shape
    vec = sum_partials(vectors.select(vector), _step_fn(centres, vector), 3 + k + k * d)
    return StepResult(n=int(round(vec[0])), wssse=float(vec[1]), sum_distance=float(vec[2]),
                      counts=np.round(vec[3:3 + k]).astype(np.int64), sums=vec[3 + k:].reshape(k, d))


@dataclass
class LloydResult:
    centres: np.ndarray
    iterations: int
    converged: bool
    history: list = field(default_factory=list)


def lloyd(vectors: DataFrame, start: np.ndarray, max_iter: int = 1000, tol: float = 1e-4,
          vector: str = "v", keep_history: bool = False, confirm: bool = False) -> LloydResult:
    """Lloyd steps from ``start`` until no centre moves more than ``tol`` or ``max_iter`` steps.

    An empty cluster keeps its centre. ``history[t]`` holds the centres after
    step t + 1 when ``keep_history`` is set. With ``confirm``, a converged run
    takes one more assignment pass with the final centres; only if no centre
    would move more than ``tol`` does it stop. That makes the result a Lloyd
    fixed point: every vector is nearest its own centre, and every centre lies
    within ``tol`` of its vectors' mean.
    """
    centres = np.asarray(start, dtype=float).copy()
    history = []
    converged = False
    checking = False
    it = 0
    while it < max_iter:
        step = lloyd_step(vectors, centres, vector)
        new = centres.copy()
        nonempty = step.counts > 0
        new[nonempty] = step.sums[nonempty] / step.counts[nonempty][:, None]
        moved = float(np.max(np.sqrt(((new - centres) ** 2).sum(axis=1)))) if len(new) else 0.0
        if checking:
            checking = False
            if moved <= tol:
                converged = True
                break
        it += 1
        centres = new
        if keep_history:
            history.append(centres.copy())
        if moved <= tol:
            if confirm:
                checking = True
                continue
            converged = True
            break
    return LloydResult(centres=centres, iterations=it, converged=converged, history=history)


def _multi_step_fn(centre_sets: list[np.ndarray], vector: str):
    """Per-batch partials for several centre sets at once: one block per set, as in _step_fn."""
    fns = [_step_fn(c, vector) for c in centre_sets]

    def per_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([fn(batch) for fn in fns])

    return per_batch


def lloyd_step_many(vectors: DataFrame, sets: dict, vector: str = "v") -> dict:
    """:func:`lloyd_step` for several centre sets in one pass over the vectors; {name: StepResult}."""
    names = list(sets)
    arrays = [np.asarray(sets[n], dtype=float) for n in names]
    sizes = [3 + c.shape[0] + c.size for c in arrays]
    vec = sum_partials(vectors.select(vector), _multi_step_fn(arrays, vector), sum(sizes))
    out, off = {}, 0
    for name, c, size in zip(names, arrays, sizes):
        block = vec[off:off + size]
        off += size
        k, d = c.shape
        out[name] = StepResult(n=int(round(block[0])), wssse=float(block[1]), sum_distance=float(block[2]),
                               counts=np.round(block[3:3 + k]).astype(np.int64), sums=block[3 + k:].reshape(k, d))
    return out


def lloyd_many(vectors: DataFrame, starts: dict, max_iter: int = 1000, tol: float = 1e-4, vector: str = "v",
               confirm: bool = False) -> dict:
    """Run Lloyd from several starts together: every pass over the vectors advances every running set.

    Each set follows exactly the rule of :func:`lloyd` (same stopping test,
    same empty-cluster rule, same confirmation); sets that have stopped drop
    out of later passes. Restarts and several given starts therefore cost
    the scans of the slowest set, not the sum over sets.
    """
    state = {}
    for name, start in starts.items():
        c = np.asarray(start, dtype=float).copy()
        state[name] = {"centres": c, "it": 0, "checking": False, "done": False, "converged": False}
    while True:
        running = [n for n, st in state.items() if not st["done"] and st["it"] < max_iter]
        if not running:
            break
        sets = [state[n]["centres"] for n in running]
        sizes = [3 + c.shape[0] + c.size for c in sets]
        vec = sum_partials(vectors.select(vector), _multi_step_fn(sets, vector), sum(sizes))
        off = 0
        for name, size, centres in zip(running, sizes, sets):
            block = vec[off:off + size]
            off += size
            k, d = centres.shape
            counts = np.round(block[3:3 + k]).astype(np.int64)
            sums = block[3 + k:].reshape(k, d)
            new = centres.copy()
            nonempty = counts > 0
            new[nonempty] = sums[nonempty] / counts[nonempty][:, None]
            moved = float(np.max(np.sqrt(((new - centres) ** 2).sum(axis=1)))) if len(new) else 0.0
            st = state[name]
            if st["checking"]:
                st["checking"] = False
                if moved <= tol:
                    st["done"] = st["converged"] = True
                    continue
            st["it"] += 1
            st["centres"] = new
            if moved <= tol:
                if confirm:
                    st["checking"] = True
                else:
                    st["done"] = st["converged"] = True
    return {n: LloydResult(centres=st["centres"], iterations=st["it"], converged=st["converged"])
            for n, st in state.items()}


def random_start(vectors: DataFrame, k: int, seed: int, vector: str = "v") -> np.ndarray:
    """k distinct vectors chosen by a seeded hash of their content (copies share a hash)."""
    keyed = vectors.select(F.xxhash64(F.lit(int(seed)), F.col(vector)).alias("h"), F.col(vector).alias("v"))
    chosen: list[tuple] = []
    seen: set[tuple] = set()
    last = None
    while len(chosen) < k:
        q = keyed if last is None else keyed.where(F.col("h") > F.lit(last))
        batch = q.orderBy("h").limit(k).collect()
        if not batch:
            break
        for r in batch:
            t = tuple(float(v) for v in r["v"])
            if t not in seen:
                seen.add(t)
                chosen.append(t)
                if len(chosen) == k:
                    break
        last = batch[-1]["h"]
    if len(chosen) < k:
        raise ValueError(f"only {len(chosen)} distinct vectors, fewer than k={k}")
    return np.array(chosen, dtype=float)


def lexicographic_order(centres: np.ndarray) -> np.ndarray:
    """Cluster numbering that sorts centres lexicographically."""
    return np.array(sorted(range(len(centres)), key=lambda j: tuple(centres[j])), dtype=int)


def renumber(centres: np.ndarray) -> np.ndarray:
    return np.asarray(centres)[lexicographic_order(centres)]


def assign(vectors: DataFrame, centres: np.ndarray, vector: str = "v") -> DataFrame:
    """Add cluster (int), dist2 and distance to the nearest centre, as column expressions."""
    centres = np.asarray(centres, dtype=float)
    xs = element_columns(vector, centres.shape[1])
    near = nearest_centre(xs, [list(c) for c in centres])
    return (vectors.withColumn("__near", near)
            .withColumn("cluster", F.col("__near.cluster").cast("int"))
            .withColumn("dist2", F.col("__near.dist2"))
            .withColumn("distance", F.sqrt(F.col("__near.dist2")))
            .drop("__near"))


def fit_random_many(vectors: DataFrame, k: int, seeds: list[int], max_iter: int = 1000, tol: float = 1e-4,
                    vector: str = "v") -> dict:
    """Fits from several seeded random starts sharing every pass; {seed: result}, centres renumbered."""
    starts = {seed: random_start(vectors, k, seed, vector) for seed in seeds}
    results = lloyd_many(vectors, starts, max_iter=max_iter, tol=tol, vector=vector, confirm=True)
    for res in results.values():
        res.centres = renumber(res.centres)
    return results


def fit_random(vectors: DataFrame, k: int, seed: int, max_iter: int = 1000, tol: float = 1e-4,
               vector: str = "v") -> LloydResult:
    """Lloyd from a seeded random start to a confirmed fixed point; centres renumbered lexicographically."""
    start = random_start(vectors, k, seed, vector)
    res = lloyd(vectors, start, max_iter=max_iter, tol=tol, vector=vector, confirm=True)
    res.centres = renumber(res.centres)
    return res


@dataclass
class CentroidModel:
    """Fitted k-means centres with save/load as a Parquet centre table."""

    centres: np.ndarray
    iterations: int = 0

    @property
    def k(self) -> int:
        return int(self.centres.shape[0])

    def transform(self, vectors: DataFrame, vector: str = "v") -> DataFrame:
        return assign(vectors, self.centres, vector)

    def centre_table(self, spark: SparkSession) -> DataFrame:
        rows = [(int(j), int(i), float(v)) for j, c in enumerate(self.centres) for i, v in enumerate(c)]
        schema = T.StructType([T.StructField("cluster", T.IntegerType(), False),
                               T.StructField("feature_index", T.IntegerType(), False),
                               T.StructField("value", T.DoubleType(), False)])
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        if path_exists(spark, path) and not overwrite:
            raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
        mode = "overwrite" if overwrite else "errorifexists"
        self.centre_table(spark).coalesce(1).write.mode(mode).parquet(f"{path}/centres")
        meta = {"k": self.k, "dim": int(self.centres.shape[1]), "iterations": self.iterations,
                "distance": "euclidean"}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode(mode).text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CentroidModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        rows = spark.read.parquet(f"{path}/centres").collect()
        centres = np.zeros((meta["k"], meta["dim"]))
        for r in rows:
            centres[r["cluster"], r["feature_index"]] = r["value"]
        return cls(centres=centres, iterations=int(meta.get("iterations", 0)))


def centre_sets_from_table(table: DataFrame, target: str | None = None, max_values: int = 1_000_000) -> dict:
    """{set_name: k × d array} from a (set_name, target, cluster, feature_index, value) table.

    Rows equal in (set_name, cluster, feature_index) are copies and count
    once. The table is model-sized; its size is checked before it is
    collected.
    """
    q = table if target is None else table.where(F.col("target") == F.lit(target))
    q = q.groupBy("set_name", "cluster", "feature_index").agg(F.first("value").alias("value"))
    out: dict[str, dict] = {}
    for r in collect_bounded(q, max_values, "centre table"):
        out.setdefault(r["set_name"], {})[(r["cluster"], r["feature_index"])] = r["value"]
    sets = {}
    for name, cells in out.items():
        k = max(c for c, _ in cells) + 1
        d = max(i for _, i in cells) + 1
        arr = np.full((k, d), np.nan)
        for (c, i), v in cells.items():
            arr[c, i] = v
        if np.isnan(arr).any():
            raise ValueError(f"centre set {name!r} has missing coordinates")
        sets[name] = arr
    return dict(sorted(sets.items()))


def assign_all_sets(vectors: DataFrame, sets: dict, vector: str = "v") -> DataFrame:
    """One pass over the vectors for all centre sets: (set_name, ..., cluster, dist2, distance).

    Each row carries one (set_name, nearest) struct per set in an array, which
    is exploded, so the vectors are scanned once however many sets there are.
    The nearest centres are columns of their own before that: a projection
    computes a repeated term once and splits its code into small methods,
    which an explode does not.
    """
    other = vectors.columns
    nearest, per_set = [], []
    for i, (name, centres) in enumerate(sets.items()):
        xs = element_columns(vector, centres.shape[1])
        nearest.append(nearest_centre(xs, [list(c) for c in centres]).alias(f"__near_{i}"))
        per_set.append(F.struct(F.lit(name).alias("set_name"), F.col(f"__near_{i}").alias("near")))
    exploded = vectors.select(*other, *nearest).select(*other, F.explode(F.array(*per_set)).alias("__s"))
    return exploded.select(
        F.col("__s.set_name").alias("set_name"), *other,
        F.col("__s.near.cluster").cast("int").alias("cluster"),
        F.col("__s.near.dist2").alias("dist2"),
        F.sqrt(F.col("__s.near.dist2")).alias("distance"),
    )
