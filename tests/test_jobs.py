"""Jobs over the shared tables: fit quality against NumPy, model laws, round trips and streams."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.presets import preset_columns
from tessera.operators import kmeans as K
from tessera.operators import tree as TR
from tessera.plans import models as md
from tessera.plans import records as rc
from tessera.plans import scoring as sc

from table_checks import sf_dir

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return sf_dir(ROOT)


def _matrix(df, col="x"):
    pdf = df.toPandas()
    return np.stack(pdf[col].to_numpy()).astype(float), pdf


def test_svm_fit_is_near_the_optimum(spark, root):
    weights = md.svm_fit_job(spark, root).orderBy("feature_index").collect()
    assert [r.column for r in weights] == preset_columns("svm")
    w = np.array([r.weight for r in weights])
    x, pdf = _matrix(md.training_rows(spark, root, "svm"))
    s = 2 * pdf["label"].to_numpy() - 1
    n = len(s)
    z = s * (x @ w)
    f = np.maximum(0, 1 - z).mean() + 0.5 * w @ w
    # an independent dual point: alpha = 1 inside the margin, 0 outside, least squares on the margin rows
    alpha = np.where(z < 1 - 1e-6, 1.0, 0.0)
    near = np.abs(z - 1) <= 1e-6
    if near.any():
        a = (s[near][:, None] * x[near]).T / n
        rhs = w - (alpha[:, None] * s[:, None] * x).sum(0) / n
        alpha[near] = np.clip(np.linalg.lstsq(a, rhs, rcond=None)[0], 0, 1)
    v = (alpha[:, None] * s[:, None] * x).sum(0) / n
    # smoothed solutions are not on the kink; also try the dual point alpha_i = clip(1 - z_i, 0, 1)-like rule
    alpha2 = np.clip((1 - z) / 1e-2, 0, 1)
    v2 = (alpha2[:, None] * s[:, None] * x).sum(0) / n
    dual = max(alpha.mean() - 0.5 * v @ v, alpha2.mean() - 0.5 * v2 @ v2)
    assert f - dual <= 1e-3 * f


def test_logreg_fit_matches_numpy_newton(spark, root):
    w = np.array([r.weight for r in md.logreg_fit_job(spark, root).orderBy("feature_index").collect()])
    x, pdf = _matrix(md.training_rows(spark, root, "logreg"))
    y = pdf["label"].to_numpy()
    s = 2 * y - 1
    wn = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-(x @ wn)))
        wn -= np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y), rcond=None)[0]
    loss = np.mean(np.logaddexp(0, -s * (x @ w)))
    best = np.mean(np.logaddexp(0, -s * (x @ wn)))
    assert loss <= best * (1 + 1e-4)


def test_svm_gradient_descent_follows_the_recipe(spark, root):
    steps = md.svm_gradient_descent_job(spark, root).orderBy("step").limit(3).collect()
    x, pdf = _matrix(md.training_rows(spark, root, "svm"))
    s = 2 * pdf["label"].to_numpy() - 1
    w = np.zeros(x.shape[1])
    for t, row in enumerate(steps, start=1):
        active = s * (x @ w) < 1
        assert row.n_active == int(active.sum())
        eta = 1 / np.sqrt(t)
        w = (1 - eta) * w + eta * (s[active][:, None] * x[active]).sum(0) / len(s)
        assert np.allclose(row.weights, w, rtol=1e-9, atol=1e-9)
        assert row.objective == pytest.approx(np.maximum(0, 1 - s * (x @ w)).mean() + 0.5 * w @ w, rel=1e-9)


def test_tree_fit_laws(spark, root):
    nodes = md.tree_fit_job(spark, root).collect()
    by_id = {r.node_id: r for r in nodes}
    assert 1 in by_id and by_id[1].n_rows == md.tree_rows(spark, root).where(F.col("u") < 0.7).count()
    depth = {1: 0}
    for nid in sorted(by_id):
        r = by_id[nid]
        if r.threshold is not None:
            left, right = by_id[r.left_id], by_id[r.right_id]
            assert left.n_rows > 0 and right.n_rows > 0 and left.n_rows + right.n_rows == r.n_rows
            depth[r.left_id] = depth[r.right_id] = depth[nid] + 1
    assert max(depth.values()) <= 13
    # each leaf predicts the most frequent class of the training rows that reach it
    table = spark.createDataFrame([(r.node_id, r.feature_index, r.threshold, r.left_id, r.right_id, r.prediction)
                                   for r in nodes],
                                  "node_id bigint, feature_index int, threshold double, left_id bigint, "
                                  "right_id bigint, prediction double").withColumn("model_name", F.lit("t"))
    train = md.tree_rows(spark, root).where(F.col("u") < 0.7).withColumn("model_name", F.lit("t"))
    routed = TR.route(train, table, "x")
    counts = routed.groupBy("leaf_id", "label").count().collect()
    per_leaf = {}
    for r in counts:
        per_leaf.setdefault(r.leaf_id, {})[r.label] = r["count"]
    for leaf, cls in per_leaf.items():
        best = max(cls.values())
        assert by_id[leaf].prediction == min(c for c, n in cls.items() if n == best)


def _fixed_point(centres, vec_df):
    x, _ = _matrix(vec_df, "v")
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    nearest = d2.argmin(1)
    for j in range(len(centres)):
        members = x[nearest == j]
        if len(members):
            assert np.linalg.norm(members.mean(0) - centres[j]) <= 1e-4


def test_kmeans_fit_is_a_lloyd_fixed_point(spark, root):
    cells = md.kmeans_fit_job(spark, root).collect()
    k = max(r.cluster for r in cells) + 1
    centres = np.zeros((k, 16))
    for r in cells:
        centres[r.cluster, r.feature_index] = r.value
    assert k == 2 and tuple(centres[0]) < tuple(centres[1])
    _fixed_point(centres, rc.rounded_kmeans_vectors(spark, root))


def test_kmeans_restarts_keep_the_cheapest_fixed_point(spark, root):
    rows = md.kmeans_restarts_job(spark, root).orderBy("cluster").collect()
    assert len(rows) == 2 and rows[0].n_starts >= 5 and rows[0].wssse == rows[1].wssse
    centres = np.array([r.centre for r in rows])
    _fixed_point(centres, rc.rounded_kmeans_vectors(spark, root))


def test_kmeans_sweep_cost_never_rises(spark, root):
    rows = md.kmeans_iteration_sweep_job(spark, root).orderBy("max_iterations").collect()
    costs = [r.wssse for r in rows]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_given_start_runs_converge(spark, root):
    rows = md.kmeans_from_given_start_job(spark, root).collect()
    vec = rc.rounded_kmeans_vectors(spark, root)
    n = vec.count()
    for name in {r.set_name for r in rows}:
        mine = [r for r in rows if r.set_name == name]
        assert sum(r.n_rows for r in mine) == n
        assert mine[0].iterations < 1000


def test_save_load_round_trips(spark, root):
    for job in (md.svm_save_load_job, md.tree_save_job, md.kmeans_save_load_job):
        out = job(spark, root)
        a, b = out.columns[1], out.columns[2]
        assert out.where(~F.col(a).eqNullSafe(F.col(b))).count() == 0 and out.count() > 0


def test_saving_refuses_to_overwrite(spark, root):
    path = tempfile.mkdtemp(prefix="tessera-model-")
    with pytest.raises(FileExistsError):
        md.svm_save_load_job(spark, root, model_dir=path)
    with pytest.raises(FileExistsError):
        rc.export_rows_job(spark, root, out_dir=path)


def test_export_round_trip_is_exact(spark, root):
    out = rc.export_rows_job(spark, root)
    from tessera.operators.prepare import labeled_points
    from tessera.sources.tables import records
    expected = labeled_points(records(spark, root), "logreg", "three_way")
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_tree_scoring_agrees_with_pyspark_model(spark, root):
    # the node table exported from a fitted tree routes every row to the model's own prediction
    path = tempfile.mkdtemp(prefix="tessera-tree-") + "/m"
    md.tree_fit_job(spark, root, model_dir=path)
    model = TR.load_tree(path)
    nodes = TR.node_table_from_saved(spark, path).withColumn("model_name", F.lit("t"))
    rows = md.tree_rows(spark, root).withColumn("model_name", F.lit("t"))
    routed = TR.route(rows, nodes, "x").withColumnRenamed("prediction", "routed")
    scored = TR.score_tree(model, routed, "x", out="model_prediction")
    assert scored.where(F.col("routed") != F.col("model_prediction")).count() == 0


def test_given_tree_predictions_cover_every_row(spark, root):
    out = sc.tree_predict_job(spark, root)
    n_models = spark.read.parquet(os.path.join(root, "tree_nodes.parquet")).select("model_name").distinct().count()
    n_rows = md.tree_rows(spark, root).where(F.col("u") >= 0.7).count()
    assert out.count() == n_models * n_rows and out.where(F.col("prediction").isNull()).count() == 0


def test_lloyd_matches_numpy_from_given_start(spark, root):
    vec = rc.rounded_kmeans_vectors(spark, root)
    start = K.centre_sets_from_table(spark.read.parquet(os.path.join(root, "centre_sets.parquet")),
                                     target="bank")["km2-a"]
    res = K.lloyd(vec, start, max_iter=3, tol=0.0)
    x, _ = _matrix(vec, "v")
    c = start.copy()
    for _ in range(3):
        nearest = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
        c = np.array([x[nearest == j].mean(0) if (nearest == j).any() else c[j] for j in range(len(c))])
    assert np.allclose(res.centres, c, atol=1e-12)


def test_softmax_fit_matches_numpy_newton(spark, root):
    row = md.logreg_multinomial_job(spark, root).first()
    rows = md.preset_rows(spark, root, "logreg", binary_only=False).toPandas()
    train = rows[rows.u < 0.6]
    x = np.stack(train.x.values)
    y = train.label.values.astype(int)
    k, d = 3, x.shape[1]

    def loss(w):
        s = x @ w.T
        s = s - s.max(1, keepdims=True)
        p = np.exp(s)
        p /= p.sum(1, keepdims=True)
        return -np.mean(np.log(p[np.arange(len(y)), y])), p

    w = np.zeros((k, d))
    for _ in range(60):
        f, p = loss(w)
        g = (((p - np.eye(k)[y]).T @ x) / len(y))[1:].ravel()
        h = np.zeros(((k - 1) * d, (k - 1) * d))
        for a in range(1, k):
            for b in range(1, k):
                c = p[:, a] * ((a == b) - p[:, b])
                h[(a - 1) * d:a * d, (b - 1) * d:b * d] = (x * c[:, None]).T @ x / len(y)
        step = np.linalg.lstsq(h, g, rcond=None)[0].reshape(k - 1, d)
        t = 1.0
        while t > 1e-12:
            trial = w.copy()
            trial[1:] -= t * step
            if loss(trial)[0] <= f:
                break
            t /= 2
        w = trial
    assert row.n_train == len(y)
    assert row.log_loss <= loss(w)[0] * (1 + 1e-4)


def test_tree_importance_is_a_distribution_over_columns(spark, root):
    rows = md.tree_feature_importance_job(spark, root).collect()
    assert sorted(r.column for r in rows) == sorted(set(preset_columns("tree")))
    assert all(r.importance >= 0 for r in rows) and sum(r.importance for r in rows) == pytest.approx(1.0)


def test_shared_passes_match_separate_runs(spark, root):
    vec = rc.rounded_kmeans_vectors(spark, root).cache()
    sets = K.centre_sets_from_table(spark.read.parquet(os.path.join(root, "centre_sets.parquet")), target="bank")
    together = K.lloyd_many(vec, sets, max_iter=1000, tol=1e-4)
    for name, start in sets.items():
        alone = K.lloyd(vec, start, max_iter=1000, tol=1e-4)
        assert together[name].iterations == alone.iterations
        assert np.allclose(together[name].centres, alone.centres, atol=1e-12)
    vec.unpersist()


def test_start_comparison_keeps_the_cheapest_fixed_point(spark, root):
    rows = md.kmeans_start_comparison_job(spark, root).collect()
    assert len(rows) == 5 and sum(r.kept for r in rows) == 1
    kept = [r for r in rows if r.kept][0]
    assert kept.wssse == min(r.wssse for r in rows)
    restarts = md.kmeans_restarts_job(spark, root).first()
    assert restarts.wssse == pytest.approx(kept.wssse, rel=1e-12)
