"""Backtests, cross-validation, the number of clusters and the training table, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tessera.functions.presets import FEATURE_COLUMNS, field_positions
from tessera.operators.silhouette import silhouettes
from tessera.plans import selection

LINES = "file_name string, line_no bigint, value string, loaded_at timestamp"


def plain_logistic(x: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, float]:
    """Undamped Newton from zero, which converges on these well-mixed rows."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(s * (x @ w)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (p * s))
    return w, float(np.logaddexp(0, -s * (x @ w)).mean())


def test_backtest_equals_separate_fits(spark):
    rng = np.random.default_rng(1)
    width = len(field_positions("logreg"))
    months = rng.choice([24312, 24313, 24315], 600)  # January, February and April 2026
    x = rng.normal(size=(600, width))
    label = (x[:, 0] + rng.normal(scale=2, size=600) > 0).astype(float)
    label[months == 24312] = 1.0  # the first model would see one class only
    rows = [(int(m), float(y), v.tolist()) for m, y, v in zip(months, label, x)]
    df = spark.createDataFrame(rows, "month_no int, label double, x array<double>").repartition(5)
    february, april = selection.backtest_by_month(df)
    assert february == (dt.date(2026, 2, 1), int((months == 24312).sum()), int((months == 24313).sum()), None, None, None)
    train, s = months < 24315, 2 * label - 1
    w, loss = plain_logistic(x[train], s[train])
    margin = x[~train] @ w
    assert april[:3] == (dt.date(2026, 4, 1), int(train.sum()), int((~train).sum()))
    assert april[3] == pytest.approx(loss, rel=1e-6)
    assert april[4] == pytest.approx(np.logaddexp(0, -s[~train] * margin).mean(), rel=1e-4)
    assert april[5] == pytest.approx(((margin > 0) == (label[~train] == 1)).mean())
    assert selection.backtest_by_month(df.where("month_no = 24312")) == []


def test_backtest_lines_count_once_and_skip_unusable_ones(spark):
    good = ",".join(["1"] * 20 + ["21"])
    at = dt.datetime(2026, 3, 31, 23, 59, tzinfo=dt.timezone.utc)
    rows = [("a", 1, good, at), ("a", 1, good, at), ("a", 2, good.replace("1,", "x,", 1), at), ("a", 3, good + "\r", at), ("a", 4, "1,2", at),
            ("b", 1, "1,1,1,1,1,1,NA" + good[13:], at)]  # logistic regression does not read field 6
    got = selection.monthly_examples(spark.createDataFrame(rows, LINES)).collect()
    assert [(r["month_no"], r["label"]) for r in got] == [(2026 * 12 + 2, 1.0)] * 2


def test_every_record_is_predicted_once_per_model_without_being_seen(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 20))
    yes = x[:, 0] + x[:, 1] + rng.normal(scale=1.0, size=400) > 0
    rows = [(i, *map(float, v), "21" if y else "20") for i, (v, y) in enumerate(zip(x, yes))]
    rows += [(900, *[None] * 20, "20"), (901, *[1.0] * 20, "22")]
    schema = "row_id long, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", label_code string"
    got = selection.held_out_predictions(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    table = got.toPandas()
    assert len(table) == 3 * 400 and not table.duplicated(["model_name", "row_id"]).any()
    fold = table.drop_duplicates("row_id").set_index("row_id")["fold"].reindex(range(400)).to_numpy()
    said = table[table.model_name == "logreg"].set_index("row_id")["prediction"].reindex(range(400)).to_numpy()
    used = x[:, field_positions("logreg")]
    for f in range(5):
        w, _ = plain_logistic(used[fold != f], np.where(yes[fold != f], 1.0, -1.0))
        assert ((used[fold == f] @ w > 0) == (said[fold == f] == 1)).all()
    for r in selection.prediction_counts(got).collect():
        own = table[table.model_name == r["model_name"]]
        assert r["n_rows"] == 400 and r["tp"] + r["fn"] == yes.sum()
        assert r["accuracy"] == pytest.approx((own.label == own.prediction).mean()) and r["accuracy"] > 0.65


def test_silhouette_equals_all_pairs(spark):
    rng = random.Random(3)
    points = [[rng.randint(0, 9) / 10, rng.randint(0, 9) / 10] for _ in range(80)] + [[5.0, 5.0]]
    centres = {2: np.array([[0.2, 0.2], [0.8, 0.8]]), 3: np.array([[0.2, 0.2], [0.8, 0.8], [5.0, 5.0]])}
    got = silhouettes(spark.createDataFrame([(p,) for p in points], "v array<double>").repartition(4), centres)
    x = np.array(points)
    pairs = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    for k, c in centres.items():
        d2 = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        own = d2.argmin(axis=1)
        scores = []
        for i in range(len(x)):
            others = (own == own[i]) & (np.arange(len(x)) != i)
            a = pairs[i, others].mean() if others.any() else None
            b = min(pairs[i, own == j].mean() for j in set(own) - {own[i]})
            scores.append(0.0 if a is None or a == b else (b - a) / max(a, b))
        assert got[k] == pytest.approx((d2.min(axis=1).sum(), np.mean(scores)))


def test_number_of_clusters_is_found(spark):
    rng = random.Random(4)
    groups = [(0, 0), (10, 0), (0, 10)]
    points = [([x + rng.random(), y + rng.random()],) for x, y in groups for _ in range(40)]
    got = selection.compare_cluster_numbers(spark.createDataFrame(points, "v array<double>"), most=4)
    assert [r[0] for r in got] == [2, 3, 4] and sum(r[4] for r in got) == 1
    assert all(r[1] == sorted(r[1]) for r in got)
    few = spark.createDataFrame([([1.0],)] * 3 + [([2.0],)], "v array<double>")
    assert selection.compare_cluster_numbers(few) == [(2, [[1.0], [2.0]], 0.0, 0.75, True)]
    assert selection.compare_cluster_numbers(few.limit(0)) == []
