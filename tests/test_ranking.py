"""Global ranks and running sums against brute force, on small made-up rows."""

from __future__ import annotations

import random

import pytest

from tessera.operators.running import running_sums
from tessera.plans import ranking


def test_running_sums_match_a_plain_loop(spark):
    rng = random.Random(1)
    rows = [(k, i, rng.randint(0, 5)) for k in "ab" for i in range(400 if k == "a" else 3)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, at long, v long").repartition(7)
    got = {(r["k"], r["at"]): r["upto"] for r in running_sums(df, ["k"], ["at"], "v").collect()}
    assert got == {(k, i): sum(v for q, j, v in rows if q == k and j <= i) for k, i, _ in rows}
    assert running_sums(df.limit(0), ["k"], ["at"], "v").count() == 0


@pytest.fixture(scope="module")
def margins(spark):
    rng = random.Random(2)
    rows = [("m", "logreg", i, int(rng.random() < 0.3), float(rng.randint(-4, 4))) for i in range(157)]
    rows += [("no yes", "logreg", i, 0, 0.5) for i in range(3)]
    return rows, spark.createDataFrame(rows, "model_name string, kind string, row_id long, yes long, margin double")


def test_roc_area_counts_all_pairs(margins):
    rows, df = margins
    got = {r["model_name"]: r for r in ranking.area_under_roc(df).collect()}
    yes, no = ([r[4] for r in rows if r[0] == "m" and r[3] == y] for y in (1, 0))
    assert got["m"]["auc"] == pytest.approx(sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no))
    assert (got["no yes"]["n_yes"], got["no yes"]["n_no"], got["no yes"]["auc"]) == (0, 3, None)
    scaled = ranking.area_under_roc(df.withColumn("margin", df["margin"] * 3)).where("auc is not null").first()
    assert scaled["auc"] == got["m"]["auc"]


def test_gains_follow_the_global_ranks(margins):
    rows, df = margins
    got = {(r["model_name"], r["tenth"]): r for r in ranking.gains(df).collect()}
    ranked = sorted((r for r in rows if r[0] == "m"), key=lambda r: (-r[4], r[2]))
    n, reached = len(ranked), 0
    total = sum(r[3] for r in ranked)
    for tenth in range(1, 11):
        part = [r for i, r in enumerate(ranked, 1) if -(-10 * i // n) == tenth]
        reached += sum(r[3] for r in part)
        r = got["m", tenth]
        assert (r["n_rows"], r["n_yes"]) == (len(part), sum(x[3] for x in part))
        assert r["cum_yes_share"] == pytest.approx(reached / total) and r["lift"] == pytest.approx(r["yes_rate"] * n / total)
    assert sorted(t for m, t in got if m == "no yes") == [4, 7, 10] and got["no yes", 10]["lift"] is None


def test_drift_is_the_greatest_gap_between_distributions(spark):
    rng = random.Random(3)
    line = lambda top: [rng.choice([None, float(rng.randint(0, top))]) for _ in range(18)]
    now = [("2026-01-01", *line(6), 1.0, None) for _ in range(40)] + [("2026-02-01", *line(9), 5.0, None) for _ in range(7)]
    old = [(*line(7), 1.0, 2.0) for _ in range(60)]
    names = ", ".join(f"{c} double" for c in ranking.COLUMNS)
    got = ranking.distribution_drift(spark.createDataFrame(now, f"month string, {names}"), spark.createDataFrame(old, names)).collect()
    assert len(got) == 40
    for r in got:
        c = int(r["column"][1:])
        lines = [x[c + 1] for x in now if x[0] == r["month"]]
        a, b = [v for v in lines if v is not None], [x[c] for x in old if x[c] is not None]
        share = lambda s, v: sum(x <= v for x in s) / len(s)
        ks = max(abs(share(a, v) - share(b, v)) for v in a + b) if a and b else None
        assert (r["n_lines"], r["n_missing"]) == (len(lines), len(lines) - len(a)) and r["ks"] == pytest.approx(ks)
