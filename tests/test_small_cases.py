"""Small exact cases built in the test: labels, numbers, scaling, splits, metrics, solvers and k-means."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.labels import label_binary, label_three_way
from tessera.functions.numbers import parse_number
from tessera.functions.split import split_u
from tessera.functions.vectors import round_half_up_2
from tessera.operators import evaluation as E
from tessera.operators import kmeans as K
from tessera.operators import linear as LIN
from tessera.operators import prepare as P
from tessera.operators import tree as TR
from tessera.sources import lines as L


def test_label_mappings_compare_exact_text(spark):
    codes = ["20", "21", "22", "20.0", "", " 20", "21 ", '"20"', "yes", None]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    rows = df.select(label_three_way("code").alias("l3"), label_binary("code").alias("l2")).collect()
    assert [r.l3 for r in rows] == [0.0, 1.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0]
    assert [r.l2 for r in rows] == [0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]


@pytest.mark.parametrize("text,value", [
    ("12", 12.0), ("  7 ", 7.0), ("\t-3.5\t", -3.5), ("+.5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
    ("2E-2", 0.02), ("007", 7.0),
    ("", None), (" ", None), ("NA", None), ("unknown", None), ("NaN", None), ("Infinity", None),
    ("１２", None), ("−1", None), ("﻿1", None), ("1.2.3", None), ("e5", None), (".", None),
    ("1e", None), ("--1", None), ("20\r", None), ("0x1p3", None), ("1d", None), ("1,0", None),
])
def test_strict_number_parsing(spark, text, value):
    # odd field texts made up for the test: padded, full-width, Unicode minus, byte-order mark, hex
    got = spark.createDataFrame([(text,)], "f string").select(parse_number(F.col("f")).alias("v")).first().v
    assert got == value


def test_fields_of_a_line_are_parsed_by_the_same_rule(spark):
    # field texts made up for the test; the first line holds plain numbers only
    lines = [["1", " 2\t", "-.5", "1e3", "", "1.2.3", "e5", "--1"], ["1", "1d", "0x1p3", "NaN", "2\r", "Infinity", "１", "7"]]
    df = L.with_fields(spark.createDataFrame([(",".join(x + ["0"] * 12 + ["20\r"]),) for x in lines], "value string"))
    assert [r.numbers[:8] for r in df.collect()] == [[1.0, 2.0, -0.5, 1000.0, None, None, None, None],
                                                     [1.0, None, None, None, None, None, None, 7.0]]
    assert [r.v for r in df.select(L.valid_for([0, 7]).alias("v")).collect()] == [False, True]


def test_split_fields_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), (",",)], "value string")
    rows = L.with_fields(df).select("n_fields").collect()
    assert [r.n_fields for r in rows] == [4, 1, 2]


def test_split_u_matches_known_numerators(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "row_id long")
    got = [r.u for r in df.select(split_u("row_id").alias("u")).orderBy("row_id").collect()]
    assert got == [2899877078 / 2 ** 32, 1058597043 / 2 ** 32, 2641194702 / 2 ** 32]


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.u for r in df.select("row_id", split_u("row_id").alias("u")).collect()}
    b = {r.row_id: r.u for r in df.repartition(7).select("row_id", split_u("row_id").alias("u")).collect()}
    assert a == b
    assign = P.train_test_assignments(df)
    per_row = assign.groupBy("row_id").agg(F.collect_set(F.struct("fraction", "split")).alias("s")).collect()
    for r in per_row:
        s = {x.fraction: x.split for x in r.s}
        # a row training at a smaller fraction trains at every larger one
        assert not (s[0.5] == "train" and s[0.6] == "test") and not (s[0.6] == "train" and s[0.7] == "test")


def test_minmax_scaling_and_constant_column(spark):
    df = spark.createDataFrame([(10.0, 7.0), (20.0, 7.0), (40.0, 7.0)], "a double, b double")
    out = P.minmax_scaled(df, ["a", "b"]).select("scaled").collect()
    assert [r.scaled[0] for r in out] == [0.0, pytest.approx(1 / 3), 1.0]
    assert [r.scaled[1] for r in out] == [0.5, 0.5, 0.5]
    rounded = P.minmax_scaled(df, ["a"], rounded=True).select("scaled").collect()
    assert [r.scaled[0] for r in rounded] == [0.0, 0.33, 1.0]


def test_half_way_rounding_goes_up(spark):
    v = spark.createDataFrame([(0.125,)], "v double").select(round_half_up_2(F.col("v")).alias("r")).first().r
    assert v == 0.13


def _pairs(spark, cells):
    rows = [(float(t), float(p)) for (t, p), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label double, prediction double").withColumn("m", F.lit("m"))


def test_three_class_confusion_matrix(spark):
    cells = {(0, 0): 15, (1, 1): 21, (1, 2): 1, (2, 1): 1, (2, 2): 14}
    pairs = _pairs(spark, cells)
    acc = E.accuracy_by(pairs, ["m"]).first()
    assert acc.n_rows == 52 and acc.accuracy == pytest.approx(50 / 52)
    micro = E.micro_metrics(pairs, ["m"]).first()
    assert micro.precision == pytest.approx(50 / 52) and micro.recall == pytest.approx(50 / 52)
    cm = {(r.label, r.prediction): r.n for r in E.confusion_matrix(pairs, ["m"]).collect()}
    assert len(cm) == 9 and cm[(0.0, 1.0)] == 0 and cm[(1.0, 2.0)] == 1 and sum(cm.values()) == 52
    per = {r["class"]: r for r in E.per_class_metrics(pairs, ["m"]).collect()}
    assert per[1.0].precision == pytest.approx(21 / 22) and per[2.0].recall == pytest.approx(14 / 15)


def test_asymmetric_confusion_keeps_axes(spark):
    pairs = _pairs(spark, {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 4})
    assert E.accuracy_by(pairs, ["m"]).first().accuracy == pytest.approx(0.7)
    per = {r["class"]: r for r in E.per_class_metrics(pairs, ["m"]).collect()}
    assert per[0.0].precision == pytest.approx(3 / 5) and per[0.0].recall == pytest.approx(3 / 4)
    cm = {(r.label, r.prediction): r.n for r in E.confusion_matrix(pairs, ["m"]).collect()}
    assert cm[(0.0, 1.0)] == 1 and cm[(1.0, 0.0)] == 2


def _svm_points(spark):
    rows = [([2.0, 1.0], 1.0), ([1.0, 2.0], 1.0), ([-1.0, -2.0], 0.0), ([-2.0, -1.0], 0.0)]
    return spark.createDataFrame(rows, "x array<double>, label double")


def test_svm_gradient_descent_steps(spark):
    steps = LIN.svm_gradient_descent(_svm_points(spark), "x", "label", 2, steps=3, step_size=1.0, reg=1.0)
    assert steps[0]["weights"] == pytest.approx([1.5, 1.5])
    assert steps[1]["weights"] == pytest.approx([0.439339828, 0.439339828])
    assert steps[2]["weights"] == pytest.approx([0.185686860, 0.185686860])
    assert steps[0]["n_active"] == 4


def test_zero_margin_predicts_class_zero(spark):
    df = spark.createDataFrame([([2.0, 2.0],)], "x array<double>")
    model = LIN.LinearModel("svm", [1.0, -1.0], ["a", "b"])
    assert model.transform(df, "x").first().prediction == 0.0
    p = df.select(LIN.class_from_probability(LIN.sigmoid(LIN.margin_of_array("x", [1.0, -1.0]))).alias("p"))
    assert p.first().p == 0.0


def test_tree_depth_one_split(spark):
    df = spark.createDataFrame([([float(v)], float(lab)) for v, lab in [(1, 0), (2, 0), (3, 1), (4, 1)]],
                               "x array<double>, label double")
    model = TR.fit_tree(df, "x", "label", max_depth=13)
    assert model.depth == 1 and model.numNodes == 3
    split = model._call_java("rootNode").split()
    assert 2.0 <= split.threshold() < 3.0


def test_kmeans_small_case_from_any_start(spark):
    pts = [[0.0, 0.0], [6.0, 8.0], [100.0, 100.0], [106.0, 108.0]]
    vec = spark.createDataFrame([(p,) for p in pts], "v array<double>")
    for start in ([pts[0], pts[1]], [pts[1], pts[3]], [pts[2], pts[0]]):
        res = K.lloyd(vec, np.array(start), max_iter=100, tol=1e-4)
        centres = K.renumber(res.centres)
        assert centres.tolist() == [[3.0, 4.0], [103.0, 104.0]]
        step = K.lloyd_step(vec, centres)
        assert step.sum_distance == pytest.approx(20.0) and step.wssse == pytest.approx(100.0)


def test_kmeans_distance_tie_goes_to_lower_cluster(spark):
    vec = spark.createDataFrame([([1.0, 0.0],)], "v array<double>")
    centres = np.array([[0.0, 0.0], [2.0, 0.0]])
    assert K.assign(vec, centres).first().cluster == 0
    assert K.lloyd_step(vec, centres).counts.tolist() == [1, 0]


def test_kmeans_sets_assign_repeated_missing_and_odd_values(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [5.0, 4.0]), (3, [None, 0.0]), (4, None), (5, [nan, 0.0])]
    vec = spark.createDataFrame(rows, "row_id int, v array<double>")
    sets = {"one": np.array([[1.0, 1.0]]), "two": np.array([[0.0, 0.0], [2.0, 0.0], [5.0, 1.0]])}
    out = K.assign_all_sets(vec, sets)
    got = sorted(str((r.set_name, r.row_id, r.cluster, r.dist2, r.distance)) for r in out.collect())
    assert got == sorted(str(r) for r in [
        ("one", 1, 0, 1.0, 1.0), ("one", 1, 0, 1.0, 1.0), ("one", None, 0, 25.0, 5.0),
        ("one", 3, 0, None, None), ("one", 4, 0, None, None), ("one", 5, 0, nan, nan),
        ("two", 1, 0, 1.0, 1.0), ("two", 1, 0, 1.0, 1.0), ("two", None, 2, 9.0, 3.0),
        ("two", 3, 0, None, None), ("two", 4, 0, None, None), ("two", 5, 0, nan, nan)])
    assert K.assign_all_sets(vec.where("row_id > 5"), sets).count() == 0


def test_kmeans_empty_cluster_keeps_its_centre(spark):
    vec = spark.createDataFrame([([0.0],), ([1.0],)], "v array<double>")
    res = K.lloyd(vec, np.array([[0.5], [100.0]]), max_iter=5)
    assert res.centres[1, 0] == 100.0


def test_random_start_picks_distinct_vectors(spark):
    # many copies of one vector and a few others
    rows = [([1.0, 1.0],)] * 50 + [([2.0, 2.0],), ([3.0, 3.0],)]
    vec = spark.createDataFrame(rows, "v array<double>")
    start = K.random_start(vec, 3, seed=5)
    assert len({tuple(c) for c in start}) == 3
    with pytest.raises(ValueError):
        K.random_start(vec, 4, seed=5)


def test_bad_lines_are_quarantined_not_parsed(spark):
    # landed lines made up for the test: a header, a short line, a blank line, a copy and a long junk line
    good = ",".join(str(i) for i in range(20)) + ",21"
    rows = [("f.csv", 1, "c0,c1", "2026-01-01 00:00:00"), ("f.csv", 2, good, "2026-01-01 00:00:00"),
            ("f.csv", 2, good, "2026-01-01 00:00:00"), ("f.csv", 3, " \t\r", "2026-01-01 00:00:00"),
            ("f.csv", 4, "x," * 30, "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at"))
    recs = L.parse_records(df).collect()
    assert sorted(r.line_no for r in recs) == [2, 4]
    rec2 = [r for r in recs if r.line_no == 2][0]
    assert rec2.c19 == 19.0 and rec2.label_code == "21"
    quarantine = {r.line_no: r.reason for r in L.quarantine_lines(df).collect()}
    assert quarantine == {1: "short", 3: "blank"}
    summary = L.summary_by_file(df).first()
    assert (summary.n_rows, summary.n_lines, summary.n_short, summary.n_valid_svm) == (5, 4, 2, 1)


def test_utc_truncation_ignores_the_session_zone(spark):
    from tessera.functions.times import utc_hour, utc_month
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1767225600 + 5 * 3600 + 1234,)], "s long").select(
            F.timestamp_seconds("s").alias("t"))
        row = df.select(F.unix_seconds(utc_hour("t")).alias("h"), F.unix_seconds(utc_month(spark, "t")).alias("m")).first()
        assert row.h == 1767225600 + 5 * 3600  # 2026-01-01 05:00 UTC
        assert row.m == 1767225600  # 2026-01-01 00:00 UTC
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_partial_sums_do_not_depend_on_the_partition_count(spark):
    from tessera.operators import partials

    df = spark.range(0, 3000, numPartitions=300).select(F.array(F.col("id").cast("double"),
                                                                F.lit(1.0)).alias("x"))

    def per_batch(batch):
        x = partials.stack_vectors(batch, "x", 2)
        return np.array([x[:, 0].sum(), x[:, 1].sum(), (x[:, 0] ** 2).sum()])

    expected = [sum(range(3000)), 3000.0, sum(i * i for i in range(3000))]
    for parts in (df, df.coalesce(4), df.coalesce(1)):
        assert partials.sum_partials(parts, per_batch, 3).tolist() == pytest.approx(expected)
    assert partials.sum_partials(df.where("x[1] < 0"), per_batch, 3).tolist() == [0.0, 0.0, 0.0]


def test_collect_bounded_refuses_large_tables(spark):
    from tessera.operators.partials import collect_bounded

    assert len(collect_bounded(spark.range(5), 5, "five rows")) == 5
    with pytest.raises(ValueError):
        collect_bounded(spark.range(6), 5, "six rows")
