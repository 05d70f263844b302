"""Physical plans: column pruning and filter pushdown at the scan, no Python evaluation in column jobs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tessera.operators import kmeans as K
from tessera.plans import evaluation as ev
from tessera.plans import records as rc
from tessera.plans import scoring as sc
from tessera.sources import lines as L
from tessera.sources.tables import landed_lines

from table_checks import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [rc.label_three_way_job, rc.labeled_points_job, rc.split_counts_job,
                                 rc.minmax_scale_job, rc.format_scaled_job, sc.svm_predict_job,
                                 sc.logreg_predict_job, sc.kmeans_assign_job, ev.confusion_matrix_job,
                                 ev.model_evaluation_report_job])
def test_column_jobs_stay_in_the_jvm(spark, job):
    text = plan_text(job(spark, sf_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_label_job_reads_only_two_columns(spark):
    text = plan_text(rc.label_three_way_job(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<row_id:bigint,label_code:string>" in text


def test_scoring_pushes_null_filters_into_the_scan(spark):
    text = plan_text(sc.svm_predict_job(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(c0)" in text


def test_distances_are_computed_before_rows_are_exploded(spark):
    vec = spark.createDataFrame([(1, [0.0, 1.0])], "row_id int, v array<double>")
    text = plan_text(K.assign_all_sets(vec, {"a": np.eye(2), "b": np.ones((1, 2))}))
    explode = next(line for line in text.splitlines() if "Generate explode" in line)
    assert " * " in text and " * " not in explode


def test_nearest_centre_code_is_small_enough_to_be_compiled(spark, capsys):
    # the JVM interprets methods of more than 8000 bytes instead of compiling them
    vec = spark.createDataFrame([(1, [0.0] * 16)], "row_id int, v array<double>")
    sets = {"a": np.arange(80.0).reshape(5, 16), "b": np.arange(80.0).reshape(5, 16) / 2}
    K.assign_all_sets(vec, sets).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)]
    assert sizes and all(0 < n <= 8000 for n in sizes)


def test_kmeans_cost_is_compiled_and_sums_complete_records(spark, tmp_path, capsys):
    # a repeated row_id counts each time; a record without c0 is left out; c6 is not used; c19 is constant
    rows = [(1, 0.0), (2, 4.0), (2, 4.0), (3, 2.0), (4, 2.0)]
    spark.createDataFrame(
        [(i, None if i == 3 else x, *[x] * 5, None if i == 4 else x, *[x] * 12, 7.0, None) for i, x in rows],
        ", ".join(["row_id bigint", *[f"c{i} double" for i in range(20)], "label_code string"]),
    ).write.parquet(f"{tmp_path}/all/bank_records.parquet")
    spark.read.parquet(f"{tmp_path}/all/bank_records.parquet").where("c0 is null") \
        .write.parquet(f"{tmp_path}/none/bank_records.parquet")
    sets = {"five": [0.0] * 5, "two": [0.0, 1.0]}
    centres = [(name, "bank", j, i, v) for name, values in sets.items() for j, v in enumerate(values)
               for i in range(16)]
    for folder in ("all", "none"):
        spark.createDataFrame(centres, "set_name string, target string, cluster int, feature_index int, value double") \
            .write.parquet(f"{tmp_path}/{folder}/centre_sets.parquet")

    got = {r.set_name: (r.n_rows, r.sum_distance, r.wssse)
           for r in sc.kmeans_cost_job(spark, f"{tmp_path}/all").collect()}
    assert got["two"] == pytest.approx((4, 3 * 0.5 + 2.0, 3 * 0.25 + 4.0))
    assert got["five"] == pytest.approx((4, 0.5 + 2 * 15.25 ** 0.5 + 2.0, 0.25 + 2 * 15.25 + 4.0))
    assert sc.kmeans_cost_job(spark, f"{tmp_path}/none").collect() == []

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        sc.kmeans_cost_job(spark, f"{tmp_path}/all").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)]
    assert sizes and all(0 < n <= 8000 for n in sizes)


def test_landed_line_parse_has_one_shuffle(spark):
    text = plan_text(L.parsed_lines(landed_lines(spark, sf_dir("sf0.001"))))
    assert text.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in text and "SortAggregate" not in text
