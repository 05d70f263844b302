"""Approximate jobs against exact counts, and the incremental loader's resume and de-duplication rules."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.functions.presets import FEATURE_COLUMNS, distinct_columns
from tessera.plans import records as rc

from table_checks import sf_dir


def _con(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bank_records AS SELECT * FROM read_parquet('{os.path.join(root, 'bank_records.parquet')}')")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_are_within_one_percent_in_rank(spark, sf):
    root = sf_dir(sf)
    con = _con(root)
    for r in rc.approx_feature_quantiles_job(spark, root).collect():
        assert r.column in distinct_columns("tree")
        n, below, at_or_below = con.execute(
            f"SELECT count({r.column}), count(*) FILTER (WHERE {r.column} < ?), count(*) FILTER (WHERE {r.column} <= ?) "
            f"FROM bank_records", [r.value, r.value]).fetchone()
        # some rank r with below < r <= at_or_below must lie within 0.01·n of p·n
        lo, hi = below + 1, at_or_below
        target = r.p * n
        nearest = min(max(target, lo), hi)
        assert at_or_below > below and abs(nearest - target) <= 0.01 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, sf):
    root = sf_dir(sf)
    con = _con(root)
    got = {r.column: r for r in rc.approx_distinct_per_feature_job(spark, root).collect()}
    assert set(got) == set(FEATURE_COLUMNS)
    for c in FEATURE_COLUMNS:
        exact, non_null = con.execute(f"SELECT count(DISTINCT {c}), count({c}) FROM bank_records").fetchone()
        assert got[c].n_non_null == non_null
        assert abs(got[c].n_distinct - exact) <= 0.05 * exact


def _drop(spark, folder, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at"))
    df.coalesce(1).write.parquet(folder)
