"""Outputs of runs: replaced only when asked, empty tables, and the round trip through text."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.plans import records as rc

LINE_SCHEMA = "file_name string, line_no bigint, value string, loaded_at timestamp"


def test_records_survive_text_files(spark, tmp_path):
    values = [0.1, -1e-300, 1.7976931348623157e308, None, float("nan"), float("inf"), 3.0]
    rows = [(i, *([v] * 20), code) for i, (v, code) in enumerate(zip(values, ["20", " 21", None, "", "a b", "x", "1,2"]))]
    schema = "row_id bigint, " + ", ".join(f"c{i} double" for i in range(20)) + ", label_code string"
    got = {r["row_id"]: r for r in rc.records_through_text(spark.createDataFrame(rows, schema), str(tmp_path)).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5]
    assert [got[i]["c7"] for i in range(6)] == [0.1, -1e-300, 1.7976931348623157e308, None, None, None]
    assert [got[i]["label_code"] for i in range(6)] == ["20", " 21", "", "", "a b", "x"]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1
