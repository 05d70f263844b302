"""Reading headerless text files as landed lines: exact line numbers, kept carriage returns and marks."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tessera.sources import lines as L
from tessera.sources.text import read_landed_text


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(text)


def test_lines_keep_their_numbers_and_carriage_returns(spark):
    root = tempfile.mkdtemp(prefix="tessera-text-")
    # files made up for the test: a header and CRLF endings, a byte-order mark, blank lines, a subfolder
    _write(root, "a.csv", "h1,h2\r\n1,2\r\n\r\n3,4\r\n")
    _write(root, "sub/b.csv", "﻿x,y\n\n  \nlast")
    rows = {(r.file_name, r.line_no): r.value for r in read_landed_text(spark, root).collect()}
    # the line reader drops the byte-order mark at the start of a file
    assert rows == {("a.csv", 1): "h1,h2\r", ("a.csv", 2): "1,2\r", ("a.csv", 3): "\r", ("a.csv", 4): "3,4\r",
                    ("sub/b.csv", 1): "x,y", ("sub/b.csv", 2): "", ("sub/b.csv", 3): "  ",
                    ("sub/b.csv", 4): "last"}


def test_line_numbers_across_many_blocks(spark):
    root = tempfile.mkdtemp(prefix="tessera-text-")
    _write(root, "big.csv", "".join(f"{i},{i * 2}\n" for i in range(1, 100001)))
    _write(root, "small.csv", "1,a\n2,b\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_landed_text(spark, root)
        blocks = spark.read.text(root).select("_metadata.file_block_start").distinct().count()
        assert blocks > 10
        wrong = df.where(F.split("value", ",")[0].cast("long") != F.col("line_no")).count()
        assert wrong == 0 and df.count() == 100002
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_text_lines_feed_the_parser(spark):
    root = tempfile.mkdtemp(prefix="tessera-text-")
    good = ",".join(str(i) for i in range(20))
    _write(root, "in.csv", f"{good},21\n{good},20\r\nshort,line\n")
    parsed = {r.line_no: r.label_code for r in L.parse_records(read_landed_text(spark, root)).collect()}
    assert parsed == {1: "21", 2: "20\r"}


def test_cli_runs_a_workflow_from_text_files(spark):
    import json

    from tessera.cli import main

    root = tempfile.mkdtemp(prefix="tessera-cli-")
    # landed lines made up for the test: two files, a header, a short line and a carriage return
    rows = []
    for i in range(200):
        label = "21" if (i * 7) % 5 < 2 else "20"
        rows.append(",".join(str((i * (j + 3)) % 17) for j in range(20)) + "," + label)
    _write(root, "in/a.csv", "h,h\n" + "\n".join(rows[:120]) + "\n")
    _write(root, "in/b.csv", "\r\n".join(rows[120:]) + "\r\nshort\n")
    out = os.path.join(root, "run")
    main(["kmeans", "--lines-text", os.path.join(root, "in"), "--out", out])
    summary = [json.loads(line) for name in os.listdir(os.path.join(out, "summary")) if name.endswith(".json")
               for line in open(os.path.join(out, "summary", name))]
    assert sum(r["n_rows"] for r in summary) == 200
    assert os.path.isdir(os.path.join(out, "centres")) and os.path.isdir(os.path.join(out, "quarantine"))
