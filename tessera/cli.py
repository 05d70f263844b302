"""Command-line entry for the landed-line workflows.

    python -m tessera.cli svm --lines-table /data/tables --out /data/runs/svm-2026-06
    python -m tessera.cli tree --lines-text /landing/inbound --out /data/runs/tree --overwrite

The input is either a folder of Parquet tables holding ``bank_lines.parquet``
(``--lines-table``) or a folder of landed headerless CSV files
(``--lines-text``). Every workflow writes its outputs (quarantine, model,
rules, confusion matrix, scaled lines, centres) under ``--out``; the one-row
(or per-cluster) summary is written to ``<out>/summary`` and printed.
"""

from __future__ import annotations

import argparse

from tessera.plans import lines as ln
from tessera.plans import workflows as wf
from tessera.session import build_session
from tessera.sources.tables import landed_lines, save_mode
from tessera.sources.text import read_landed_text

WORKFLOWS = {
    "svm": lambda spark, lines, out, overwrite: wf.svm_workflow(spark, lines, out, overwrite=overwrite),
    "tree": lambda spark, lines, out, overwrite: wf.tree_workflow(spark, lines, out, overwrite=overwrite),
    "logreg": lambda spark, lines, out, overwrite: wf.logreg_workflow(spark, lines, out, overwrite=overwrite),
    "kmeans": lambda spark, lines, out, overwrite: wf.kmeans_workflow(spark, lines, out, overwrite=overwrite),
    "load": lambda spark, lines, out, overwrite: ln.load_lines(lines, out, overwrite=overwrite),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("workflow", choices=sorted(WORKFLOWS))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines-table", help="folder holding bank_lines.parquet")
    source.add_argument("--lines-text", help="folder of landed headerless CSV files")
    parser.add_argument("--out", required=True, help="output folder for this run")
    parser.add_argument("--overwrite", action="store_true", help="replace an earlier run's outputs in the output folder")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    lines = (landed_lines(spark, args.lines_table) if args.lines_table
             else read_landed_text(spark, args.lines_text))
    summary = WORKFLOWS[args.workflow](spark, lines, args.out.rstrip("/"), args.overwrite)
    if args.workflow != "load":
        summary.coalesce(1).write.mode(save_mode(args.overwrite)).json(f"{args.out.rstrip('/')}/summary")
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
