"""Reference SQL for jobs whose result can be stated exactly.

Each statement is a ``.sql`` file in ``tessera/plans/sql`` beside the job code,
named for what it computes. It runs on DuckDB over the same tables,
registered as views under their table names; the test suite compares each
Spark job with its statement.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "tessera.plans.sql"


def read_sql(name: str, package: str = SQL_PACKAGE) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
