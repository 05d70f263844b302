"""Outcome-code to class mappings.

Codes compare as exact text: ``"20"`` is *no* and ``"21"`` is *yes*. A padded
code, a decimal form such as ``"20.0"``, another code or a null is not equal to
either, so it lands in the catch-all class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_CODE = "20"
YES_CODE = "21"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_three_way(code) -> Column:
    """0.0 for exactly '20', 1.0 for exactly '21', else 2.0 (null included)."""
    c = _col(code)
    return (F.when(c == F.lit(NO_CODE), F.lit(0.0))
            .when(c == F.lit(YES_CODE), F.lit(1.0))
            .otherwise(F.lit(2.0)))


def label_binary(code) -> Column:
    """0.0 for exactly '20', else 1.0 (null included)."""
    c = _col(code)
    return F.when(c == F.lit(NO_CODE), F.lit(0.0)).otherwise(F.lit(1.0))


def label_for(rule: str, code) -> Column:
    if rule == "three_way":
        return label_three_way(code)
    if rule == "binary":
        return label_binary(code)
    raise ValueError(f"unknown label rule {rule!r}")


def is_binary_code(code) -> Column:
    """True when the code is exactly '20' or '21' (the two-class rows)."""
    c = _col(code)
    return c.isNotNull() & c.isin(NO_CODE, YES_CODE)
