"""Strict number parsing for landed text fields.

A field is a number when, after removing surrounding ASCII spaces and tabs,
it is an optional sign, ASCII digits with at most one decimal point and at
least one digit, and an optional exponent. Anything else (empty, ``NaN``,
``Infinity``, full-width digits, the Unicode minus, a byte-order mark) is not
a number and parses to null. The check is built from JVM string functions
and a cast, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rule as a regular expression, for documentation and for engines without try_cast.
NUMBER_PATTERN = r"^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$"

# Characters a number may hold once spaces and tabs around it are removed.
NUMBER_CHARACTERS = "0123456789+-.eE"


def parse_number(field: Column) -> Column:
    """The field's value as a double, or null when it is not a number.

    The text without surrounding spaces and tabs must cast to a double, and
    hold only digits, signs, a point and exponent letters. With letters and
    other white space excluded, Java's decimal parser accepts exactly the
    rule above; the characters it would otherwise take as hex, type
    suffixes, NaN, Infinity or padding are already ruled out. The trimmed
    text and the cast are computed once per field, and the cheap cast
    rejects most junk before the character check runs.
    """
    t = F.btrim(field, F.lit(" \t"))
    value = t.try_cast("double")
    return F.when(value.isNotNull() & (F.translate(t, NUMBER_CHARACTERS, "") == F.lit("")), value)


def is_number(field: Column) -> Column:
    """True when the text field holds a number by the rule above (false for null)."""
    return parse_number(field).isNotNull()
