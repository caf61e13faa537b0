"""Strict parsing of uploaded text values.

Uploads arrive as text. A value is either null (absent or blank), valid, or bad; a bad value
sends its line to quarantine. All checks are native expressions (regular expressions and
``try_to_date``), so parsing never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laterisk.functions.columns import clean_text, col_

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGRAL_PATTERN = r"^-?[0-9]+(\.0+)?\z"


def parse_date(c: str | Column) -> Column:
    """yyyy-MM-dd naming a real calendar day, else null."""
    t = clean_text(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def date_is_bad(c: str | Column) -> Column:
    t = clean_text(c)
    return t.isNotNull() & parse_date(c).isNull()


def parse_integral(c: str | Column) -> Column:
    """A number with an integral value ("12.0" gives 12) as bigint, else null."""
    t = clean_text(c)
    return F.when(t.rlike(INTEGRAL_PATTERN), F.regexp_extract(t, r"^(-?[0-9]+)", 1).try_cast("long"))


def integral_is_bad(c: str | Column) -> Column:
    t = clean_text(c)
    return t.isNotNull() & parse_integral(c).isNull()


def parse_number(c: str | Column) -> Column:
    t = clean_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def number_is_bad(c: str | Column) -> Column:
    t = clean_text(c)
    return t.isNotNull() & parse_number(c).isNull()


# Columns checked for parse errors, in the order that names a line's reason.
PARSE_CHECKS = [
    ("ship_date", date_is_bad),
    ("expected_delivery_date", date_is_bad),
    ("actual_delivery_date", date_is_bad),
    ("quantity", integral_is_bad),
    ("shipping_cost_ngn", number_is_bad),
]


def first_bad_column() -> Column:
    """Name of the first column whose value cannot be parsed, null when the line is good."""
    expr = F.lit(None).cast("string")
    for name, bad in reversed(PARSE_CHECKS):
        expr = F.when(bad(name), F.lit(name)).otherwise(expr)
    return expr


def first_bad_value() -> Column:
    expr = F.lit(None).cast("string")
    for name, bad in reversed(PARSE_CHECKS):
        expr = F.when(bad(name), col_(name)).otherwise(expr)
    return expr
