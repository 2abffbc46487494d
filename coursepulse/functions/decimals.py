"""Decimal-comma repair and strict text-to-REAL conversion.

The portal writes its running means with a decimal comma ('12,50').  Repair
turns every comma into a point; conversion then accepts only plain decimal
numbers that fit a 32-bit float and stops the whole job on anything else, the
way a typed column change in the portal database would.  Spark's own cast is
more lenient (it takes '1.5f', maps '1e50' to infinity), so the text is checked
against a pattern first and the failure is raised from inside the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A decimal number whose digits are all zero; any other number that becomes
# 0.0 as a float has underflowed the float range.
ZERO_PATTERN = r"^[+-]?0+(\.0+)?([eE][+-]?[0-9]+)?\z"


# The largest finite 32-bit float.
FLOAT_MAX = 3.4028234663852886e38


def _converts(trimmed: Column, as_float: Column) -> Column:
    """Plain decimal text whose float is finite, and zero only if written as zero.

    Kept to one range comparison, with the zero pattern tested only for a
    zero result, so the generated code for five columns stays small enough
    for the JIT compiler.
    """
    return (
        trimmed.rlike(DECIMAL_PATTERN)
        & (F.abs(as_float) <= F.lit(FLOAT_MAX))
        & ((as_float != F.lit(0.0)) | trimmed.rlike(ZERO_PATTERN))
    )


def repair_decimal_comma(col: Column) -> Column:
    """Replace every ',' with '.'; NULL stays NULL, nothing else changes."""
    return F.replace(col, F.lit(","), F.lit("."))


def strict_real(col: Column, column_name: str, blank_as_null: bool) -> Column:
    """Convert repaired decimal text to a 32-bit float, or fail the job.

    NULL stays NULL.  With ``blank_as_null`` the exact empty string becomes
    NULL as well; otherwise it is an error.  The text is trimmed of spaces and
    must match :data:`DECIMAL_PATTERN` and lie inside the float range: a value
    that overflows to infinity or a non-zero value that underflows to zero is
    an error.
    """
    trimmed = F.trim(col)
    as_float = trimmed.try_cast("float")
    convertible = _converts(trimmed, as_float)
    failure = F.raise_error(
        F.concat(
            F.lit(f"cannot convert {column_name} to REAL: '"),
            col,
            F.lit("'"),
        )
    ).cast("float")
    expr = F.when(col.isNull(), F.lit(None).cast("float"))
    if blank_as_null:
        expr = expr.when(col == F.lit(""), F.lit(None).cast("float"))
    return expr.when(convertible, as_float).otherwise(failure)


def convertible_real(col: Column, blank_as_null: bool) -> Column:
    """True where :func:`strict_real` would succeed (NULL and allowed blanks included)."""
    trimmed = F.trim(col)
    as_float = trimmed.try_cast("float")
    ok = _converts(trimmed, as_float)
    ok = col.isNull() | F.coalesce(ok, F.lit(False))
    if blank_as_null:
        ok = ok | (col == F.lit(""))
    return ok


def lenient_real(col: Column, blank_as_null: bool) -> Column:
    """The value :func:`strict_real` gives, or NULL instead of an error."""
    trimmed = F.trim(col)
    return F.when(convertible_real(col, blank_as_null) & col.isNotNull() & (col != F.lit("")), trimmed.try_cast("float"))
