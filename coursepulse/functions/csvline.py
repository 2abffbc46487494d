"""CSV parsing of export lines as column expressions.

Export files arrive as rows of raw text (one row per line).  Splitting them
with built-in regular-expression functions keeps the parse inside the JVM and
lets Spark split the work by line, not by file.  The rules follow the portal
database's CSV loader:

* fields are separated by commas outside double quotes;
* a quoted field may hold commas and doubled quotes (``""`` -> ``"``);
* an unquoted empty field is NULL, a quoted empty field ``""`` is '';
* an integer field is read from its trimmed text, base 10, 32-bit;
* no field may be longer than 255 characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.schemas import MAX_TEXT_LENGTH

# One field: a quoted run with doubled quotes inside, or unquoted text without
# commas or quotes.  Possessive quantifiers keep long fields linear.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# Each field is taken together with the comma before it; a comma is put in
# front of the line so that no match is empty.
FIELD_WITH_SEPARATOR = r",(" + _FIELD + r")"

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Nothing, or so few digits that the integer is within the 32-bit range.
_SHORT_INTEGER = r" *+[+-]?[0-9]{1,9}+ *+|"

# Reasons a data line fails the load, in the order they are checked.
REASON_FIELD_COUNT = "field_count"
REASON_NOT_INTEGER = "not_integer"
REASON_OUT_OF_RANGE = "out_of_range"
REASON_TOO_LONG = "too_long"


def is_blank(line: Column) -> Column:
    """An empty line after removing spaces."""
    return F.trim(line) == F.lit("")


def split_fields(line: Column) -> Column:
    """array<string> of the raw (still quoted) fields of a line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_WITH_SEPARATOR), 1)


def field_count(line: Column, tokens: Column) -> Column:
    """Number of fields, or -1 where the line cannot be split (stray quotes).

    The fields cover the whole line exactly when joining them back with
    commas gives a text of the line's length; a stray quote leaves
    characters that no field matched.
    """
    covered = F.length(F.array_join(tokens, ",")) == F.length(line)
    return F.when(covered, F.size(tokens)).otherwise(F.lit(-1))


def unquote(token: Column) -> Column:
    """Field value: NULL for an unquoted empty field, quotes removed otherwise."""
    inner = token.substr(F.lit(2), F.length(token) - F.lit(2))
    return (
        F.when(token == F.lit(""), F.lit(None).cast("string"))
        .when(token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def field(tokens: Column, position: int) -> Column:
    """The value of the field at 0-based ``position`` (NULL past the end)."""
    return unquote(F.get(tokens, position))


def field_values(tokens: Column) -> Column:
    """array<string> of field values (quotes removed, NULL for unquoted empty)."""
    return F.transform(tokens, unquote)


def integer_not_number(value: Column) -> Column:
    """A non-NULL field whose trimmed text is not a base-10 integer."""
    return value.isNotNull() & ~F.trim(value).rlike(INTEGER_TEXT)


def integer_out_of_range(value: Column) -> Column:
    """An integer text outside the 32-bit range."""
    trimmed = F.trim(value)
    digits = F.regexp_replace(trimmed, r"^[+-]?0*", "")
    return (
        value.isNotNull()
        & trimmed.rlike(INTEGER_TEXT)
        & ((F.length(digits) > F.lit(10)) | trimmed.try_cast("int").isNull())
    )


def integer_value(value: Column) -> Column:
    """The 32-bit integer of a valid integer field."""
    return F.trim(value).try_cast("int")


def too_long(value: Column) -> Column:
    return F.coalesce(F.length(value) > F.lit(MAX_TEXT_LENGTH), F.lit(False))


def at_positions(values: Column, positions: list[int]) -> Column:
    """The elements of ``values`` at the given 0-based positions."""
    wanted = F.array(*[F.lit(i) for i in positions])
    return F.filter(values, lambda _, i: F.array_contains(wanted, i))


def bad_value(value: Column, is_integer: Column) -> Column:
    """A value that would abort a typed load of its column."""
    return too_long(value) | (is_integer & (integer_not_number(value) | integer_out_of_range(value)))


def bad_positions(values: Column, integer_positions: list[int]) -> Column:
    """array<int> of the 0-based positions whose value would abort a typed load."""
    wanted = F.array(*[F.lit(i) for i in integer_positions])
    marked = F.transform(values, lambda v, i: F.when(bad_value(v, F.array_contains(wanted, i)), i))
    return F.filter(marked, lambda p: p.isNotNull())


def surely_good(line: Column, n_columns: int, integer_positions: list[int]) -> Column:
    """True only for lines that break no load rule; most good lines are found so, by one pattern.

    Those with quoted or very long integers, or too long as a whole, need :func:`first_reason`.
    """
    fields = ",".join(f"(?:{_SHORT_INTEGER if i in integer_positions else _FIELD})" for i in range(n_columns))
    return (F.length(line) <= F.lit(MAX_TEXT_LENGTH)) & line.rlike(f"^{fields}\\z")


def first_reason(
    n_fields: Column,
    expected_fields: int,
    values: Column,
    integer_values: Column,
) -> Column:
    """The first load rule a data line breaks, or NULL for a good line.

    ``values`` holds all field values, ``integer_values`` those of the
    integer columns.
    """
    return (
        F.when(n_fields != F.lit(expected_fields), F.lit(REASON_FIELD_COUNT))
        .when(F.exists(integer_values, integer_not_number), F.lit(REASON_NOT_INTEGER))
        .when(F.exists(integer_values, integer_out_of_range), F.lit(REASON_OUT_OF_RANGE))
        .when(_may_hold_long_text(values) & F.exists(values, too_long), F.lit(REASON_TOO_LONG))
    )


def _may_hold_long_text(values: Column) -> Column:
    """False when the values together are too short for any to exceed the limit."""
    return F.length(F.array_join(values, "")) > F.lit(MAX_TEXT_LENGTH)
