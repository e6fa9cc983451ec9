"""String predicates and cleanup expressions. Comparisons are case-insensitive, do not trim, and propagate nulls."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    translate,
)

# Anchored with \z, because $ would also accept a trailing newline.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def text_in(column: Column | str, values: Iterable[str]) -> Column:
    """Check whether the string is one of ``values``."""
    return lower(column).isin([value.lower() for value in values])


def is_non_empty(column: Column | str) -> Column:
    """Check whether the string contains at least one character."""
    return (col(column) if isinstance(column, str) else column) != ""


def is_integer_text(column: Column | str) -> Column:
    """Check whether the string consists only of ASCII digits, with an optional leading minus sign."""
    return rlike(column, lit(INTEGER_PATTERN))


def matches_pattern(column: Column | str, pattern: str) -> Column:
    """Check whether the regular expression matches anywhere in the string."""
    return rlike(column, lit(f"(?iu){pattern}"))


def exceeds_byte_length(column: Column | str, max_bytes: int) -> Column:
    """Check whether the string exceeds ``max_bytes`` in UTF-8. Downstream fixed-width fields are limited in bytes."""
    return octet_length(column) > max_bytes


def remove_substring(column: Column | str, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return replace(column, lit(substring), lit(""))


def null_if_empty(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(column, lit(""))


def identifier(column: Column | str) -> Column:
    """Normalize a string for use as a grouping key: lowercase, or null if empty."""
    return lower(null_if_empty(column))


def plain_spelling(column: Column | str) -> Column:
    """Normalize a string by converting full-width digits to ASCII, trimming whitespace and stripping leading zeros."""
    trimmed = regexp_replace(
        translate(column, "０１２３４５６７８９", "0123456789"), r"\A\s+|\s+\z", ""
    )
    return regexp_replace(trimmed, r"\A0+(?=[0-9])", "")


def composite_key(template: str) -> Column:
    """Build a key from a template such as ``"{device}/{port}"``. Nulls become empty strings and delimiters are kept."""
    parts = []
    for delimiter, name, _, _ in Formatter().parse(template):
        if delimiter:
            parts.append(lit(delimiter))
        if name:
            parts.append(col(name).cast("string"))
    return concat_ws("", *parts)


def template_columns(template: str) -> list[str]:
    """Return the column names referenced by a key template."""
    return [name for _, name, _, _ in Formatter().parse(template) if name]
