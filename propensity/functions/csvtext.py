"""Column expressions for raw CSV text.

Uploaded files arrive as one row per line. These expressions turn a line into
fields and check numbers without leaving the JVM, so parsing runs inside
whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: either a double-quoted run (a doubled quote stands for a quote)
# that ends at a comma or the line end, or anything up to the next comma. Each
# field starts at the line start or right after a comma (a lookbehind, so that
# empty fields are separate matches). Possessive repeats keep the matcher from
# using stack for each character, so a field can be of any length.
_FIELD = r'(?:^|(?<=,))("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def drop_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "^﻿", "")


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of a comma-separated line with double-quote quoting, unquoted."""
    raw = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    return F.transform(raw, unquote)


def is_integer_text(value: Column) -> Column:
    return value.rlike(_INT)


def is_decimal_text(value: Column) -> Column:
    return value.rlike(_DECIMAL)


def as_int32(value: Column) -> Column:
    """The value as int when it is integer text within 32 bits, else null."""
    return F.when(is_integer_text(value), value.try_cast("int"))


def as_int64(value: Column) -> Column:
    """The value as bigint when it is integer text within 64 bits, else null."""
    return F.when(is_integer_text(value), value.try_cast("bigint"))


def normalize_name(name: Column) -> Column:
    """Header name, trimmed of spaces, lower-cased, other characters runs to '_'."""
    return F.regexp_replace(F.lower(F.trim(name)), "[^a-z0-9]+", "_")
