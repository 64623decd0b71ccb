"""CSV field handling as column expressions, for raw text lines and for CSV output.

A field is either bare (no comma, no quote) or wrapped in double quotes, inside
which commas are plain and a doubled quote stands for one quote. A line is split
by matching the whole line against ``field(,field){n-1}`` so that an unterminated
quote or a stray quote makes the line fail as a whole. Everything runs as Java
regular expressions inside Spark; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field. Possessive quantifiers keep Java's matcher from backtracking
# (and from deep recursion on long quoted fields).
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

BYTE_ORDER_MARK = "﻿"

# Reader options for one CSV line: double quotes, a doubled quote inside quotes,
# no trimming of the values.
CSV_FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields_pattern(n: int) -> str:
    """A regex matching a whole line of exactly ``n`` fields, one group per field."""
    return r"(?s)^" + ",".join([f"({FIELD})"] * n) + r"\z"


def strip_line_noise(line, line_no) -> Column:
    """Remove one trailing carriage return, and a byte-order mark at the start of line 1."""
    no_cr = F.regexp_replace(_col(line), r"\r\z", "")
    return F.when(_col(line_no) == 1, F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")).otherwise(no_cr)


def has_fields(line, n: int) -> Column:
    """True when the line splits into exactly ``n`` well-formed fields."""
    return _col(line).rlike(fields_pattern(n))


INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_long(text) -> Column:
    """Space-trimmed optionally signed integer text as BIGINT; NULL when not one or out of range."""
    t = F.btrim(_col(text), F.lit(" "))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def parse_decimal_double(text) -> Column:
    """Space-trimmed plain decimal text ('4', '4.0', '.5') as DOUBLE; NULL otherwise."""
    t = F.btrim(_col(text), F.lit(" "))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def blank(text) -> Column:
    """True for NULL or for text that is empty after trimming spaces."""
    return _col(text).isNull() | (F.btrim(_col(text), F.lit(" ")) == "")


def quote_field(value) -> Column:
    """Render one value as a CSV field: quoted (quotes doubled) when it holds a comma,
    quote or line break; bare otherwise; NULL as an empty field."""
    v = _col(value).cast("string")
    needs = v.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(v), F.lit(""))
