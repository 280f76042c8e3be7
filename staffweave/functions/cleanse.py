"""Column expressions that read the HR feeds' loose text into typed values.

Every helper returns a native Spark ``Column``; nothing here runs Python per row,
so the expressions stay inside whole-stage code generation.  The feeds send
numbers, dates and flags as text, with padding, junk and several date shapes;
these rules decide what a value means and turn anything unreadable into null.

Inputs are column names or Spark SQL expressions (text).  Each rule is written
as SQL text and handed to Spark as one expression, so building a wide
projection costs one call per column rather than one per function.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a value: the ASCII white space characters
# (space, tab, line feed, vertical tab, form feed, carriage return), every Unicode
# space, line and paragraph separator, and the byte-order mark.
_SPACE_CHARS = (
    "\\u0020\\u0009\\u000A\\u000B\\u000C\\u000D"
    "\\u00A0\\u1680\\u2000\\u2001\\u2002\\u2003\\u2004\\u2005\\u2006\\u2007\\u2008\\u2009\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"
)

# A finite decimal number: optional sign, digits with optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

_DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*")


def sql(c: str) -> str:
    """SQL text of a column name (quoted) or an expression (as is)."""
    if _IDENT.fullmatch(c):
        return ".".join(f"`{p}`" for p in c.split("."))
    return f"({c})"


def _e(text: str) -> Column:
    return F.expr(text)


# -- SQL text builders (composable) -------------------------------------------------


def strip_sql(c: str) -> str:
    return f"btrim({sql(c)}, '{_SPACE_CHARS}')"


def lenient_float_sql(c: str) -> str:
    return lenient_float_of_stripped_sql(strip_sql(f"CAST({sql(c)} AS STRING)"))


def lenient_float_of_stripped_sql(s: str) -> str:
    """The lenient float of text that is already stripped (``s`` is SQL text)."""
    s = sql(s)
    return (
        f"CASE WHEN {s} = 'true' THEN CAST(1.0 AS DOUBLE) WHEN {s} = 'false' THEN CAST(0.0 AS DOUBLE) "
        f"WHEN {s} RLIKE '{_DECIMAL_TEXT}' AND abs(try_cast({s} AS DOUBLE)) < CAST('Infinity' AS DOUBLE) "
        f"THEN try_cast({s} AS DOUBLE) END"
    )


def lenient_int_sql(c: str) -> str:
    return int_of_float_sql(f"({lenient_float_sql(c)})")


def int_of_float_sql(x: str) -> str:
    """A double truncated toward zero, null when it does not fit 32 bits (``x`` is SQL text)."""
    x = sql(x)
    t = f"(CASE WHEN {x} >= 0 THEN floor({x}) ELSE ceil({x}) END)"
    return f"CASE WHEN {t} BETWEEN -2147483648 AND 2147483647 THEN CAST({t} AS INT) END"


def clean_text_sql(c: str, max_length: int | None = None) -> str:
    s = strip_sql(c)
    v = f"CASE WHEN {s} IN ('', '-') THEN NULL ELSE {s} END"
    return v if max_length is None else f"substring({v}, 1, {max_length})"


def clean_date_sql(c: str) -> str:
    head = f"substring({sql(c)}, 1, 10)"
    parts = ", ".join(f"CAST(regexp_extract({head}, '{_DATE_TEXT}', {i}) AS INT)" for i in (1, 2, 3))
    return f"CASE WHEN {head} RLIKE '{_DATE_TEXT}' THEN CAST(try_make_timestamp_ntz({parts}, 0, 0, 0) AS DATE) END"


def is_blank_sql(c: str) -> str:
    return f"coalesce({strip_sql(c)} = '', true)"


def clean_timestamp_sql(c: str) -> str:
    s = f"regexp_replace(regexp_replace({strip_sql(c)}, 'T', ' '), 'Z$', '')"
    s = f"(CASE WHEN instr({s}, '.') > 0 THEN substring_index({s}, '.', 1) ELSE {s} END)"
    parts = ", ".join(f"CAST(regexp_extract({s}, '{_TIMESTAMP_TEXT}', {i}) AS INT)" for i in range(1, 7))
    return f"CASE WHEN {s} RLIKE '{_TIMESTAMP_TEXT}' THEN try_make_timestamp_ntz({parts}) END"


def normalize_national_id_sql(c: str) -> str:
    s = f"regexp_replace(lower({strip_sql(c)}), '[.\\\\s\\\\p{{Z}}]', '')"
    return f"CASE WHEN {s} IN ('', '-') THEN NULL ELSE {s} END"


def first_non_empty_sql(*cols: str) -> str:
    return "coalesce(" + ", ".join(f"CASE WHEN {sql(c)} <> '' THEN {sql(c)} END" for c in cols) + ")"


# -- Column helpers ------------------------------------------------------------------


def strip(c: str) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return _e(strip_sql(c))


def lenient_float(c: str) -> Column:
    """Text to double: a finite decimal number, or 'true'/'false' as 1/0; else null."""
    return _e(lenient_float_sql(c))


def lenient_int(c: str) -> Column:
    """The lenient float truncated toward zero; null when it does not fit 32 bits."""
    return _e(lenient_int_sql(c))


def lenient_decimal(c: str, precision: int = 5, scale: int = 2) -> Column:
    """Decimal text to decimal(p, s); null when not a number or out of range."""
    s = strip_sql(c)
    return _e(f"CASE WHEN {s} RLIKE '{_DECIMAL_TEXT}' THEN try_cast({s} AS DECIMAL({precision},{scale})) END")


def flag(c: str) -> Column:
    """'true' and 'false' (exact text) to a boolean; anything else is null."""
    return _e(f"CASE WHEN {sql(c)} = 'true' THEN true WHEN {sql(c)} = 'false' THEN false END")


def flag_any_case(c: str) -> Column:
    """'true' and 'false' in any case, padding ignored, to a boolean; else null."""
    v = f"lower({strip_sql(c)})"
    return _e(f"CASE WHEN {v} = 'true' THEN true WHEN {v} = 'false' THEN false END")


def clean_text(c: str, max_length: int | None = None) -> Column:
    """Strip white space, null '' and '-', then keep the first ``max_length`` characters."""
    return _e(clean_text_sql(c, max_length))


def clean_date(c: str) -> Column:
    """The first 10 characters as year-month-day (1- or 2-digit month and day); else null."""
    return _e(clean_date_sql(c))


def is_blank(c: str) -> Column:
    """True for null, '' or white space only."""
    return _e(is_blank_sql(c))


def unreadable_date(c: str) -> Column:
    """True when a non-blank value does not read as a date (a row-level error)."""
    return _e(f"NOT {is_blank_sql(c)} AND ({clean_date_sql(c)}) IS NULL")


def clean_timestamp(c: str) -> Column:
    """Timestamp text to a local timestamp without zone.

    'T' becomes a space and a trailing 'Z' is dropped; a fractional second is cut
    off together with any offset after it; a numeric offset without a fraction
    leaves the text unreadable, which gives null.
    """
    return _e(clean_timestamp_sql(c))


def first_non_empty(*cols: str) -> Column:
    """The first value that is neither null nor ''."""
    return _e(first_non_empty_sql(*cols))


def normalize_national_id(c: str) -> Column:
    """Match key of a national id: stripped, lower case, no dots or spaces; '' and '-' null."""
    return _e(normalize_national_id_sql(c))


def inclusive_days(start: str, end: str) -> Column:
    """Inclusive length ``end - start + 1`` in days; zero or negative when reversed."""
    return _e(f"CAST(datediff({sql(end)}, {sql(start)}) + 1 AS INT)")


def first_word(c: str) -> Column:
    """The first white-space separated word, null when there is none."""
    w = f"regexp_extract({sql(c)}, '^[\\\\s\\\\p{{Z}}]*([^\\\\s\\\\p{{Z}}]+)', 1)"
    return _e(f"CASE WHEN {w} <> '' THEN {w} END")


def too_long(c: str, n: int) -> Column:
    """True when the text has more than ``n`` characters."""
    return _e(too_long_sql(c, n))


def too_long_sql(c: str, n: int) -> str:
    return f"coalesce(length({sql(c)}) > {n}, false)"
