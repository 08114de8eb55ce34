"""Text normalisation: Unicode trimming, missing-value tokens, student keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Unicode gives the White_Space property: U+0009..U+000D,
# U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  Spark's two-argument trim removes any of them.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that the CSV exports use for a missing value (the tokens pandas treats
# as NA by default).  A field equal to one of them, exactly, is blank.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    Most values carry no surrounding white space, so the character-set trim
    only runs when the first or last character is white space.
    """
    c = _col(c)
    ws = list(UNICODE_WHITESPACE)
    padded = F.substring(c, 1, 1).isin(ws) | F.substring(c, -1, 1).isin(ws)
    return F.when(padded, F.trim(c, F.lit(UNICODE_WHITESPACE))).otherwise(c)


def is_missing_token(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the value is NULL or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def blank_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Turn NULL and missing-value tokens into "" and keep every other value."""
    c = _col(c)
    return F.when(is_missing_token(c, tokens), F.lit("")).otherwise(c)


def normalize_key(c: Column | str) -> Column:
    """A student key as text, trimmed, case kept; a missing key stays missing."""
    return trim_text(_col(c).cast("string"))


def is_blank(c: Column | str) -> Column:
    """True for NULL and for text that is empty after trimming."""
    c = _col(c)
    return c.isNull() | (trim_text(c) == F.lit(""))
