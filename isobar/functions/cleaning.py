"""Cell cleaning and number recognition for text cells of scanned files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.sqltext import ident, lit
from isobar.schema import NULL_TOKENS

# Every character with the Unicode White_Space property: tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain number: optional sign, then digits with an optional fraction, or a
# bare fraction. No exponent, separator or unit.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
# A plain number written without a decimal point.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# A plain number whose value is whole (12 and 12.0, not 1.6).
WHOLE_NUMBER = r"^[+-]?([0-9]+(\.0+)?|\.0+)$"
# A plain number equal to the sentinel -99 (-99, -099, -99.0).
SENTINEL_NUMBER = r"^-0*99(\.0+)?$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ref_sql(c: str) -> str:
    """SQL reference of a column given by name, or by a dotted path already quoted."""
    return c if c.startswith("`") else ident(c)


# ---------------------------------------------------------------- SQL text builders


def _padded_sql(ref: str) -> str:
    """SQL: a cell with Unicode white space at either end."""
    chars = ", ".join(lit(ch) for ch in UNICODE_WHITESPACE)
    return f"(substr({ref}, 1, 1) IN ({chars}) OR substr({ref}, -1, 1) IN ({chars}))"


def trim_sql(ref: str) -> str:
    """SQL trimming Unicode white space; cells without white space at either end
    skip the (slower) character-set trim."""
    return f"CASE WHEN {_padded_sql(ref)} THEN btrim({ref}, {lit(UNICODE_WHITESPACE)}) ELSE {ref} END"


def missing_sql(ref: str, tokens: list[str] | None = None, sentinel_pattern: str = SENTINEL_NUMBER) -> str:
    """SQL: a trimmed cell that means "no value" (empty, a null token, or the sentinel)."""
    toks = ", ".join(lit(x) for x in (tokens if tokens is not None else NULL_TOKENS))
    return (
        f"({ref} = '' OR {ref} IN ({toks}) OR (startswith({ref}, '-') AND {ref} RLIKE {lit(sentinel_pattern)}))"
    )


def clean_trimmed_sql(ref: str, tokens: list[str] | None = None, sentinel_pattern: str = SENTINEL_NUMBER) -> str:
    """SQL of a clean cell from an already trimmed cell."""
    return f"CASE WHEN {missing_sql(ref, tokens, sentinel_pattern)} THEN NULL ELSE {ref} END"


def clean_cell_sql(ref: str, tokens: list[str] | None = None, sentinel_pattern: str = SENTINEL_NUMBER) -> str:
    """SQL of a clean cell: trimmed text, or null when empty, a null token or the sentinel."""
    return clean_trimmed_sql(trim_sql(ref), tokens, sentinel_pattern)


def matches_sql(ref: str, pattern: str) -> str:
    return f"({ref} RLIKE {lit(pattern)})"


def value_in_range_sql(ref: str, value: str, low: str, high: str) -> str:
    """SQL: low <= number < high, exactly, for number text ``ref`` and the double nearest to it (never null).

    The double decides every case except one equal to a bound, where the text
    may lie just beside it; those are settled in decimal.
    """
    exact = f"try_cast({ref} AS DECIMAL(38,18))"
    return (
        f"coalesce(({value} > {low} AND {value} < {high}) OR (({value} = {low} OR {value} = {high}) "
        f"AND {exact} >= CAST({low} AS DECIMAL(38,18)) AND {exact} < CAST({high} AS DECIMAL(38,18))), false)"
    )


def in_range_sql(ref: str, low: float, high: float) -> str:
    """SQL: plain-number text with low <= value < high, exactly."""
    return f"({matches_sql(ref, PLAIN_NUMBER)} AND {value_in_range_sql(ref, f'try_cast({ref} AS DOUBLE)', f'{float(low)}D', f'{float(high)}D')})"


def tidy_sql(ref: str) -> str:
    """SQL: true when cleaning would leave the cell as it is (never null)."""
    return f"coalesce(NOT {_padded_sql(ref)} AND NOT {missing_sql(ref)}, true)"


# ---------------------------------------------------------------- Column API


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; inner text is kept."""
    if isinstance(c, str):
        return F.expr(trim_sql(ref_sql(c)))
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def is_plain_number(c: Column | str) -> Column:
    return as_col(c).rlike(PLAIN_NUMBER)


def is_plain_integer(c: Column | str) -> Column:
    return as_col(c).rlike(PLAIN_INTEGER)


def is_whole_number(c: Column | str) -> Column:
    return as_col(c).rlike(WHOLE_NUMBER)


def clean_cell(c: Column | str, tokens: list[str] | None = None, sentinel_pattern: str = SENTINEL_NUMBER) -> Column:
    """Trim a text cell and turn missing-value markers into null.

    A cell is missing when it is empty after trimming, equals one of the null
    tokens, or is a plain number equal to the sentinel.
    """
    if isinstance(c, str):
        return F.expr(clean_cell_sql(ref_sql(c), tokens, sentinel_pattern))
    t = trim_whitespace(c)
    missing = (t == "") | t.isin(tokens if tokens is not None else NULL_TOKENS) | t.rlike(sentinel_pattern)
    return F.when(missing, F.lit(None).cast("string")).otherwise(t)


def number_in_range(c: Column | str, low: float, high: float) -> Column:
    """True when plain-number text c has a value v with low <= v < high, exactly."""
    if isinstance(c, str):
        return F.expr(in_range_sql(ref_sql(c), low, high))
    text = as_col(c)
    d = text.try_cast("double")
    exact = text.try_cast("decimal(38,18)")
    at_bound = (d == F.lit(float(low))) | (d == F.lit(float(high)))
    decimal_ok = (exact >= F.lit(low)) & (exact < F.lit(high))
    inside = (d > F.lit(float(low))) & (d < F.lit(float(high)))
    return is_plain_number(text) & F.coalesce(inside | (at_bound & decimal_ok), F.lit(False))


def to_bigint(c: Column | str) -> Column:
    """Whole-number text (12 or 12.0) as bigint; null when not a number."""
    return as_col(c).try_cast("double").cast("bigint")


def to_double(c: Column | str) -> Column:
    """Number text as the nearest double; null when not a number."""
    return as_col(c).try_cast("double")
