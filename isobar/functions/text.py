"""Site-name text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.cleaning import as_col


def strip_code_suffix(name: Column | str, code: Column | str, short_code_below: int = 10000) -> Column:
    """Drop the trailing " (code)" of a site name by position.

    Seven characters go when the code is below ``short_code_below`` (four
    digits), eight otherwise. The cut is positional, so apply it once only.
    """
    n, k = as_col(name), as_col(code)
    cut = F.when(k < F.lit(short_code_below), F.lit(7)).otherwise(F.lit(8))
    return F.left(n, F.char_length(n) - cut)


def title_case(s: Column | str) -> Column:
    """Capitalise the first letter of every run of letters, lower-case the rest.

    A run restarts after any non-letter (so "ST. ANVER" gives "St. Anver" and
    "KING'S" gives "King'S"). Built from initcap, which only restarts after a
    space: a space is inserted after every non-letter, initcap applied, and
    exactly those inserted spaces removed again. Where every run of letters
    follows a space already, initcap is enough.
    """
    text = as_col(s)
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    restarted = F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
    return F.when(text.rlike(r"[^\p{L} ]\p{L}"), restarted).otherwise(F.initcap(text))
