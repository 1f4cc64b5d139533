"""Helpers for writing Spark SQL expression text.

Large expressions are written as SQL text and parsed once by Spark
(``F.expr``) instead of being assembled call by call from Python, which keeps
plan construction cheap for wide, many-rule projections.
"""

from __future__ import annotations


def lit(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ch.isascii() and ch.isprintable():
            out.append(ch)
        else:
            out.append("\\u%04x" % ord(ch))
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def all_sql(tests: list[str]) -> str:
    """SQL: true when all of the never-null tests hold.

    A long chain of ANDs makes one generated method too large for the JVM to compile; the cases of CASE are split.
    """
    return f"(CASE {' '.join(f'WHEN NOT {test} THEN false' for test in tests)} ELSE true END)" if tests else "true"
