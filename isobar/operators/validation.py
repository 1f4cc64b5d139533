"""Cleaning and rule validation of scanned reading rows.

All rules are evaluated per cell inside one projection, so validating a table
is a single scan with no shuffle. A row is valid exactly when no rule fails on
any of its cells; the validity flag is computed from the same expressions as
the violations table, so the two always agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar import schema as S
from isobar.functions.cleaning import (
    PLAIN_INTEGER,
    PLAIN_NUMBER,
    SENTINEL_NUMBER,
    UNICODE_WHITESPACE as _WS,
    WHOLE_NUMBER,
    clean_trimmed_sql,
    in_range_sql,
    matches_sql,
    tidy_sql,
    trim_sql,
    value_in_range_sql,
)
from isobar.functions.sqltext import all_sql, ident, lit
from isobar.functions.temporal import date_text_to_timestamp


class ValidationFailed(Exception):
    """Raised by the validation gate when any rule fails."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        lines = ", ".join(f"{c}:{r}={n}" for c, r, n in failures)
        super().__init__(f"{len(failures)} column/rule pairs failed validation: {lines}")


@dataclass(frozen=True)
class RuleCheck:
    """One rule on one column, as Spark SQL text over the clean cell.

    ``failed`` is a never-null boolean expression; ``value`` is the reported
    cell text (null for the required rule).
    """

    column: str
    rule: str
    failed_sql: str
    value_sql: str

    @property
    def failed(self) -> Column:
        return F.expr(self.failed_sql)

    @property
    def value(self) -> Column:
        return F.expr(self.value_sql)


def trim_readings(df: DataFrame, columns: list[str] = S.READING_COLUMNS) -> DataFrame:
    """Strip leading and trailing Unicode white space from every reading cell."""
    present = [c for c in columns if c in df.columns]
    keep = [c for c in df.columns if c not in present]
    trimmed = [F.expr(f"{trim_sql(ident(c))} AS {ident(c)}") for c in present]
    return df.select(*keep, *trimmed)


def clean_readings(df: DataFrame, columns: list[str] = S.READING_COLUMNS) -> DataFrame:
    """Trim every reading cell and null the missing-value markers (empty, NA, -99, ...).

    The clean cells come out of a one-row generator rather than a projection.
    Rules reference each cell many times; behind the generator each cell is
    cleaned exactly once per row, and predicates on clean cells are not
    rewritten into copies of the cleaning expression.
    """
    present = [c for c in columns if c in df.columns]
    keep = [c for c in df.columns if c not in present]
    return _with_clean_cells(df, keep, {c: c for c in present})


def _with_clean_cells(df: DataFrame, keep: list[str], names: dict[str, str]) -> DataFrame:
    """``keep`` columns plus clean cells (output name to raw column name).

    The cleaning is stated once, for an array of all cells. Stated per column it
    makes one generated method of a size that the JVM never compiles. Most rows
    need no cleaning at all and keep their cells.
    """
    refs = [ident(src) for src in names.values()]
    raw = f"array({', '.join(refs)})"
    cleaned = f"transform(transform({raw}, cell -> {trim_sql('cell')}), cell -> {clean_trimmed_sql('cell')})"
    tidy = all_sql([tidy_sql(ref) for ref in refs])
    staged = df.select(*[ident(c) for c in keep], F.expr(f"CASE WHEN {tidy} THEN {raw} ELSE {cleaned} END AS __cells"))
    fields = ", ".join(f"{lit(out)}, __cells[{i}]" for i, out in enumerate(names))
    return staged.select(*[ident(c) for c in keep], F.expr(f"inline(array(named_struct({fields})))"))


def _failed_unless(ref: str, ok_sql: str) -> str:
    """Failure of a rule that skips null cells."""
    return f"({ref} IS NOT NULL AND NOT coalesce({ok_sql}, false))"


def is_valid_date_text(c: Column | str) -> Column:
    """Exactly yyyy-MM-ddTHH:mm:ss naming a real calendar date and time."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(S.DATE_SHAPE) & date_text_to_timestamp(col).isNotNull()


def _date_ok_sql(ref: str) -> str:
    return f"({matches_sql(ref, S.DATE_SHAPE)} AND try_cast({ref} AS TIMESTAMP_NTZ) IS NOT NULL)"


def rule_checks(columns: list[str] = S.READING_COLUMNS, ref=ident) -> list[RuleCheck]:
    """Every (column, rule) check of the reading contract, over clean cells.

    ``ref`` maps a reading column name to the SQL reference of its clean cell,
    so the checks can run on cleaned copies kept beside the raw cells.
    """
    checks: list[RuleCheck] = []
    present = set(columns)

    def add(c: str, rule: str, failed: str, value: str | None = None) -> None:
        checks.append(RuleCheck(c, rule, failed, value if value is not None else ref(c)))

    for c in S.REQUIRED_COLUMNS:
        if c in present:
            add(c, S.RULE_REQUIRED, f"({ref(c)} IS NULL)", "CAST(NULL AS STRING)")
    for c in S.INTEGER_COLUMNS:
        if c in present:
            add(c, S.RULE_TYPE, _failed_unless(ref(c), matches_sql(ref(c), PLAIN_INTEGER)))
    for c in S.FLOAT_COLUMNS:
        if c in present:
            add(c, S.RULE_TYPE, _failed_unless(ref(c), matches_sql(ref(c), PLAIN_NUMBER)))
    for c in S.WHOLE_NUMBER_COLUMNS:
        if c in present:
            add(c, S.RULE_CONVERTIBLE, _failed_unless(ref(c), matches_sql(ref(c), WHOLE_NUMBER)))
    for c, (low, high) in S.RANGES.items():
        if c in present:
            add(c, S.RULE_RANGE, _failed_unless(ref(c), in_range_sql(ref(c), low, high)))
    if S.DATE_COLUMN in present:
        c = S.DATE_COLUMN
        add(c, S.RULE_DATE_FORMAT, _failed_unless(ref(c), _date_ok_sql(ref(c))))
    for c in S.TEXT_COLUMNS:
        if c in present:
            add(c, S.RULE_PATTERN, _failed_unless(ref(c), matches_sql(ref(c), S.TEXT_PATTERN)))
    return checks


def checks_for_rule(rule: str) -> list[RuleCheck]:
    return [ch for ch in rule_checks() if ch.rule == rule]


def failures(clean: DataFrame, checks: list[RuleCheck], keys: list[str] = S.LINEAGE) -> DataFrame:
    """One row per failing (row, column, rule): keys, column, rule, value.

    Built as one projection of an array of optional structs, compacted and
    exploded, so every row is examined once and nothing is shuffled.
    """
    entries = ", ".join(
        f"CASE WHEN {ch.failed_sql} THEN named_struct('column', {lit(ch.column)}, 'rule', {lit(ch.rule)}, "
        f"'value', {ch.value_sql}) END"
        for ch in checks
    )
    return clean.select(*keys, F.expr(f"inline(array_compact(array({entries})))"))


def violation_report(clean: DataFrame, keys: list[str] = S.LINEAGE) -> DataFrame:
    """Every failed rule of every reading cell: keys, column, rule, value."""
    return failures(clean, rule_checks(clean.columns), keys)


def _any_failed_sql(columns: list[str], ref=ident) -> str:
    """SQL: true when any of the :func:`rule_checks` on ``columns`` fails.

    The type rules already reject a cell that is no plain number, so its range is
    tested by value alone, and each number is parsed once. Arrays keep the rules
    out of one generated method too large for the JVM to compile.
    """
    failed = ", ".join(ch.failed_sql for ch in rule_checks(columns, ref) if ch.rule != S.RULE_RANGE)
    any_failed = f"exists(array({failed}), failed -> failed)"
    cells = ", ".join(
        f"named_struct('cell', {ref(c)}, 'n', try_cast({ref(c)} AS DOUBLE), 'low', {float(low)}D, 'high', {float(high)}D)"
        for c, (low, high) in S.RANGES.items() if c in columns
    )
    if not cells:
        return any_failed
    return f"({any_failed} OR exists(array({cells}), r -> r.cell IS NOT NULL AND NOT {value_in_range_sql('r.cell', 'r.n', 'r.low', 'r.high')}))"


# The double nearest to a number of no more characters lies on the same side of every bound.
SHORT_NUMBER = 12


def _plainly_valid_sql(columns: list[str], ref=ident) -> str:
    """SQL: true only for rows on which no rule fails, but not for all of them (never null).

    Each cell takes one pattern, and each number is parsed once.
    """
    shapes = {c: S.TEXT_PATTERN for c in S.TEXT_COLUMNS}
    shapes |= {c: PLAIN_INTEGER for c in S.INTEGER_COLUMNS} | {c: PLAIN_NUMBER for c in S.FLOAT_COLUMNS}
    shapes |= {c: WHOLE_NUMBER for c in S.WHOLE_NUMBER_COLUMNS}
    tests = []
    for c in columns:
        ok = [matches_sql(ref(c), shapes[c])] if c in shapes else []
        if c in S.RANGES:
            low, high = (f"{float(bound)}D" for bound in S.RANGES[c])
            ok += [f"length({ref(c)}) <= {SHORT_NUMBER}", f"width_bucket(try_cast({ref(c)} AS DOUBLE), {low}, {high}, 1) = 1"]
        if c == S.DATE_COLUMN:
            ok.append(_date_ok_sql(ref(c)))
        if ok:
            tests.append(f"coalesce({' AND '.join(ok)}, {'false' if c in S.REQUIRED_COLUMNS else f'{ref(c)} IS NULL'})")
    return all_sql(tests)


def _valid_sql(columns: list[str], ref=ident) -> str:
    """SQL: true when no rule fails on the row; the rules are tried one by one only on rows that are not plainly valid."""
    return f"({_plainly_valid_sql(columns, ref)} OR NOT {_any_failed_sql(columns, ref)})"


def validity(columns: list[str] = S.READING_COLUMNS) -> Column:
    """True when no rule fails on the row (never null)."""
    return F.expr(_valid_sql(columns))


def _reasons_sql(checks: list[RuleCheck]) -> str:
    tags = ", ".join(f"CASE WHEN {ch.failed_sql} THEN {lit(ch.column + ':' + ch.rule)} END" for ch in checks)
    return f"array_sort(array_distinct(array_compact(array({tags}))))"


def failure_reasons(columns: list[str] = S.READING_COLUMNS) -> Column:
    """Sorted distinct "column:rule" strings of the row's failures."""
    return F.expr(_reasons_sql(rule_checks(columns)))


def valid_rows(clean: DataFrame) -> DataFrame:
    """Rows of a cleaned table on which no rule fails."""
    return clean.where(validity(clean.columns))


def failure_summary(report: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Failures per (column, rule), after a partial aggregation on each executor."""
    keys = (extra_keys or []) + ["column", "rule"]
    return report.groupBy(*keys).agg(F.count(F.lit(1)).alias("failures"))


def enforce_gate(summary: DataFrame) -> None:
    """Raise ValidationFailed when the per-rule summary has any row.

    The summary has at most one row per (column, rule) pair, so collecting it
    is bounded by the contract, not by the data.
    """
    rows = summary.orderBy("column", "rule").collect()
    if rows:
        raise ValidationFailed([(r["column"], r["rule"], int(r["failures"])) for r in rows])


def split_valid(raw: DataFrame, columns: list[str] = S.READING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Valid cleaned rows, and the raw invalid rows with their sorted reasons.

    Every row lands on exactly one side: both come from the same never-null
    validity flag, evaluated on cleaned copies kept beside the raw cells.
    """
    clean_names = {c: f"__clean_{c}" for c in columns}
    staged = _with_clean_cells(raw, raw.columns, {clean_names[c]: c for c in columns})

    def clean_ref(name: str) -> str:
        return ident(clean_names[name])

    flagged = staged.withColumn("__valid", F.expr(_valid_sql(columns, clean_ref)))
    good = (
        flagged.where(F.col("__valid"))
        .drop(*columns, "__valid")
        .withColumnsRenamed({v: k for k, v in clean_names.items()})
    )
    bad = (
        flagged.where(~F.col("__valid"))
        .withColumn("reasons", F.expr(_reasons_sql(rule_checks(columns, clean_ref))))
        .drop("__valid", *clean_names.values())
    )
    return good, bad


# ---------------------------------------------------------------- the same results in DuckDB SQL
# The same cleaning and rules stated in DuckDB SQL over the ``observations``
# table, used by the tests as an independent statement of the results.


def _sql_quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _sql_clean(c: str) -> str:
    tokens = ", ".join(_sql_quote(t) for t in S.NULL_TOKENS)
    t = f"trim(\"{c}\", {_sql_quote(_WS)})"
    return (
        f"CASE WHEN {t} = '' OR {t} IN ({tokens}) OR regexp_matches({t}, {_sql_quote(SENTINEL_NUMBER)}) "
        f"THEN NULL ELSE {t} END AS \"{c}\""
    )


def _sql_in_range(c: str, low: float, high: float) -> str:
    d = f"TRY_CAST(\"{c}\" AS DECIMAL(38,18))"
    return f"(regexp_matches(\"{c}\", {_sql_quote(PLAIN_NUMBER)}) AND {d} >= {low} AND {d} < {high})"


def _sql_rules() -> list[tuple[str, str, str]]:
    """(column, rule, failure predicate) in DuckDB SQL over clean cells."""
    out = []
    for c in S.REQUIRED_COLUMNS:
        out.append((c, S.RULE_REQUIRED, f"\"{c}\" IS NULL"))
    for c in S.INTEGER_COLUMNS:
        out.append((c, S.RULE_TYPE, f"\"{c}\" IS NOT NULL AND NOT regexp_matches(\"{c}\", {_sql_quote(PLAIN_INTEGER)})"))
    for c in S.FLOAT_COLUMNS:
        out.append((c, S.RULE_TYPE, f"\"{c}\" IS NOT NULL AND NOT regexp_matches(\"{c}\", {_sql_quote(PLAIN_NUMBER)})"))
    for c in S.WHOLE_NUMBER_COLUMNS:
        out.append((c, S.RULE_CONVERTIBLE, f"\"{c}\" IS NOT NULL AND NOT regexp_matches(\"{c}\", {_sql_quote(WHOLE_NUMBER)})"))
    for c, (lo, hi) in S.RANGES.items():
        out.append((c, S.RULE_RANGE, f"\"{c}\" IS NOT NULL AND NOT coalesce({_sql_in_range(c, lo, hi)}, false)"))
    c = S.DATE_COLUMN
    out.append((c, S.RULE_DATE_FORMAT,
                f"\"{c}\" IS NOT NULL AND NOT coalesce(regexp_matches(\"{c}\", {_sql_quote(S.DATE_SHAPE)}) "
                f"AND TRY_STRPTIME(\"{c}\", '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)"))
    for c in S.TEXT_COLUMNS:
        out.append((c, S.RULE_PATTERN, f"\"{c}\" IS NOT NULL AND NOT regexp_matches(\"{c}\", {_sql_quote(S.TEXT_PATTERN)})"))
    return out


_RULES_SQL = _sql_rules()

# Clean cells of every observations row, plus landed_at.
CLEAN_OBSERVATIONS_SQL = (
    "SELECT source_file, line_no, landed_at, "
    + ", ".join(_sql_clean(c) for c in S.READING_COLUMNS)
    + " FROM observations"
)

# Clean observation rows flagged valid when no rule fails.
FLAGGED_OBSERVATIONS_SQL = (
    f"SELECT *, NOT ({' OR '.join('coalesce(' + p + ', false)' for _, _, p in _RULES_SQL)}) AS is_valid "
    f"FROM ({CLEAN_OBSERVATIONS_SQL})"
)

# Valid clean observation rows.
VALID_OBSERVATIONS_SQL = f"SELECT * FROM ({FLAGGED_OBSERVATIONS_SQL}) WHERE is_valid"

# Every failed rule of every cell.
VIOLATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT source_file, line_no, '{c}' AS \"column\", '{r}' AS rule, "
    + ("CAST(NULL AS VARCHAR)" if r == S.RULE_REQUIRED else f"\"{c}\"")
    + f" AS value FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE {p}"
    for c, r, p in _RULES_SQL
)


def rule_report_sql(rule: str, with_value: bool = True) -> str:
    """Failures of one rule: source_file, line_no, column (and value)."""
    cols = "source_file, line_no, \"column\"" + (", value" if with_value else "")
    return f"SELECT {cols} FROM ({VIOLATION_REPORT_SQL}) WHERE rule = '{rule}'"


# Failures per column and rule.
VALIDATION_SUMMARY_SQL = f"SELECT \"column\", rule, count(*) AS failures FROM ({VIOLATION_REPORT_SQL}) GROUP BY 1, 2"

# Trimmed and cleaned reading cells.
TRIMMED_OBSERVATIONS_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"trim(\"{c}\", {_sql_quote(_WS)}) AS \"{c}\"" for c in S.READING_COLUMNS)
    + " FROM observations"
)
SENTINEL_TO_NULL_SQL = "SELECT source_file, line_no, " + ", ".join(f'"{c}"' for c in S.READING_COLUMNS) + f" FROM ({CLEAN_OBSERVATIONS_SQL})"

# Invalid raw rows with their sorted distinct column:rule reasons.
QUARANTINE_SQL = f"""
SELECT o.source_file, o.line_no, o.landed_at, {", ".join('o."' + c + '"' for c in S.READING_COLUMNS)}, r.reasons
FROM observations o
JOIN (SELECT source_file, line_no, list_sort(list_distinct(list("column" || ':' || rule))) AS reasons
      FROM ({VIOLATION_REPORT_SQL}) GROUP BY 1, 2) r
  ON o.source_file = r.source_file AND o.line_no = r.line_no
"""

# Distinct clean rows (lineage ignored) with their number of copies.
DROP_DUPLICATE_ROWS_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c in S.READING_COLUMNS) + ", count(*) AS copies "
    f"FROM ({CLEAN_OBSERVATIONS_SQL}) GROUP BY ALL"
)

# Region forced to the override for the fixed station code, on clean cells.
KEYED_OVERRIDE_SQL = (
    "SELECT source_file, line_no, ForecastSiteCode, CASE WHEN regexp_matches(ForecastSiteCode, "
    f"{_sql_quote(PLAIN_NUMBER)}) AND TRY_CAST(ForecastSiteCode AS DECIMAL(38,18)) = 3204 THEN 'Isle of Man' "
    f"ELSE Region END AS Region FROM ({CLEAN_OBSERVATIONS_SQL})"
)
