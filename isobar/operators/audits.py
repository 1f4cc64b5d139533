"""Delivery audits: per-file summaries, late readings, duplicated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar import schema as S
from isobar.functions.cleaning import to_bigint
from isobar.functions.temporal import combine_date_hour, date_text_to_timestamp, delivery_month, month_start
from isobar.operators.validation import validity


def _is_late(date_ts, source_file) -> object:
    return month_start(date_ts) < delivery_month(source_file)


def file_ingest_audit(clean: DataFrame) -> DataFrame:
    """Per delivered file: rows, invalid rows, late valid rows and the span of valid dates.

    One pass with conditional aggregates; a very large file is pre-combined on
    every executor before its single result row is assembled.
    """
    ok = validity(clean.columns)
    date_ts = date_text_to_timestamp(S.DATE_COLUMN)
    staged = clean.select(
        S.SOURCE_FILE, S.LANDED_AT, ok.alias("__ok"),
        F.when(ok, date_ts).alias("__d"),
    )
    return staged.groupBy(S.SOURCE_FILE).agg(
        F.max(S.LANDED_AT).alias(S.LANDED_AT),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("__ok"), F.lit(1))).alias("invalid_rows"),
        F.count(F.when(F.col("__ok") & _is_late(F.col("__d"), F.col(S.SOURCE_FILE)), F.lit(1))).alias("late_rows"),
        F.min("__d").alias("first_date"),
        F.max("__d").alias("last_date"),
    )


def late_arrivals(valid_clean: DataFrame) -> DataFrame:
    """Valid readings delivered in a later month's file, with whole days late."""
    odt = combine_date_hour(S.DATE_COLUMN, to_bigint("ObservationTime"))
    late = valid_clean.where(_is_late(date_text_to_timestamp(S.DATE_COLUMN), F.col(S.SOURCE_FILE)))
    return late.select(
        S.SOURCE_FILE, S.LINE_NO,
        to_bigint("ForecastSiteCode").alias("ForecastSiteCode"),
        odt.alias("ObservationDateTime"),
        F.col(S.LANDED_AT).cast("timestamp_ntz").alias(S.LANDED_AT),
    ).withColumn(
        "days_late",
        F.floor(
            F.timestamp_diff("MICROSECOND", F.col("ObservationDateTime"), F.col(S.LANDED_AT)) / F.lit(86400000000)
        ).cast("bigint"),
    )


def duplicate_file_detection(feed: DataFrame) -> DataFrame:
    """Delivered files whose bytes equal another file's, with the first name and copies.

    Files are grouped by a SHA-256 digest of their bytes plus their length; the
    digest stands in for the bytes in the shuffle, so whole files never move.
    """
    keyed = feed.select(
        "file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        F.sha2(F.col("content"), 256).alias("__h"), F.length("content").alias("__len"),
    )
    groups = keyed.groupBy(F.col("__h").alias("__gh"), F.col("__len").alias("__gl")).agg(
        F.min("file_name").alias("first_file"),
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed"),
    ).where(F.col("copies") >= 2)
    cond = (keyed["__h"] == groups["__gh"]) & (keyed["__len"] == groups["__gl"])
    return keyed.join(groups, cond, "inner").select("file_name", "first_file", "copies", "first_landed")


# ---------------------------------------------------------------- the same results in DuckDB SQL


def _flagged_sql() -> str:
    from isobar.operators.validation import FLAGGED_OBSERVATIONS_SQL

    return FLAGGED_OBSERVATIONS_SQL


def _delivery_month_sql(col: str = "source_file") -> str:
    return f"CAST(strptime(regexp_extract({col}, 'weather\\.([0-9]{{6}})01', 1) || '01', '%Y%m%d') AS DATE)"


FILE_INGEST_AUDIT_SQL = f"""
SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_rows,
       count(*) FILTER (WHERE is_valid AND CAST(date_trunc('month', try_strptime(ObservationDate, '%Y-%m-%dT%H:%M:%S')) AS DATE) < {_delivery_month_sql()}) AS late_rows,
       min(CASE WHEN is_valid THEN try_strptime(ObservationDate, '%Y-%m-%dT%H:%M:%S') END) AS first_date,
       max(CASE WHEN is_valid THEN try_strptime(ObservationDate, '%Y-%m-%dT%H:%M:%S') END) AS last_date
FROM ({_flagged_sql()}) GROUP BY 1
"""


def _typed_sql() -> str:
    from isobar.operators.enrich import TYPED_OBSERVATIONS_SQL

    return TYPED_OBSERVATIONS_SQL


LATE_ARRIVALS_SQL = f"""
SELECT source_file, line_no, ForecastSiteCode, odt AS ObservationDateTime, landed_at,
       CAST(floor(date_diff('microsecond', odt, landed_at) / 86400000000.0) AS BIGINT) AS days_late
FROM (SELECT *, ObservationDate + to_hours(CAST(ObservationTime - hour(ObservationDate) AS BIGINT)) AS odt FROM ({_typed_sql()}))
WHERE CAST(date_trunc('month', ObservationDate) AS DATE) < {_delivery_month_sql()}
"""

SCALAR_SUBQUERY_FILTER_SQL = f"""
SELECT source_file, line_no, ForecastSiteCode,
       ObservationDate + to_hours(CAST(ObservationTime - hour(ObservationDate) AS BIGINT)) AS ObservationDateTime, ScreenTemperature
FROM ({_typed_sql()}) WHERE ScreenTemperature = (SELECT max(ScreenTemperature) FROM ({_typed_sql()}))
"""

DUPLICATE_FILE_DETECTION_SQL = """
WITH f AS (SELECT file_name, landed_at, sha256(content) AS h FROM feed_files),
     g AS (SELECT h, min(file_name) AS first_file, count(*) AS copies, min(landed_at) AS first_landed FROM f GROUP BY h HAVING count(*) >= 2)
SELECT f.file_name, g.first_file, g.copies, g.first_landed FROM f JOIN g USING (h)
"""
