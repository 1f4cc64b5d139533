"""Daily means as they stood at each monthly publication, and what later deliveries changed.

A reading counts from the month in which it first landed. Exact partial sums per
site-day and landing month are enough to tell every published mean, so the
readings are aggregated once, however many publications there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar import schema as S
from isobar.functions.numeric import rounded_mean, to_units
from isobar.operators.enrich import DEDUP_COLUMNS, TYPED_OBSERVATIONS_SQL, _sql_stripped_name, _sql_title_case, cast_columns, prepare_sites
from isobar.operators.extremes import DAILY_KEYS


def restated_daily_averages(valid_clean: DataFrame) -> DataFrame:
    """Published daily means that a later month's deliveries changed, with the values before and after.

    One row per publication that changed a site-day which the one before it
    already held. A mean that appears where there was none is a change.
    """
    month = F.date_format(S.LANDED_AT, "yyyy-MM")
    typed = prepare_sites(cast_columns(valid_clean)).select(*DEDUP_COLUMNS, month.alias("month"))
    readings = typed.groupBy(*DEDUP_COLUMNS).agg(F.min("month").alias("published_month"))
    parts = readings.groupBy(*DAILY_KEYS, "published_month").agg(F.sum(to_units("ScreenTemperature", 2)).alias("part"), F.count("ScreenTemperature").alias("n_part"))
    publications = Window.partitionBy(*DAILY_KEYS).orderBy("published_month")
    so_far = publications.rowsBetween(Window.unboundedPreceding, 0)
    means = parts.withColumns({"total": F.sum("part").over(so_far), "n": F.sum("n_part").over(so_far)}).withColumn("after", rounded_mean("total", "n", 2))
    means = means.withColumns({"before": F.lag("after").over(publications), "number": F.row_number().over(publications)})
    changed = (F.col("number") > 1) & ~F.col("before").eqNullSafe(F.col("after"))
    return means.where(changed).select("published_month", *DAILY_KEYS, "before", "after")


# Daily means worked out anew for every publication from all rows landed until then, in DuckDB SQL.
_OVERRIDE = " ".join(f"WHEN ForecastSiteCode = {code} THEN '{region}'" for code, region in S.REGION_OVERRIDES.items())
RESTATED_DAILY_AVERAGES_SQL = f"""
WITH landed AS (
       SELECT * EXCLUDE (source_file, line_no, landed_at, Country, SiteName, Region), strftime(landed_at, '%Y-%m') AS month,
              {_sql_title_case(_sql_stripped_name('SiteName', 'ForecastSiteCode'))} AS SiteName, CASE {_OVERRIDE} ELSE Region END AS Region
       FROM ({TYPED_OBSERVATIONS_SQL})),
     months AS (SELECT m, row_number() OVER (ORDER BY m) AS number FROM (SELECT DISTINCT strftime(landed_at, '%Y-%m') AS m FROM observations)),
     held AS (SELECT DISTINCT months.m, number, landed.* EXCLUDE (month) FROM months JOIN landed ON landed.month <= months.m),
     published AS (SELECT m, number, ObservationDate, Region, SiteName, sum(CAST(round(ScreenTemperature * 100) AS BIGINT)) AS t, count(ScreenTemperature) AS n,
                          CASE WHEN n > 0 THEN CAST(sign(t) * ((2 * abs(t) + n) // (2 * n)) / 100 AS DOUBLE) END AS mean
                   FROM held GROUP BY ALL)
SELECT a.m AS published_month, a.ObservationDate, a.Region, a.SiteName, b.mean AS before, a.mean AS after
FROM published a JOIN published b ON b.number = a.number - 1 AND b.ObservationDate = a.ObservationDate
     AND b.Region IS NOT DISTINCT FROM a.Region AND b.SiteName IS NOT DISTINCT FROM a.SiteName
WHERE a.mean IS DISTINCT FROM b.mean
"""
