"""Stations that stop reporting while others go on.

What is kept of a station's past is the spans in which it was heard without a
long silence. Spans join in any order and as often as one likes to the same
result, so readings may arrive late or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar import schema as S
from isobar.functions.cleaning import to_bigint
from isobar.operators.enrich import with_observation_datetime
from isobar.operators.series import LAND_READINGS_SQL, STATION, hour_number, hour_of

LEAST_SILENCE = 12  # whole hours without a reading

SPANS_SCHEMA = f"{STATION} bigint, first_hour bigint, last_hour bigint"


def heard_hours(valid_clean: DataFrame) -> DataFrame:
    """A span of one hour for each hour in which a land station has a valid reading."""
    land = with_observation_datetime(valid_clean.withColumn("station", to_bigint(STATION))).where(F.col("station") != F.lit(S.SHIP_CODE))
    hours = land.select(F.col("station").alias(STATION), hour_number("ObservationDateTime").alias("first_hour")).distinct()
    return hours.withColumn("last_hour", F.col("first_hour"))


def join_spans(spans: DataFrame) -> DataFrame:
    """The fewest spans per station that cover the given ones and have a silence between them."""
    order = Window.partitionBy(STATION).orderBy("first_hour", "last_hour")
    reached = F.max("last_hour").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_hour") - reached > LEAST_SILENCE, F.lit(True)).cast("int")
    numbered = spans.withColumn("begins", begins).withColumn("span", F.sum("begins").over(order))
    return numbered.groupBy(STATION, "span").agg(F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour")).drop("span")


def silences(spans: DataFrame) -> DataFrame:
    """Silences between joined spans, and those that last until the latest hour heard from any station."""
    clock = spans.agg(F.max("last_hour")).scalar()
    following = F.lead("first_hour").over(Window.partitionBy(STATION).orderBy("first_hour"))
    found = spans.select(STATION, "last_hour", following.alias("next"), clock.alias("clock"))
    found = found.withColumn("silent_hours", F.coalesce("next", F.col("clock") + 1) - F.col("last_hour") - 1)
    return found.where(F.col("silent_hours") >= LEAST_SILENCE).select(
        STATION, hour_of("last_hour").alias("last_heard"), hour_of("next").alias("heard_again"), "silent_hours"
    )


def alarm_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two tables of silences: alarms raised, ended or corrected by a reading, and withdrawn.

    A silence that only goes on is no change.
    """
    old = before.select(STATION, "last_heard", F.struct("heard_again", "silent_hours").alias("old"))
    new = after.select(STATION, "last_heard", F.struct("heard_again", "silent_hours").alias("new"))
    both = old.join(new, [STATION, "last_heard"], "full_outer")
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").when(
        ~F.col("old.heard_again").eqNullSafe(F.col("new.heard_again")), "corrected")
    return both.select(STATION, "last_heard", "new.*", change.alias("change")).where("change is not null")


# ---------------------------------------------------------------- the same result in DuckDB SQL

SILENCES_SQL = f"""
WITH heard AS (SELECT DISTINCT ForecastSiteCode, date_trunc('hour', ObservationDateTime) AS hour FROM ({LAND_READINGS_SQL})),
     gaps AS (SELECT ForecastSiteCode, hour AS last_heard, lead(hour) OVER (PARTITION BY ForecastSiteCode ORDER BY hour) AS heard_again,
                     date_diff('hour', hour, coalesce(heard_again, (SELECT max(hour) FROM heard) + INTERVAL 1 HOUR)) - 1 AS silent_hours FROM heard)
SELECT * FROM gaps WHERE silent_hours >= {LEAST_SILENCE}
"""
