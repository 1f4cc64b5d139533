"""Typing, lookups and deduplication: valid readings to the enriched table.

The enriched table has the 15 reading columns with final types plus four
derived columns (timestamp, visibility band, compass label, weather label).
Lookups are left joins to the small code tables; Spark's planner broadcasts
them when their file size is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a sort-merge join otherwise, so no table is broadcast
without a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar import schema as S
from isobar.functions.cleaning import to_bigint, to_double
from isobar.functions.numeric import bucketize
from isobar.functions.temporal import combine_date_hour, date_text_to_timestamp
from isobar.functions.text import strip_code_suffix, title_case


def cast_columns(clean: DataFrame) -> DataFrame:
    """Give clean, valid reading cells their final types (other columns kept).

    Integer codes and measures become bigint (12.0 gives 12), temperature and
    coordinates the nearest double, and the date a zone-free timestamp.
    """
    casts = {c: to_bigint(c) for c in S.BIGINT_COLUMNS if c in clean.columns}
    casts.update({c: to_double(c) for c in S.DOUBLE_COLUMNS if c in clean.columns})
    if S.DATE_COLUMN in clean.columns:
        casts[S.DATE_COLUMN] = date_text_to_timestamp(S.DATE_COLUMN)
    return clean.withColumns(casts)


def override_region(code: Column | str, region: Column | str, overrides: dict[int, str] = S.REGION_OVERRIDES) -> Column:
    """Region forced for fixed station codes, else the region as given."""
    code_c = F.col(code) if isinstance(code, str) else code
    out = F.col(region) if isinstance(region, str) else region
    for k, v in overrides.items():
        out = F.when(code_c == F.lit(k), F.lit(v)).otherwise(out)
    return out


def lookup(df: DataFrame, table: DataFrame, key: str, table_key: str, table_value: str, out: str) -> DataFrame:
    """Left-join one label column from a code table (exact key match; miss gives null)."""
    tk, tv = f"__lk_{out}", f"__lv_{out}"
    small = table.select(F.col(table_key).alias(tk), F.col(table_value).alias(tv))
    return df.join(small, df[key] == small[tk], "left").drop(tk).withColumnRenamed(tv, out)


def lookup_weather_type(
    df: DataFrame, weather_codes: DataFrame, code: str = "SignificantWeatherCode", out: str = "WeatherType",
    missing_label: str = S.MISSING_WEATHER_LABEL,
) -> DataFrame:
    """Weather label of the code; a fixed label when the code is null."""
    joined = lookup(df, weather_codes, code, "code", "label", out)
    return joined.withColumn(out, F.when(F.col(code).isNull(), F.lit(missing_label)).otherwise(F.col(out)))


def lookup_compass(df: DataFrame, compass_points: DataFrame, code: str = "WindDirection", out: str = "WindCompass") -> DataFrame:
    return lookup(df, compass_points, code, "code", "label", out)


def lookup_country(df: DataFrame, region_countries: DataFrame, region: str = "Region", out: str = "Country") -> DataFrame:
    """Country looked up from the region; the row's own country is replaced, even on a miss."""
    base = df.drop(out) if out in df.columns else df
    joined = lookup(base, region_countries, region, "region", "country", out)
    return joined


def prepare_sites(typed: DataFrame) -> DataFrame:
    """Title-cased site names without the code suffix, and overridden regions."""
    return typed.withColumns(
        {
            "SiteName": title_case(strip_code_suffix("SiteName", "ForecastSiteCode")),
            "Region": override_region("ForecastSiteCode", "Region"),
        }
    )


# Columns that decide an enriched row: the four derived columns and Country are
# functions of these, so deduplicating on them equals deduplicating all 19.
DEDUP_COLUMNS = [c for c in S.READING_COLUMNS if c != "Country"]


def deduplicated_readings(valid_clean: DataFrame) -> DataFrame:
    """The distinct typed readings of the enriched table, before any label lookup.

    Rows are typed and their site names and regions corrected, deduplicated on
    the 14 columns that decide every enriched column (a narrow shuffle), and
    given their timestamp and visibility band. It holds exactly the rows of
    :func:`enrich_observations`; summaries that need no looked-up label read
    it and skip the lookup joins.
    """
    typed = prepare_sites(cast_columns(valid_clean)).select(*DEDUP_COLUMNS)
    return _with_time_and_band(typed.dropDuplicates(DEDUP_COLUMNS))


def _with_time_and_band(typed: DataFrame) -> DataFrame:
    return typed.withColumns(
        {
            "ObservationDateTime": F.timestamp_add(
                "HOUR", F.col("ObservationTime") - F.hour("ObservationDate"), F.col("ObservationDate")
            ),
            "VisibilityDescription": bucketize("Visibility", S.VISIBILITY_BANDS),
        }
    )


def current_readings(valid_clean: DataFrame) -> DataFrame:
    """The reading delivered last for each station and time, before any label lookup.

    Ships and platforms share one code, so theirs are told apart by position as
    well. The last delivery wins whole, its nulls included; ``landed_at`` is when
    it landed and ``versions`` counts the different readings delivered.
    """
    delivery = F.struct(F.col(S.LANDED_AT).cast("timestamp_ntz").alias(S.LANDED_AT), S.SOURCE_FILE, S.LINE_NO)
    typed = prepare_sites(cast_columns(valid_clean)).select(*DEDUP_COLUMNS, delivery.alias("__delivery"))
    versions = _with_time_and_band(typed.groupBy(*DEDUP_COLUMNS).agg(F.max("__delivery").alias("__delivery")))
    shared = F.col("ForecastSiteCode") == F.lit(S.SHIP_CODE)
    position = F.when(shared, F.struct("Latitude", "Longitude"))
    latest = versions.groupBy("ForecastSiteCode", "ObservationDateTime", position.alias("__position")).agg(
        F.max_by(F.struct(*versions.columns), "__delivery").alias("__r"), F.count(F.lit(1)).alias("versions")
    )
    return latest.select("__r.*", "versions").withColumn(S.LANDED_AT, F.col("__delivery.landed_at")).drop("__delivery")


def add_labels(readings: DataFrame, weather_codes: DataFrame, compass_points: DataFrame,
               region_countries: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """Country, compass and weather labels looked up for deduplicated readings (19 columns and the ``kept`` ones)."""
    out = lookup_country(readings, region_countries)
    out = lookup_compass(out, compass_points)
    out = lookup_weather_type(out, weather_codes)
    return out.select(*S.ENRICHED_COLUMNS, *(kept or []))


def enrich_observations(
    valid_clean: DataFrame,
    weather_codes: DataFrame,
    compass_points: DataFrame,
    region_countries: DataFrame,
) -> DataFrame:
    """The typed, enriched, deduplicated 19-column observation table.

    Rows are typed and their site names and regions corrected first; they are
    then deduplicated on the 14 columns that decide every output column, which
    keeps the shuffle narrow, and only the surviving rows are looked up.
    """
    return add_labels(deduplicated_readings(valid_clean), weather_codes, compass_points, region_countries)


def site_countries(valid_clean: DataFrame, region_countries: DataFrame) -> DataFrame:
    """The different station codes, positions, regions and countries of the enriched table.

    Rows are deduplicated on these columns alone, as the whole readings would fill the shuffle.
    """
    sites = prepare_sites(cast_columns(valid_clean)).select("ForecastSiteCode", "Latitude", "Longitude", "Region").distinct()
    return lookup_country(sites, region_countries)


def with_observation_datetime(valid_clean: DataFrame, out: str = "ObservationDateTime") -> DataFrame:
    """Add the reading timestamp built from the clean date text and hour."""
    return valid_clean.withColumn(out, combine_date_hour(S.DATE_COLUMN, to_bigint("ObservationTime")))


# ---------------------------------------------------------------- the same results in DuckDB SQL
# The typed and enriched tables stated in DuckDB SQL over ``observations`` and
# the three code tables, used by the tests as an independent statement.


def _sql_title_case(expr: str) -> str:
    runs = f"regexp_extract_all(lower({expr}), '\\pL+|\\PL+')"
    return f"array_to_string(list_transform({runs}, lambda x: upper(x[1]) || x[2:]), '')"


def _sql_typed(valid_sql: str) -> str:
    cols = []
    for c in S.READING_COLUMNS:
        if c in S.BIGINT_COLUMNS:
            cols.append(f"CAST(CAST(\"{c}\" AS DOUBLE) AS BIGINT) AS \"{c}\"")
        elif c in S.DOUBLE_COLUMNS:
            cols.append(f"CAST(\"{c}\" AS DOUBLE) AS \"{c}\"")
        elif c == S.DATE_COLUMN:
            cols.append(f"strptime(\"{c}\", '%Y-%m-%dT%H:%M:%S') AS \"{c}\"")
        else:
            cols.append(f"\"{c}\"")
    return f"SELECT source_file, line_no, landed_at, {', '.join(cols)} FROM ({valid_sql})"


def _sql_visibility_band(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} >= {low} THEN '{label}'" for low, label in reversed(S.VISIBILITY_BANDS))
    return f"CASE {whens} END"


def _sql_stripped_name(name: str, code: str) -> str:
    return f"substr({name}, 1, greatest(length({name}) - CASE WHEN {code} < 10000 THEN 7 ELSE 8 END, 0))"


def _sql_enriched(valid_sql: str) -> str:
    typed = _sql_typed(valid_sql)
    override = " ".join(f"WHEN t.ForecastSiteCode = {k} THEN '{v}'" for k, v in S.REGION_OVERRIDES.items())
    prepared = f"""
      SELECT t.ForecastSiteCode, t.ObservationTime, t.ObservationDate, t.WindDirection, t.WindSpeed, t.WindGust,
             t.Visibility, t.ScreenTemperature, t.Pressure, t.SignificantWeatherCode,
             {_sql_title_case(_sql_stripped_name('t.SiteName', 't.ForecastSiteCode'))} AS SiteName,
             t.Latitude, t.Longitude,
             CASE {override} ELSE t.Region END AS Region
      FROM ({typed}) t"""
    return f"""
    SELECT DISTINCT p.ForecastSiteCode, p.ObservationTime, p.ObservationDate, p.WindDirection, p.WindSpeed, p.WindGust,
           p.Visibility, p.ScreenTemperature, p.Pressure, p.SignificantWeatherCode, p.SiteName, p.Latitude, p.Longitude,
           p.Region, rc.country AS Country,
           p.ObservationDate + to_hours(CAST(p.ObservationTime - hour(p.ObservationDate) AS BIGINT)) AS ObservationDateTime,
           {_sql_visibility_band('p.Visibility')} AS VisibilityDescription,
           cp.label AS WindCompass,
           CASE WHEN p.SignificantWeatherCode IS NULL THEN '{S.MISSING_WEATHER_LABEL}' ELSE wc.label END AS WeatherType
    FROM ({prepared}) p
    LEFT JOIN region_countries rc ON rc.region = p.Region
    LEFT JOIN compass_points cp ON cp.code = p.WindDirection
    LEFT JOIN weather_codes wc ON wc.code = p.SignificantWeatherCode"""


def _valid_sql() -> str:
    from isobar.operators.validation import VALID_OBSERVATIONS_SQL

    return VALID_OBSERVATIONS_SQL


# Valid rows with final types, lineage kept.
TYPED_OBSERVATIONS_SQL = _sql_typed(_valid_sql())

# The 19-column enriched, deduplicated observation table.
ENRICHED_OBSERVATIONS_SQL = _sql_enriched(_valid_sql())

CAST_COLUMNS_SQL = "SELECT source_file, line_no, " + ", ".join(f'"{c}"' for c in S.READING_COLUMNS) + f" FROM ({TYPED_OBSERVATIONS_SQL})"

COMBINE_DATE_HOUR_SQL = (
    "SELECT source_file, line_no, ObservationDate + to_hours(CAST(ObservationTime - hour(ObservationDate) AS BIGINT)) "
    f"AS ObservationDateTime FROM ({TYPED_OBSERVATIONS_SQL})"
)

STRIP_CODE_SUFFIX_SQL = (
    f"SELECT source_file, line_no, ForecastSiteCode, {_sql_stripped_name('SiteName', 'ForecastSiteCode')} AS SiteName "
    f"FROM ({TYPED_OBSERVATIONS_SQL})"
)

TITLE_CASE_SQL = (
    f"SELECT source_file, line_no, {_sql_title_case(_sql_stripped_name('SiteName', 'ForecastSiteCode'))} AS SiteName "
    f"FROM ({TYPED_OBSERVATIONS_SQL})"
)

BUCKETIZE_SQL = (
    f"SELECT source_file, line_no, Visibility, {_sql_visibility_band('Visibility')} AS VisibilityDescription "
    f"FROM ({TYPED_OBSERVATIONS_SQL})"
)

LOOKUP_COMPASS_SQL = (
    "SELECT t.source_file, t.line_no, t.WindDirection, cp.label AS WindCompass "
    f"FROM ({TYPED_OBSERVATIONS_SQL}) t LEFT JOIN compass_points cp ON cp.code = t.WindDirection"
)

LOOKUP_WEATHER_TYPE_SQL = (
    "SELECT t.source_file, t.line_no, t.SignificantWeatherCode, "
    f"CASE WHEN t.SignificantWeatherCode IS NULL THEN '{S.MISSING_WEATHER_LABEL}' ELSE wc.label END AS WeatherType "
    f"FROM ({TYPED_OBSERVATIONS_SQL}) t LEFT JOIN weather_codes wc ON wc.code = t.SignificantWeatherCode"
)

LOOKUP_COUNTRY_SQL = (
    "SELECT t.source_file, t.line_no, t.Region, rc.country AS Country FROM ("
    "SELECT source_file, line_no, CASE WHEN ForecastSiteCode = 3204 THEN 'Isle of Man' ELSE Region END AS Region "
    f"FROM ({TYPED_OBSERVATIONS_SQL})) t LEFT JOIN region_countries rc ON rc.region = t.Region"
)

DISTINCT_SITES_SQL = f"SELECT DISTINCT ForecastSiteCode, Latitude, Longitude FROM ({TYPED_OBSERVATIONS_SQL})"
