"""Ready-made jobs over a dataset folder of the input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame (jobs that write tables write them
under the session's shared folder first). They are thin wirings of the
operators in ``isobar.operators`` and ``isobar.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import schema as S
from isobar.functions.cleaning import is_plain_number, to_bigint, to_double
from isobar.functions.numeric import bucketize
from isobar.functions import temporal
from isobar.functions.text import strip_code_suffix as strip_suffix_expr
from isobar.functions.text import title_case as title_case_expr
from isobar.operators import audits, enrich, extremes, geocode, imputation, neighbours, publications, series, silences, summaries, surroundings, validation
from isobar.operators.ordering import sort_order, with_row_positions
from isobar.plans import etl, incremental
from isobar.session import ensure_checkpoint_dir, output_dir
from isobar.sources import csv_out, feed_files, parquet_io, tables

READING_AND_LINEAGE = S.LINEAGE + S.READING_COLUMNS


# ---------------------------------------------------------------- building blocks


def clean_observations(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Observation rows with every reading cell trimmed and missing markers nulled."""
    obs = tables.observations(spark, tables_dir, [*S.LINEAGE, *(extra or []), *S.READING_COLUMNS])
    return validation.clean_readings(obs)


def valid_observations(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Clean observation rows on which no validation rule fails."""
    return validation.valid_rows(clean_observations(spark, tables_dir, extra))


def enriched_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_observations(
        valid_observations(spark, tables_dir),
        tables.weather_codes(spark, tables_dir),
        tables.compass_points(spark, tables_dir),
        tables.region_countries(spark, tables_dir),
    )


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the enriched table without the looked-up labels (no lookup joins)."""
    return enrich.deduplicated_readings(valid_observations(spark, tables_dir))


def daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.daily_average(distinct_readings(spark, tables_dir))


# ---------------------------------------------------------------- cleaning


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = tables.observations(spark, tables_dir, READING_AND_LINEAGE)
    return validation.trim_readings(obs)


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_observations(spark, tables_dir)


def keyed_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_observations(spark, tables_dir)
    code = F.when(is_plain_number("ForecastSiteCode"), F.col("ForecastSiteCode").try_cast("decimal(38,18)"))
    region = F.when(code == F.lit(3204), F.lit(S.REGION_OVERRIDES[3204])).otherwise(F.col("Region"))
    return clean.select(*S.LINEAGE, "ForecastSiteCode", region.alias("Region"))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = enrich.cast_columns(valid_observations(spark, tables_dir))
    return typed.select(*READING_AND_LINEAGE)


def combine_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir)
    return enrich.with_observation_datetime(valid).select(*S.LINEAGE, "ObservationDateTime")


def strip_code_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir)
    code = to_bigint("ForecastSiteCode")
    return valid.select(*S.LINEAGE, code.alias("ForecastSiteCode"), strip_suffix_expr("SiteName", code).alias("SiteName"))


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir)
    stripped = strip_suffix_expr("SiteName", to_bigint("ForecastSiteCode"))
    return valid.select(*S.LINEAGE, title_case_expr(stripped).alias("SiteName"))


def bucketize_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir)
    vis = to_bigint("Visibility")
    return valid.select(*S.LINEAGE, vis.alias("Visibility"), bucketize(vis, S.VISIBILITY_BANDS).alias("VisibilityDescription"))


# ---------------------------------------------------------------- lookups


def lookup_compass(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir).select(*S.LINEAGE, to_bigint("WindDirection").alias("WindDirection"))
    return enrich.lookup_compass(valid, tables.compass_points(spark, tables_dir)).select(*S.LINEAGE, "WindDirection", "WindCompass")


def lookup_weather_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir).select(
        *S.LINEAGE, to_bigint("SignificantWeatherCode").alias("SignificantWeatherCode")
    )
    return enrich.lookup_weather_type(valid, tables.weather_codes(spark, tables_dir)).select(
        *S.LINEAGE, "SignificantWeatherCode", "WeatherType"
    )


def lookup_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir).select(
        *S.LINEAGE, enrich.override_region(to_bigint("ForecastSiteCode"), "Region").alias("Region")
    )
    return enrich.lookup_country(valid, tables.region_countries(spark, tables_dir)).select(*S.LINEAGE, "Region", "Country")


def scalar_subquery_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir)
    rows = valid.select(
        *S.LINEAGE,
        to_bigint("ForecastSiteCode").alias("ForecastSiteCode"),
        temporal.combine_date_hour(S.DATE_COLUMN, to_bigint("ObservationTime")).alias("ObservationDateTime"),
        to_double("ScreenTemperature").alias("ScreenTemperature"),
    )
    return extremes.top_ties(rows, "ScreenTemperature")


# ---------------------------------------------------------------- validation


def _rule_report(spark: SparkSession, tables_dir: str, rule: str, with_value: bool = True) -> DataFrame:
    clean = clean_observations(spark, tables_dir)
    out = validation.failures(clean, validation.checks_for_rule(rule))
    cols = [*S.LINEAGE, "column"] + (["value"] if with_value else [])
    return out.select(*cols)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_report(spark, tables_dir, S.RULE_RANGE)


def check_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_report(spark, tables_dir, S.RULE_TYPE)


def check_convertible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_report(spark, tables_dir, S.RULE_CONVERTIBLE)


def check_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_report(spark, tables_dir, S.RULE_DATE_FORMAT)


def check_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_report(spark, tables_dir, S.RULE_PATTERN)


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_report(spark, tables_dir, S.RULE_REQUIRED, with_value=False)


def violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.violation_report(clean_observations(spark, tables_dir))


def validation_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try the gated load of observations; return its stored failures per column and rule.

    Rows mean that the load was refused and the enriched table left as it was.
    """
    base = output_dir(spark, "validation_gate", tables_dir)
    try:
        etl.gated_load(clean_observations(spark, tables_dir), _lookups(spark, tables_dir), base)
    except validation.ValidationFailed:
        pass
    return etl.gate_summary(spark, base)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid rows to a clean table and invalid ones, with their reasons, to a quarantine; return the latter."""
    raw = tables.observations(spark, tables_dir, [*S.LINEAGE, S.LANDED_AT, *S.READING_COLUMNS])
    raw = raw.withColumn(S.LANDED_AT, F.col(S.LANDED_AT).cast("timestamp_ntz"))
    good, bad = validation.split_valid(raw)
    base = output_dir(spark, "quarantine_invalid_rows", tables_dir)
    parquet_io.write_parquet(good, base + "/clean", row_group_rows=None)
    bad = bad.select(*S.LINEAGE, S.LANDED_AT, *S.READING_COLUMNS, "reasons")
    parquet_io.write_parquet(bad, base + "/quarantine", row_group_rows=None)
    return spark.read.schema(bad.schema).parquet(base + "/quarantine")


# ---------------------------------------------------------------- tables and dedup


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_observations(spark, tables_dir)
    return clean.groupBy(*S.READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_observations(spark, tables_dir)
    return valid.select(
        to_bigint("ForecastSiteCode").alias("ForecastSiteCode"),
        to_double("Latitude").alias("Latitude"),
        to_double("Longitude").alias("Longitude"),
    ).distinct()


def enrich_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_observations(spark, tables_dir)


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched reading delivered last for each station and time, with its landing time and number of versions."""
    latest = enrich.current_readings(valid_observations(spark, tables_dir, extra=[S.LANDED_AT]))
    found = _lookups(spark, tables_dir)
    return enrich.add_labels(latest, found.weather_codes, found.compass_points, found.region_countries, [S.LANDED_AT, "versions"])


def sort_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_row_positions(enriched_observations(spark, tables_dir), sort_order(S.SORT_KEYS))


# ---------------------------------------------------------------- extremes


def daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_averages(spark, tables_dir)


def max_of_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.max_of_averages(daily_averages(spark, tables_dir))


def hottest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.hottest_day(daily_averages(spark, tables_dir))


def hottest_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.hottest_day_first(hottest_day(spark, tables_dir))


def coldest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.coldest_day(daily_averages(spark, tables_dir))


def hottest_day_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.hottest_day_per_region(daily_averages(spark, tables_dir))


def hottest_day_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes.hottest_day_per_month(daily_averages(spark, tables_dir))


def windiest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = extremes.top_ties(enriched_observations(spark, tables_dir), "WindGust")
    return top.select("ForecastSiteCode", "SiteName", "ObservationDateTime", "WindGust", "WindSpeed", "WindCompass")


# ---------------------------------------------------------------- summaries


def daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_extremes(distinct_readings(spark, tables_dir))


def monthly_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_region_summary(distinct_readings(spark, tables_dir))


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.wind_rose(enriched_observations(spark, tables_dir))


def visibility_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.visibility_band_counts(distinct_readings(spark, tables_dir))


def weather_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.weather_type_frequency(enriched_observations(spark, tables_dir))


def round_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.round_measure(distinct_readings(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.conflicting_readings(distinct_readings(spark, tables_dir))


def station_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.station_hour_gaps(distinct_readings(spark, tables_dir))


def site_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.site_position_changes(distinct_readings(spark, tables_dir))


def region_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.region_backfill(distinct_readings(spark, tables_dir))


def wettest_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.wettest_sites(distinct_readings(spark, tables_dir))


def approx_sites_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_sites_per_day(distinct_readings(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_temperature_quantiles(distinct_readings(spark, tables_dir))


# ---------------------------------------------------------------- station histories


def land_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading delivered last for each land station and time, without looked-up labels."""
    return series.land_readings(enrich.current_readings(valid_observations(spark, tables_dir, extra=[S.LANDED_AT])))


def frost_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.frost_spells(land_readings(spark, tables_dir))


def hourly_station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and pressure of each land station for every hour, with gaps filled and marked."""
    return series.hourly_series(land_readings(spark, tables_dir), {"ScreenTemperature": "temperature", "Pressure": "pressure"})


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each land temperature beside the median of the five nearest stations, to expose faulty sensors."""
    return neighbours.compare_with_neighbours(land_readings(spark, tables_dir))


def sensor_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each station's thermometer most clearly jumped against its neighbours."""
    return neighbours.sensor_shifts(neighbour_temperature_check(spark, tables_dir))


def restated_daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published daily means that later deliveries changed."""
    return publications.restated_daily_averages(valid_observations(spark, tables_dir, extra=[S.LANDED_AT]))


def observed_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current reading with the weather that an observer nearby last reported."""
    readings = enrich.current_readings(valid_observations(spark, tables_dir, extra=[S.LANDED_AT]))
    observers = tables.observer_readings(spark, tables_dir, [*S.LINEAGE, S.LANDED_AT, *S.READING_COLUMNS])
    reports = series.land_readings(enrich.current_readings(validation.valid_rows(validation.clean_readings(observers))))
    reports = enrich.lookup_weather_type(reports.where("SignificantWeatherCode is not null"), tables.weather_codes(spark, tables_dir))
    return surroundings.observed_weather(readings, reports)


def rain_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain reported close in space and time, as connected areas with their duration and extent."""
    ensure_checkpoint_dir(spark)
    return surroundings.rain_areas(land_readings(spark, tables_dir))


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of a land station of twelve hours or more."""
    return silences.silences(silences.join_spans(silences.heard_hours(valid_observations(spark, tables_dir))))


# ---------------------------------------------------------------- audits


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = audits.file_ingest_audit(clean_observations(spark, tables_dir, extra=[S.LANDED_AT]))
    return out.withColumn(S.LANDED_AT, F.col(S.LANDED_AT).cast("timestamp_ntz"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_arrivals(valid_observations(spark, tables_dir, extra=[S.LANDED_AT]))


def duplicate_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_file_detection(tables.feed_files(spark, tables_dir))


# ---------------------------------------------------------------- delivered files


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.feed_files(spark, tables_dir)


def csv_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_files.contract_verdicts(_feed(spark, tables_dir)).select("file_name", "verdict", "data_lines")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_files.scan_rows(_feed(spark, tables_dir)).drop("landed_at")


def union_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned observation rows and rows scanned from feed files, every row kept."""
    obs = clean_observations(spark, tables_dir).select(
        F.lit("observations").alias("origin"), F.col(S.SOURCE_FILE).alias("source"), S.LINE_NO, *S.READING_COLUMNS
    )
    scanned = csv_scan(spark, tables_dir).select(
        F.lit("feed_files").alias("origin"), F.col("file_name").alias("source"), S.LINE_NO, *S.READING_COLUMNS
    )
    return obs.unionByName(scanned)


# ---------------------------------------------------------------- sinks and SQL


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched table sorted and in small row groups, then read it back."""
    path = output_dir(spark, "parquet_sink", tables_dir) + "/enriched"
    parquet_io.write_parquet(enriched_observations(spark, tables_dir), path, order=sort_order(S.SORT_KEYS))
    return spark.read.parquet(path)


# Daily mean temperature per day, region and site, over a Parquet dataset addressed by path.
DAILY_AVERAGE_OVER_PATH_SQL = """
SELECT ObservationDate, Region, SiteName, ROUND(AVG(CAST(ScreenTemperature AS DECIMAL(18, 6))), 2) AS DailyAverageTemperature
FROM parquet.`{path}`
GROUP BY ObservationDate, Region, SiteName
"""


def parquet_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller SQL over the written enriched Parquet, addressed by its path."""
    path = output_dir(spark, "parquet_sql", tables_dir) + "/enriched"
    parquet_io.write_parquet(enriched_observations(spark, tables_dir), path, order=sort_order(S.SORT_KEYS))
    return parquet_io.query_parquet(spark, DAILY_AVERAGE_OVER_PATH_SQL.format(path=path)).withColumn(
        "DailyAverageTemperature", F.col("DailyAverageTemperature").cast("double")
    )


SITE_SCHEMA = "ForecastSiteCode BIGINT, Latitude DOUBLE, Longitude DOUBLE"


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distinct site coordinates as one headed CSV file and read it back."""
    path = output_dir(spark, "csv_sink", tables_dir) + "/sites.csv"
    csv_out.write_single_csv(distinct_sites(spark, tables_dir), path)
    return csv_out.read_single_csv(spark, path, SITE_SCHEMA)


# ---------------------------------------------------------------- geocoder replies


def _replies(spark: SparkSession, tables_dir: str, only_ok: bool = True) -> DataFrame:
    return geocode.parse_replies(tables.geocode_responses(spark, tables_dir), only_ok=only_ok)


def extract_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replies(spark, tables_dir)


def optional_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _replies(spark, tables_dir, only_ok=False)
    return parsed.select("request_id", geocode.address_value("address", "state_district").alias("state_district"))


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.conform_columns(_replies(spark, tables_dir))


def first_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = F.col("address")
    return _replies(spark, tables_dir).select(
        "request_id",
        geocode.first_present(geocode.address_value(a, "state_district"), geocode.address_value(a, "county")).alias("Region"),
    )


def concat_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = F.col("address")
    return _replies(spark, tables_dir).select(
        "request_id",
        geocode.locality(
            geocode.address_value(a, "town"), geocode.address_value(a, "city"), geocode.address_value(a, "village")
        ).alias("Locality"),
    )


def normalize_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address table of successful replies, also written as one headed CSV file.

    CSV writes null and empty alike, so the returned rows are the table itself,
    not the file read back.
    """
    table = geocode.normalize_addresses(_replies(spark, tables_dir))
    csv_out.write_single_csv(table, output_dir(spark, "normalize_addresses", tables_dir) + "/addresses.csv")
    return table


def latest_site_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.latest_site_address(tables.geocode_responses(spark, tables_dir))


def geocode_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.geocode_call_summary(tables.geocode_responses(spark, tables_dir))


def geocode_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site positions that the geocoding service still has to be asked about."""
    positions = valid_observations(spark, tables_dir).select(
        to_bigint("ForecastSiteCode").alias("ForecastSiteCode"), to_double("Latitude").alias("Latitude"), to_double("Longitude").alias("Longitude")
    )
    return geocode.geocode_backlog(positions, tables.geocode_responses(spark, tables_dir))


def reverse_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.reverse_geocode(distinct_sites(spark, tables_dir), tables.gazetteer(spark, tables_dir))


def site_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct site position with the address of its nearest place, written as one headed CSV file."""
    ensure_checkpoint_dir(spark)
    table = reverse_geocode(spark, tables_dir).select("ForecastSiteCode", "Latitude", "Longitude", *geocode.PLACE_COLUMNS).checkpoint()
    csv_out.write_single_csv(table, output_dir(spark, "site_addresses", tables_dir) + "/site_addresses.csv")
    return table


def region_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The enriched rows have every valid position, so the readings are cleaned once.
    ensure_checkpoint_dir(spark)
    enriched = enrich.site_countries(valid_observations(spark, tables_dir), tables.region_countries(spark, tables_dir)).checkpoint()
    positions = enriched.select("ForecastSiteCode", "Latitude", "Longitude").distinct()
    return geocode.region_audit(enriched, geocode.reverse_geocode(positions, tables.gazetteer(spark, tables_dir)))


def nearby_site_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode.nearby_site_pairs(distinct_sites(spark, tables_dir))


# ---------------------------------------------------------------- loads


def _lookups(spark: SparkSession, tables_dir: str) -> etl.Lookups:
    return etl.Lookups(
        tables.weather_codes(spark, tables_dir), tables.compass_points(spark, tables_dir), tables.region_countries(spark, tables_dir)
    )


def weather_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict load of all delivered files; raises when any file or row is rejected."""
    out = output_dir(spark, "weather_etl", tables_dir) + "/enriched"
    return etl.strict_load(_feed(spark, tables_dir), _lookups(spark, tables_dir), out)


def weather_etl_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant load of all delivered files: verdicts, quarantine and enriched table written."""
    base = output_dir(spark, "weather_etl_quarantine", tables_dir)
    return etl.tolerant_load(_feed(spark, tables_dir), _lookups(spark, tables_dir), base)


def incremental_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations loaded one delivery month at a time into a stored enriched table."""
    store = output_dir(spark, "incremental_month_load", tables_dir) + "/enriched"
    clean = clean_observations(spark, tables_dir)
    return incremental.load_months(clean, _lookups(spark, tables_dir), store)


def station_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension upserted once per delivery month, ascending."""
    base = output_dir(spark, "station_dimension_upsert", tables_dir)
    valid = valid_observations(spark, tables_dir, extra=[S.LANDED_AT])
    return incremental.upsert_months(valid, tables.region_countries(spark, tables_dir), base)


# ---------------------------------------------------------------- imputation


def weather_code_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings missing a weather code, with a code learnt from their other readings."""
    return imputation.impute_missing(enriched_observations(spark, tables_dir), tables.weather_codes(spark, tables_dir))


def weather_code_imputation_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the weather-code model beside the most-frequent-code baseline."""
    return imputation.holdout_accuracy(enriched_observations(spark, tables_dir))
