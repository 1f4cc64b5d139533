"""Geocoder replies and addresses: parsing, shaping, latest address per site,
and reverse geocoding of site positions against a gazetteer.

Replies are parsed with ``from_json`` into a string map, so any set of address
keys is accepted; truncated bodies, HTML and error bodies parse to no address
and drop out. Reverse geocoding is a grid distance join (see
``isobar.operators.spatial``), not one web call per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.cleaning import trim_whitespace
from isobar.operators.spatial import nearest_within, pairs_within

REPLY_SCHEMA = "STRUCT<address: MAP<STRING, STRING>>"
ADDRESS_KEYS = ["town", "city", "village", "state_district", "county", "state", "postcode"]
CALL_COLUMNS = ["request_id", "ForecastSiteCode", "Latitude", "Longitude"]


def parse_replies(responses: DataFrame, only_ok: bool = True, call_columns: list[str] = CALL_COLUMNS) -> DataFrame:
    """Replies whose body is a complete JSON object holding an ``address`` object.

    Returns the call columns plus ``address`` (every key with its text value,
    JSON escapes decoded). With ``only_ok`` only HTTP 200 replies are kept.
    """
    src = responses.where(F.col("http_status") == 200) if only_ok else responses
    parsed = src.select(*call_columns, F.from_json("response", REPLY_SCHEMA, {"mode": "PERMISSIVE"}).alias("__r"))
    return parsed.where(F.col("__r.address").isNotNull()).select(*call_columns, F.col("__r.address").alias("address"))


def address_value(address: Column | str, key: str) -> Column:
    """Value of one address key, null when the key is absent (the optional column)."""
    a = F.col(address) if isinstance(address, str) else address
    return F.try_element_at(a, F.lit(key))


def first_present(*values: Column) -> Column:
    """First non-null value, else the empty string."""
    return F.coalesce(*values, F.lit(""))


def concat_present(*values: Column, sep: str = "") -> Column:
    """Values joined with ``sep``, nulls skipped; the empty string when all are null."""
    return F.concat_ws(sep, *values)


def locality(town: Column, city: Column, village: Column, sep: str = "") -> Column:
    return concat_present(town, city, village, sep=sep)


def conform_columns(parsed: DataFrame) -> DataFrame:
    """Fixed address columns: town, city, village, state_district, county, Country, Postcode."""
    a = F.col("address")
    return parsed.select(
        "request_id", "ForecastSiteCode",
        *[address_value(a, k).alias(k) for k in ["town", "city", "village", "state_district", "county"]],
        address_value(a, "state").alias("Country"),
        address_value(a, "postcode").alias("Postcode"),
    )


def normalize_addresses(parsed: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """The address table of successful replies, with the ``kept`` columns of each call."""
    a = F.col("address")
    return parsed.select(
        "request_id", "ForecastSiteCode", *(kept or []),
        locality(address_value(a, "town"), address_value(a, "city"), address_value(a, "village")).alias("Locality"),
        first_present(address_value(a, "state_district"), address_value(a, "county")).alias("Region"),
        address_value(a, "state").alias("Country"),
        address_value(a, "postcode").alias("Postcode"),
    )


def latest_site_address(responses: DataFrame) -> DataFrame:
    """One address per station: from its latest successful reply (ties to the larger request id)."""
    asked = ["requested_at", "Latitude", "Longitude"]
    calls = responses.withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    rows = normalize_addresses(parse_replies(calls, call_columns=[*CALL_COLUMNS, "requested_at"]), asked)
    payload = F.struct("request_id", *asked, *PLACE_COLUMNS)
    latest = rows.groupBy("ForecastSiteCode").agg(
        F.max_by(payload, F.struct("requested_at", "request_id")).alias("__a")
    )
    return latest.select("ForecastSiteCode", "__a.*")


def geocode_call_summary(responses: DataFrame) -> DataFrame:
    """Per station: calls, calls with a usable address, distinct positions asked, last status."""
    parsed = F.from_json("response", REPLY_SCHEMA, {"mode": "PERMISSIVE"})
    usable = (F.col("http_status") == 200) & parsed["address"].isNotNull()
    return responses.groupBy("ForecastSiteCode").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(usable, F.lit(1))).alias("usable"),
        F.count_distinct("Latitude", "Longitude").alias("positions"),
        F.max_by("http_status", F.struct(F.col("requested_at"), F.col("request_id"))).alias("last_status"),
    )


PLACE_COLUMNS = ["Locality", "Region", "Country", "Postcode"]


def gazetteer_addresses(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer places with their address shaped like the address table."""
    a = F.col("address")
    return gazetteer.select(
        "place_id", "latitude", "longitude",
        locality(a["town"], a["city"], a["village"]).alias("Locality"),
        first_present(a["state_district"], a["county"]).alias("Region"),
        a["state"].alias("Country"),
        a["postcode"].alias("Postcode"),
    )


def reverse_geocode(sites: DataFrame, gazetteer: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Each site position with its nearest gazetteer place within the radius (or nulls)."""
    places = gazetteer_addresses(gazetteer)
    return nearest_within(
        sites, places, radius_km, ["ForecastSiteCode", "Latitude", "Longitude"],
        "Latitude", "Longitude", "latitude", "longitude", "place_id", PLACE_COLUMNS,
    )


def region_audit(enriched: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Stated region and country of each site position beside those of its geocoded place."""
    stated = enriched.select("ForecastSiteCode", "Latitude", "Longitude", "Region", "Country").distinct()
    geo = geocoded.select(
        F.col("ForecastSiteCode").alias("__c"), F.col("Latitude").alias("__la"), F.col("Longitude").alias("__lo"),
        F.col("Region").alias("geo_region"), F.col("Country").alias("geo_country"),
    )
    cond = (
        (stated["ForecastSiteCode"] == geo["__c"]) & (stated["Latitude"] == geo["__la"]) & (stated["Longitude"] == geo["__lo"])
    )
    joined = stated.join(geo, cond, "left")
    match = F.when(
        F.col("Country").isNotNull() & F.col("geo_country").isNotNull(),
        F.lower(trim_whitespace("Country")) == F.lower(trim_whitespace("geo_country")),
    )
    return joined.select(
        "ForecastSiteCode", "Latitude", "Longitude", "Region", "Country", "geo_region", "geo_country",
        match.alias("country_match"),
    )


def nearby_site_pairs(sites: DataFrame, radius_km: float = 2.0, exclude_code: int | None = 99990) -> DataFrame:
    """Pairs of different stations with positions within the radius, and their smallest distance."""
    pts = sites if exclude_code is None else sites.where(F.col("ForecastSiteCode") != F.lit(exclude_code))
    return pairs_within(pts, radius_km, "ForecastSiteCode", "Latitude", "Longitude")


def _position() -> list[Column]:
    """Station code and position to three decimals, as one float-noise-free key."""
    return [F.col("ForecastSiteCode"), *[F.round(c, 3).alias(c) for c in ("Latitude", "Longitude")]]


def geocode_backlog(positions: DataFrame, responses: DataFrame) -> DataFrame:
    """Positions of readings that the geocoding service still has to be asked about.

    ``positions`` has the station code and position of each valid reading. An
    address settles a position, and so does the reply that there is no place
    (404); failed and cut-off calls don't. Gives the number of readings and of
    calls made so far, and the status of the last call.
    """
    keys = ["ForecastSiteCode", "Latitude", "Longitude"]
    wanted = positions.select(*_position()).groupBy(*keys).agg(F.count("*").alias("readings"))
    answered = F.from_json("response", REPLY_SCHEMA, {"mode": "PERMISSIVE"})["address"].isNotNull()
    settles = (F.col("http_status") == 404) | ((F.col("http_status") == 200) & answered)
    calls = responses.select(*_position(), "http_status", "requested_at", "request_id", settles.alias("settles")).groupBy(*keys).agg(
        F.count("*").alias("calls"), F.max_by("http_status", F.struct("requested_at", "request_id")).alias("last_status"), F.max("settles").alias("settled")
    )
    open_ = wanted.join(calls, keys, "left").where(~F.coalesce("settled", F.lit(False)))
    return open_.select(*keys, "readings", F.coalesce("calls", F.lit(0)).alias("calls"), F.col("last_status").cast("int").alias("last_status"))


# ---------------------------------------------------------------- the same results in DuckDB SQL
# DuckDB statements; the nearest-place and pair queries are brute force over
# every (site, place) pair, which is what the grid join must reproduce.


def _distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    from isobar.schema import EARTH_RADIUS_KM

    h = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, {h}))))"


def _sites_sql() -> str:
    from isobar.operators.enrich import DISTINCT_SITES_SQL

    return DISTINCT_SITES_SQL


_OK_REPLIES_SQL = """
SELECT request_id, ForecastSiteCode, Latitude, Longitude, requested_at, response FROM geocode_responses
WHERE http_status = 200 AND CASE WHEN json_valid(response) THEN json_type(response, '$.address') END = 'OBJECT'
"""

NORMALIZE_ADDRESSES_SQL = f"""
SELECT request_id, ForecastSiteCode,
       concat_ws('', json_extract_string(response, '$.address.town'), json_extract_string(response, '$.address.city'),
                 json_extract_string(response, '$.address.village')) AS Locality,
       coalesce(json_extract_string(response, '$.address.state_district'), json_extract_string(response, '$.address.county'), '') AS Region,
       json_extract_string(response, '$.address.state') AS Country,
       json_extract_string(response, '$.address.postcode') AS Postcode
FROM ({_OK_REPLIES_SQL})
"""

GEOCODE_CALL_SUMMARY_SQL = """
SELECT ForecastSiteCode, count(*) AS calls,
       count(*) FILTER (WHERE http_status = 200 AND CASE WHEN json_valid(response) THEN json_type(response, '$.address') END = 'OBJECT') AS usable,
       count(DISTINCT (Latitude, Longitude)) AS positions,
       arg_max(http_status, (requested_at, request_id)) AS last_status
FROM geocode_responses GROUP BY 1
"""



def _three_decimals_sql(value: str) -> str:
    return f"CAST(round(CAST(CAST({value} AS VARCHAR) AS DECIMAL(24, 15)), 3) AS DOUBLE)"


def _position_sql() -> str:
    return f"ForecastSiteCode, {_three_decimals_sql('Latitude')} AS lat, {_three_decimals_sql('Longitude')} AS lon"


def _backlog_sql() -> str:
    from isobar.operators.enrich import TYPED_OBSERVATIONS_SQL

    return f"""
WITH wanted AS (SELECT {_position_sql()}, count(*) AS readings FROM ({TYPED_OBSERVATIONS_SQL}) GROUP BY 1, 2, 3),
     call AS (SELECT {_position_sql()}, http_status, requested_at, request_id,
                     http_status = 404 OR request_id IN (SELECT request_id FROM ({_OK_REPLIES_SQL})) AS settles FROM geocode_responses),
     asked AS (SELECT ForecastSiteCode, lat, lon, count(*) AS calls, arg_max(http_status, (requested_at, request_id)) AS last_status, bool_or(settles) AS settled
               FROM call GROUP BY 1, 2, 3)
SELECT ForecastSiteCode, lat AS Latitude, lon AS Longitude, readings, coalesce(calls, 0) AS calls, last_status
FROM wanted LEFT JOIN asked USING (ForecastSiteCode, lat, lon) WHERE NOT coalesce(settled, false)
"""


GEOCODE_BACKLOG_SQL = _backlog_sql()

REVERSE_GEOCODE_SQL = f"""
WITH s AS ({_sites_sql()}),
     g AS (SELECT place_id, latitude, longitude,
                  concat_ws('', address.town, address.city, address.village) AS Locality,
                  coalesce(address.state_district, address.county, '') AS Region,
                  address.state AS Country, address.postcode AS Postcode FROM gazetteer),
     p AS (SELECT s.ForecastSiteCode, s.Latitude, s.Longitude, g.*,
                  {_distance_sql('s.Latitude', 's.Longitude', 'g.latitude', 'g.longitude')} AS d
           FROM s, g),
     best AS (SELECT ForecastSiteCode, Latitude, Longitude,
                     arg_min(struct_pack(place_id := place_id, d := d, Locality := Locality, Region := Region,
                                         Country := Country, Postcode := Postcode), (d, place_id)) AS b
              FROM p WHERE d <= 10.0 GROUP BY 1, 2, 3)
SELECT s.ForecastSiteCode, s.Latitude, s.Longitude, best.b.place_id AS place_id, best.b.d AS distance_km,
       best.b.Locality AS Locality, best.b.Region AS Region, best.b.Country AS Country, best.b.Postcode AS Postcode
FROM s LEFT JOIN best USING (ForecastSiteCode, Latitude, Longitude)
"""

NEARBY_SITE_PAIRS_SQL = f"""
WITH s AS (SELECT * FROM ({_sites_sql()}) WHERE ForecastSiteCode <> 99990)
SELECT a.ForecastSiteCode AS code_a, b.ForecastSiteCode AS code_b,
       min({_distance_sql('a.Latitude', 'a.Longitude', 'b.Latitude', 'b.Longitude')}) AS distance_km
FROM s a, s b WHERE a.ForecastSiteCode < b.ForecastSiteCode
  AND {_distance_sql('a.Latitude', 'a.Longitude', 'b.Latitude', 'b.Longitude')} <= 2.0
GROUP BY 1, 2
"""

_ANY_REPLIES_SQL = """
SELECT request_id, ForecastSiteCode, Latitude, Longitude, requested_at, response FROM geocode_responses
WHERE CASE WHEN json_valid(response) THEN json_type(response, '$.address') END = 'OBJECT'
"""


def _key_sql(key: str) -> str:
    return f"json_extract_string(response, '$.address.{key}')"


OPTIONAL_COLUMN_SQL = f"SELECT request_id, {_key_sql('state_district')} AS state_district FROM ({_ANY_REPLIES_SQL})"

CONFORM_COLUMNS_SQL = f"""
SELECT request_id, ForecastSiteCode, {_key_sql('town')} AS town, {_key_sql('city')} AS city, {_key_sql('village')} AS village,
       {_key_sql('state_district')} AS state_district, {_key_sql('county')} AS county,
       {_key_sql('state')} AS Country, {_key_sql('postcode')} AS Postcode
FROM ({_OK_REPLIES_SQL})
"""

FIRST_PRESENT_SQL = f"SELECT request_id, Region FROM ({NORMALIZE_ADDRESSES_SQL})"

CONCAT_PRESENT_SQL = f"SELECT request_id, Locality FROM ({NORMALIZE_ADDRESSES_SQL})"

LATEST_SITE_ADDRESS_SQL = f"""
SELECT n.ForecastSiteCode, arg_max(n.request_id, (r.requested_at, n.request_id)) AS request_id,
       max(r.requested_at) AS requested_at,
       arg_max(r.Latitude, (r.requested_at, n.request_id)) AS Latitude, arg_max(r.Longitude, (r.requested_at, n.request_id)) AS Longitude,
       arg_max(n.Locality, (r.requested_at, n.request_id)) AS Locality, arg_max(n.Region, (r.requested_at, n.request_id)) AS Region,
       arg_max(n.Country, (r.requested_at, n.request_id)) AS Country, arg_max(n.Postcode, (r.requested_at, n.request_id)) AS Postcode
FROM ({NORMALIZE_ADDRESSES_SQL}) n JOIN geocode_responses r USING (request_id)
GROUP BY n.ForecastSiteCode
"""

SITE_ADDRESSES_SQL = f"""
SELECT ForecastSiteCode, Latitude, Longitude, Locality, Region, Country, Postcode FROM ({REVERSE_GEOCODE_SQL})
"""


def _region_audit_sql() -> str:
    from isobar.functions.cleaning import UNICODE_WHITESPACE
    from isobar.operators.enrich import ENRICHED_OBSERVATIONS_SQL

    ws = "'" + UNICODE_WHITESPACE.replace("'", "''") + "'"
    return f"""
WITH e AS (SELECT DISTINCT ForecastSiteCode, Latitude, Longitude, Region, Country FROM ({ENRICHED_OBSERVATIONS_SQL})),
     g AS ({REVERSE_GEOCODE_SQL})
SELECT e.ForecastSiteCode, e.Latitude, e.Longitude, e.Region, e.Country, g.Region AS geo_region, g.Country AS geo_country,
       CASE WHEN e.Country IS NOT NULL AND g.Country IS NOT NULL
            THEN lower(trim(e.Country, {ws})) = lower(trim(g.Country, {ws})) END AS country_match
FROM e LEFT JOIN g ON e.ForecastSiteCode = g.ForecastSiteCode AND e.Latitude = g.Latitude AND e.Longitude = g.Longitude
"""


REGION_AUDIT_SQL = _region_audit_sql()
