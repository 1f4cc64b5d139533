"""Column names, validation rules and lookup constants of the weather readings.

These values define the data contract of the hourly reading files; they are
parameters of the operators, collected here so a preset can wire them up.
"""

from __future__ import annotations

# The 15 reading columns of a delivered file, in header order.
READING_COLUMNS = [
    "ForecastSiteCode",
    "ObservationTime",
    "ObservationDate",
    "WindDirection",
    "WindSpeed",
    "WindGust",
    "Visibility",
    "ScreenTemperature",
    "Pressure",
    "SignificantWeatherCode",
    "SiteName",
    "Latitude",
    "Longitude",
    "Region",
    "Country",
]

# Lineage of a scanned row: the file it came from and its physical line.
SOURCE_FILE = "source_file"
LINE_NO = "line_no"
LANDED_AT = "landed_at"
LINEAGE = [SOURCE_FILE, LINE_NO]

# Cell texts that mean "no value", besides the empty cell and the sentinel.
NULL_TOKENS = ["NA", "N/A", "n/a", "<NA>", "#N/A", "NULL", "null", "NaN", "nan"]

# The numeric missing-value sentinel of the feed.
SENTINEL = -99

# Columns that must hold a value after cleaning.
REQUIRED_COLUMNS = [
    "ForecastSiteCode",
    "ObservationTime",
    "ObservationDate",
    "WindDirection",
    "SiteName",
    "Latitude",
    "Longitude",
]

# Columns typed as integers (no decimal point allowed) and as floats.
INTEGER_COLUMNS = ["ForecastSiteCode", "ObservationTime", "WindDirection"]
FLOAT_COLUMNS = ["ScreenTemperature", "Latitude", "Longitude"]

# Columns that must convert to a whole number.
WHOLE_NUMBER_COLUMNS = ["WindSpeed", "WindGust", "Visibility", "Pressure", "SignificantWeatherCode"]

# Half-open allowed ranges [low, high) per numeric column.
RANGES = {
    "ForecastSiteCode": (1000, 100000),
    "ObservationTime": (0, 24),
    "WindDirection": (0, 17),
    "WindSpeed": (0, 255),
    "WindGust": (0, 255),
    "Visibility": (0, 125000),
    "ScreenTemperature": (-50, 50),
    "Pressure": (870, 1085),
    "SignificantWeatherCode": (0, 31),
    "Latitude": (-90, 90),
    "Longitude": (-180, 80),
}

# Free-text columns and the characters they may hold (1 to 50 of them).
TEXT_COLUMNS = ["SiteName", "Region", "Country"]
TEXT_PATTERN = r"""^[A-Za-z0-9 &,./()"'-]{1,50}$"""

# ObservationDate is written as year-month-day T hour:minute:second.
DATE_COLUMN = "ObservationDate"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Rule names, as reported in the violations table.
RULE_REQUIRED = "required"
RULE_TYPE = "type"
RULE_CONVERTIBLE = "convertible"
RULE_RANGE = "range"
RULE_DATE_FORMAT = "date_format"
RULE_PATTERN = "pattern"

# Final types of the typed observation table.
BIGINT_COLUMNS = [
    "ForecastSiteCode",
    "ObservationTime",
    "WindDirection",
    "WindSpeed",
    "WindGust",
    "Visibility",
    "Pressure",
    "SignificantWeatherCode",
]
DOUBLE_COLUMNS = ["ScreenTemperature", "Latitude", "Longitude"]

# Visibility bands: lower bound (inclusive) and label, in ascending order.
VISIBILITY_BANDS = [
    (0, "Very poor"),
    (1000, "Poor"),
    (4000, "Moderate"),
    (10000, "Good"),
    (20000, "Very good"),
    (40000, "Excellent"),
]

# Station whose region is forced before countries are looked up.
REGION_OVERRIDES = {3204: "Isle of Man"}

# Label given to a reading without a weather code.
MISSING_WEATHER_LABEL = "Not available"

# Generic code shared by ship and platform reports; not a fixed land station.
SHIP_CODE = 99990

# The 19 columns of the enriched observation table, in order.
ENRICHED_COLUMNS = READING_COLUMNS + [
    "ObservationDateTime",
    "VisibilityDescription",
    "WindCompass",
    "WeatherType",
]

# The same columns with their types, for reading stored tables that may hold no rows yet.
ENRICHED_SCHEMA = (
    "ForecastSiteCode bigint, ObservationTime bigint, ObservationDate timestamp_ntz, WindDirection bigint, WindSpeed bigint, "
    "WindGust bigint, Visibility bigint, ScreenTemperature double, Pressure bigint, SignificantWeatherCode bigint, SiteName string, "
    "Latitude double, Longitude double, Region string, Country string, ObservationDateTime timestamp_ntz, "
    "VisibilityDescription string, WindCompass string, WeatherType string"
)

# Keys of the stored sort order of enriched observations.
SORT_KEYS = ["ObservationDate", "ObservationTime", "Region", "SiteName"]

# Mean Earth radius in kilometres, used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088
