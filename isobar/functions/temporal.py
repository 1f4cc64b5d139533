"""Timestamps of readings and delivery months of files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.cleaning import as_col

# The delivery month is the yyyyMM of "weather.yyyyMM01" in a file name.
DELIVERY_MONTH_PATTERN = r"weather\.([0-9]{6})01"


def date_text_to_timestamp(c: Column | str) -> Column:
    """A yyyy-MM-ddTHH:mm:ss text as a zone-free timestamp; null if invalid."""
    return as_col(c).try_cast("timestamp_ntz")


def combine_date_hour(date_text: Column | str, hour: Column | str) -> Column:
    """The date text with its hour digits replaced by the zero-padded hour.

    Minutes and seconds of the date stay as written.
    """
    padded = F.lpad(as_col(hour).cast("string"), 2, "0")
    return F.overlay(as_col(date_text), padded, F.lit(12), F.lit(2)).try_cast("timestamp_ntz")


def delivery_month(source_file: Column | str) -> Column:
    """First day of the month a delivered file is named for, as a date."""
    ym = F.regexp_extract(as_col(source_file), DELIVERY_MONTH_PATTERN, 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("01")), "yyyyMMdd"))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(as_col(ts).cast("date"), "month")
