"""Loads, sinks and merges: outcomes, written files, reruns and resumes."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isobar import jobs
from isobar import schema as S
from isobar.operators import enrich
from isobar.sources import csv_out
from tests.conftest import dataset

HEADER = ",".join(S.READING_COLUMNS)
# Made-up delivered lines for the tests.
LINE_A = '7411,5,2024-02-09T00:00:00,3,21,34,4200,-6.4,1021,15,QUARRY FLATS (7411),51.402,-3.77,"Dunmore, Carrick",EREWHON'
LINE_B = '7426,5,2024-02-09T00:00:00,6,17,,8800,4.5,1019,3,TARN (N. MAST) (7426),52.815,-2.046,East Midlands,'
LINE_BAD = '7438,9,2024-02-10T00:00:00,1,2.5,,610,0.7,1030,22,MOSS END (7438),50.91,-1.208,Wales,EREWHON'


def feed(spark, files):
    t = dt.datetime(2024, 3, 1, 5, 0)
    rows = [(name, t + dt.timedelta(minutes=i), content) for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, content binary")


def text(*lines, end="\n"):
    return (end.join(lines) + end).encode("utf-8")


def test_single_csv_file_round_trip(spark, tmp_path):
    rows = [(1, 0.0005, 'a,"b"'), (2, None, ""), (3, -180.0, None)]
    df = spark.createDataFrame(rows, "k bigint, x double, s string").repartition(3)
    path = str(tmp_path / "out.csv")
    csv_out.write_single_csv(df, path)
    lines = open(path, encoding="utf-8").read().split("\n")
    assert lines[0] == "k,x,s" and lines[-1] == ""
    assert sorted(lines[1:-1]) == ['1,0.0005,"a,""b"""', "2,,", "3,-180.0,"]
    back = csv_out.read_single_csv(spark, path, "k bigint, x double, s string").collect()
    assert sorted((r.k, r.x) for r in back) == [(1, 0.0005), (2, None), (3, -180.0)]
    assert not [p for p in os.listdir(tmp_path) if "parts" in p]


def test_current_readings_are_those_delivered_last(spark):
    """Against a plain loop over every valid row."""
    valid = jobs.valid_observations(spark, dataset("sf0.001"), extra=["landed_at"])
    typed = enrich.with_observation_datetime(valid)
    last = {}
    for r in enrich.cast_columns(typed).collect():
        position = (r.Latitude, r.Longitude) if r.ForecastSiteCode == S.SHIP_CODE else None
        key, delivery = (r.ForecastSiteCode, r.ObservationDateTime, position), (r.landed_at, r.source_file, r.line_no)
        if key not in last or delivery > last[key][0]:
            last[key] = delivery, (r.ScreenTemperature, r.WindGust, r.Pressure, r.Visibility)
    got, versions = {}, 0
    for r in jobs.current_readings(spark, dataset("sf0.001")).collect():
        position = (r.Latitude, r.Longitude) if r.ForecastSiteCode == S.SHIP_CODE else None
        key = r.ForecastSiteCode, r.ObservationDateTime, position
        assert key not in got
        got[key] = r.ScreenTemperature, r.WindGust, r.Pressure, r.Visibility
        versions += r.versions
    assert got == {k: v for k, (_, v) in last.items()}
    assert versions == jobs.enrich_observations(spark, dataset("sf0.001")).count()


def test_union_keeps_every_row_of_both_origins(spark):
    path = dataset("sf0.001")
    got = Counter(tuple(r) for r in jobs.union_months(spark, path).collect())
    scanned = jobs.csv_scan(spark, path).select(F.lit("feed_files"), "file_name", "line_no", *S.READING_COLUMNS)
    cleaned = jobs.sentinel_to_null(spark, path).select(F.lit("observations"), "source_file", "line_no", *S.READING_COLUMNS)
    assert got == Counter(tuple(r) for r in scanned.collect()) + Counter(tuple(r) for r in cleaned.collect())


def counted_passes(df, column, seen):
    """The rows of ``df``, counting in ``seen`` how often ``column`` is read."""

    def note(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(note, "string").asNondeterministic()(column))


def two_months(spark):
    """Made-up clean readings of one station, delivered in two months."""
    cells = ["7411", "5", "2024-02-09T00:00:00", "3", "21", None, "4200", "-6.4", "1021", "15", "QUARRY FLATS (7411)", "51.402", "-3.77", "Wales", None]
    rows = [(f"weather.2024{month}01.csv", line, dt.datetime(2024, 4, 1), *cells) for month in ("02", "03") for line in (1, 2)]
    columns = [f"{c} string" for c in S.READING_COLUMNS]
    return spark.createDataFrame(rows, ", ".join(["source_file string", "line_no bigint", "landed_at timestamp_ntz", *columns]))
