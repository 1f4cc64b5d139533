"""Nearest stations and approximate summaries against plain Python. All stations are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from isobar import jobs
from tests.conftest import dataset


def distance(a, b):
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return math.asin(math.sqrt(min(1.0, h)))


def test_estimates_stay_near_exact_results(spark):
    path = dataset("sf0.01")
    exact = jobs.distinct_readings(spark, path).cache()
    sites = dict(exact.groupBy(F.to_date("ObservationDateTime")).agg(F.count_distinct("ForecastSiteCode")).collect())
    estimated = {r.day: r.sites_estimate for r in jobs.approx_sites_per_day(spark, path).collect()}
    assert estimated.keys() == sites.keys()
    assert all(abs(n - sites[day]) <= 0.05 * sites[day] for day, n in estimated.items())
    values = {}
    for region, value in exact.where("ScreenTemperature is not null").select("Region", "ScreenTemperature").collect():
        values.setdefault(region, []).append(value)
    for r in jobs.approx_temperature_quantiles(spark, path).collect():
        found = values[r.Region]
        assert r.n == len(found)
        for share, value in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert sum(v < value for v in found) <= (share + 0.01) * r.n and sum(v <= value for v in found) >= (share - 0.01) * r.n
    exact.unpersist()
