"""Alarms of silent stations from a stream of late and repeated readings. All stations and hours are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from isobar.operators import silences

EPOCH = dt.datetime(1970, 1, 1)
SPAN = silences.SPANS_SCHEMA


def want(heard):
    """Silences (site, last hour heard, next hour heard, length) by looking at every hour."""
    clock, found = max(h for _, h in heard), set()
    for site in {s for s, _ in heard}:
        hours = sorted(h for s, h in heard if s == site)
        for hour, following in zip(hours, hours[1:] + [None]):
            length = (clock + 1 if following is None else following) - hour - 1
            if length >= 12:
                found.add((site, hour, following, length))
    return found


def got(spans):
    hour = lambda t: None if t is None else round((t - EPOCH).total_seconds() / 3600)
    return {(r[0], hour(r.last_heard), hour(r.heard_again), r.silent_hours) for r in silences.silences(spans).collect()}


def test_spans_join_to_the_same_silences_in_any_order(spark):
    rng = random.Random(5)
    heard = [(site, rng.randrange(400)) for site in range(6) for _ in range(25)] + [(9, 100), (10, 387), (11, 386)]
    rng.shuffle(heard)
    spans = spark.createDataFrame([], SPAN)
    for at in range(0, len(heard), 60):
        part = heard[at : at + 60] + heard[:3]  # some readings arrive again
        spans = silences.join_spans(spans.union(spark.createDataFrame([(s, h, h) for s, h in part], SPAN)))
        assert got(spans) == want(heard[: at + 60])


def reading(site, hour, line):
    return (f"landing/made-up.{line}.csv", line, EPOCH, str(site), str(hour % 24), f"2024-01-{1 + hour // 24:02d}T00:00:00")
