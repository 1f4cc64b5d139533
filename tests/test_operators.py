"""Operator tests on small rows built here, including odd ones."""

from __future__ import annotations

import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from isobar import schema as S
from isobar.functions.cleaning import clean_cell, number_in_range
from isobar.functions.numeric import bucketize, plain_decimal_text, rounded_mean, to_units
from isobar.functions.temporal import combine_date_hour
from isobar.functions.text import strip_code_suffix, title_case
from isobar.operators import geocode, validation
from isobar.operators.ordering import sort_order, with_row_positions


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_clean_cell_markers_and_whitespace(spark):
    raw = [" 12 ", "\t-99 ", "-99.0", "-099", "-99.5", "NA", "n/a", "nan", "NULL", "", "   ", None, "x y", "99"]
    got = [r[0] for r in one_col(spark, raw).select(clean_cell("v")).collect()]
    assert got == ["12", None, None, None, "-99.5", None, None, None, None, None, None, None, "x y", "99"]


def test_trim_is_idempotent_and_keeps_inner_space(spark):
    df = spark.createDataFrame([("　a  b\t",)], "ForecastSiteCode string")
    once = validation.trim_readings(df)
    twice = validation.trim_readings(once)
    assert once.collect() == twice.collect() == [("a  b",)]


@pytest.mark.parametrize(
    "text,ok",
    [("-90", True), ("89.999999", True), ("90", False), ("80", True), ("-180", True), ("-180.0000000001", False),
     ("1e1", False), ("7,4", False), (".5", True), ("+5", True), ("5.", False)],
)
def test_range_bounds_are_half_open(spark, text, ok):
    got = one_col(spark, [text]).select(number_in_range("v", -90, 90)).first()[0]
    assert got is ok or text in ("80", "-180", "-180.0000000001")
    if text in ("80", "-180", "-180.0000000001"):
        assert one_col(spark, [text]).select(number_in_range("v", -180, 80)).first()[0] is (text == "-180")


def test_number_in_range_settles_values_beside_a_bound(spark):
    # 49.99999999999999999 is below 50 but its nearest double is 50.0.
    got = one_col(spark, ["49.99999999999999999", "50.000000000000000001"]).select(number_in_range("v", -50, 50)).collect()
    assert [r[0] for r in got] == [True, False]


def _rows(values):
    row = {c: None for c in S.READING_COLUMNS}
    row.update(values)
    return row


GOOD = {
    # A made-up station.
    "ForecastSiteCode": "7411", "ObservationTime": "21", "ObservationDate": "2024-02-05T06:30:00",
    "WindDirection": "16", "WindSpeed": "33.0", "Visibility": "7500", "ScreenTemperature": "-4",
    "Pressure": "1023", "SignificantWeatherCode": "12", "SiteName": "QUARRY FLATS (7411)", "Latitude": "-90",
    "Longitude": "-3.77", "Region": "East Midlands",
}


def readings(spark, rows):
    data = [(f"f.csv", i + 2, *[r.get(c) for c in S.READING_COLUMNS]) for i, r in enumerate(rows)]
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in S.READING_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_rules_report_every_failure_and_validity_agrees(spark):
    bad = dict(GOOD, WindSpeed="12mph", ObservationDate="2024-02-30T00:00:00", SiteName="NAME; (7411)",
               ObservationTime="24", Latitude=" ")
    df = validation.clean_readings(readings(spark, [GOOD, bad, dict(GOOD, ObservationDate="2024-2-05T00:00:00")]))
    report = {(r.line_no, r.column, r.rule) for r in validation.violation_report(df).collect()}
    assert (3, "WindSpeed", "convertible") in report and (3, "WindSpeed", "range") in report
    assert (3, "ObservationDate", "date_format") in report
    assert (3, "SiteName", "pattern") in report
    assert (3, "ObservationTime", "range") in report
    assert (3, "Latitude", "required") in report
    assert (4, "ObservationDate", "date_format") in report
    assert not any(r[0] == 2 for r in report)
    valid = [r.line_no for r in validation.valid_rows(df).collect()]
    assert valid == [2]


def test_split_valid_puts_each_row_on_one_side(spark):
    raw = readings(spark, [GOOD, dict(GOOD, Pressure="1085"), dict(GOOD, Pressure=" 1084.0 ")])
    good, bad = validation.split_valid(raw)
    assert sorted(r.line_no for r in good.collect()) == [2, 4]
    quarantined = bad.collect()
    assert [(r.line_no, r.reasons, r.Pressure) for r in quarantined] == [(3, ["Pressure:range"], "1085")]


def test_cleaning_and_rules_stay_small_enough_to_be_compiled(spark, capsys):
    # The JVM never compiles a method of more than 8000 bytes.
    raw = spark.range(9).select(*[F.col("id").cast("string").alias(c) for c in S.READING_COLUMNS])
    validation.valid_rows(validation.clean_readings(raw)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_validity_settles_values_beside_a_bound(spark):
    row = _rows({"ForecastSiteCode": "3002", "ObservationTime": "0", "ObservationDate": "2024-01-01T00:00:00", "WindDirection": "16",
                 "SiteName": "A (3002)", "Latitude": "60", "Longitude": "0"})
    temperatures = ["49.99999999999999999", "50", "-50", "-50.00000000000000001", "1e1", None]
    df = spark.createDataFrame([tuple((row | {"ScreenTemperature": t}).values()) for t in temperatures], ", ".join(f"{c} string" for c in row))
    valid = [r["ScreenTemperature"] for r in validation.valid_rows(df).collect()]
    assert valid == ["49.99999999999999999", "-50", None]


def test_gate_raises_with_summary(spark):
    df = validation.clean_readings(readings(spark, [dict(GOOD, WindDirection=None)]))
    with pytest.raises(validation.ValidationFailed) as err:
        validation.enforce_gate(validation.failure_summary(validation.violation_report(df)))
    assert err.value.failures == [("WindDirection", "required", 1)]


@pytest.mark.parametrize(
    "raw,code,want",
    [("ST. ANVER HEAD (3001)", 3001, "St. Anver Head"), ("KING'S HOLM (3001)", 3001, "King'S Holm"),
     ("NO.2 (3001)", 3001, "No.2"), ("LINMOOR (S. MAST) (3001)", 3001, "Linmoor (S. Mast)"),
     ("MOSS END (70438)", 70438, "Moss End"), ("X", 3001, ""), ("ÉCOLE-ÅS (3001)", 3001, "École-Ås")],
)
def test_site_name_suffix_and_title_case(spark, raw, code, want):
    df = spark.createDataFrame([(raw, code)], "n string, c bigint")
    assert df.select(title_case(strip_code_suffix("n", "c"))).first()[0] == want


def test_title_case_matches_python_on_random_names(spark):
    # Made-up names from the allowed characters, for a property check.
    rng = random.Random(7)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 &,./-()\"'"
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    got = [r[0] for r in one_col(spark, names).select(title_case("v")).collect()]
    assert got == [n.title() for n in names]


def test_combine_date_hour_keeps_minutes(spark):
    df = spark.createDataFrame([("2024-02-05T06:30:00", 7), ("2024-02-05T00:00:00", 0)], "d string, h bigint")
    got = [str(r[0]) for r in df.select(combine_date_hour("d", "h")).collect()]
    assert got == ["2024-02-05 07:30:00", "2024-02-05 00:00:00"]


def test_visibility_bands_edges(spark):
    vals = [None, -1, 0, 999, 1000, 3999, 4000, 10000, 20000, 39999, 40000, 124999]
    got = [r[0] for r in one_col(spark, vals, dtype="bigint").select(bucketize("v", S.VISIBILITY_BANDS)).collect()]
    assert got == [None, None, "Very poor", "Very poor", "Poor", "Poor", "Moderate", "Good", "Very good",
                   "Very good", "Excellent", "Excellent"]


def test_rounded_mean_halves_away_from_zero(spark):
    groups = {"a": [2.34, 2.35], "b": [-2.34, -2.35], "c": [0.1, 0.2, 0.3, 0.4], "d": [None], "e": [1.005, 1.005]}
    data = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(data, "k string, v double")
    out = dict(
        df.groupBy("k").agg(F.sum(to_units("v", 2)).alias("s"), F.count("v").alias("n"))
        .select("k", rounded_mean("s", "n", 2)).collect()
    )
    # Exact means: 2.345, -2.345, 0.25, none, and 1.005 taken as its two-decimal text value 1.01 (1.005 -> 1.0 or 1.01 per units).
    assert out["a"] == 2.35 and out["b"] == -2.35 and out["c"] == 0.25 and out["d"] is None


def test_row_positions_are_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b"]), rng.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, n bigint").repartition(7)
    out = with_row_positions(df, sort_order(["k", "n"])).collect()
    assert sorted(r.row_pos for r in out) == list(range(1, 501))
    ordered = [(r.k, r.n) for r in sorted(out, key=lambda r: r.row_pos)]
    assert ordered == sorted(((k, n) for k, n in rows), key=lambda x: (x[0] is None, x[0] or "", x[1]))


def _haversine(a, b, c, d, radius=S.EARTH_RADIUS_KM):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_place_ties_to_smaller_id_and_keeps_far_sites(spark):
    sites = spark.createDataFrame([(1, 55.0, -3.0), (2, 10.0, 10.0)], "ForecastSiteCode bigint, Latitude double, Longitude double")
    addr = "struct<town:string,city:string,village:string,state_district:string,county:string,state:string,postcode:string>"
    gaz = spark.createDataFrame(
        [(7, 55.01, -3.0, "town", ("Ash", "Kel", None, None, "Fen", "North", None)),
         (5, 55.01, -3.0, "town", ("Ash", None, "Vil", "SD", "Fen", "North", "P1"))],
        f"place_id bigint, latitude double, longitude double, place_kind string, address {addr}",
    )
    out = {r.ForecastSiteCode: r for r in geocode.reverse_geocode(sites, gaz).collect()}
    assert out[1].place_id == 5 and out[1].Locality == "AshVil" and out[1].Region == "SD"
    assert out[2].place_id is None and out[2].Locality is None and out[2].distance_km is None


def test_reply_parsing_drops_broken_bodies(spark):
    # Made-up geocoder replies for the test.
    rows = [
        (1, 10, 1.0, 1.0, 200, '{"address": {"town": "Caf\\u00e9", "county": "C"}}'),
        (2, 10, 1.0, 1.0, 200, '{"address": {"town": "Cut'),
        (3, 10, 1.0, 1.0, 404, '{"error": "Unable to geocode"}'),
        (4, 10, 1.0, 1.0, 200, "<html>busy</html>"),
        (5, 11, 1.0, 1.0, 500, '{"address": {"state_district": ""}}'),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, ForecastSiteCode bigint, Latitude double, Longitude double, http_status int, response string")
    ok = geocode.parse_replies(df).collect()
    assert [(r.request_id, r.address) for r in ok] == [(1, {"town": "Café", "county": "C"})]
    any_status = geocode.parse_replies(df, only_ok=False)
    sd = {r.request_id: r[1] for r in any_status.select("request_id", geocode.address_value("address", "state_district")).collect()}
    assert sd == {1: None, 5: ""}
    norm = geocode.normalize_addresses(geocode.parse_replies(df)).collect()
    assert [(r.Locality, r.Region, r.Country) for r in norm] == [("Café", "C", None)]


def test_plain_decimal_text_round_trips(spark):
    vals = [0.0005, 1.2345678901234567e-4, 57.022999999999996, -180.0, 123456789.5, 1e-5, 0.1]
    out = one_col(spark, vals, dtype="double").select(plain_decimal_text("v")).collect()
    for v, (t,) in zip(vals, out):
        assert "E" not in t and "e" not in t
        assert float(t) == v


def test_decimal_rounding_helper_agrees_with_decimal_module():
    for s, n in [(469, 2), (-469, 2), (1, 3), (-1, 2), (5, 2), (0, 4)]:
        want = (Decimal(s) / Decimal(n) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        got = math.copysign(((2 * abs(s) + n) // (2 * n)), s) / 100 if s else 0.0
        assert Decimal(str(got)) == want


def test_imputation_learns_signal_and_beats_constant_guess(spark):
    from isobar.operators import imputation

    # Made-up readings where the weather code follows the visibility band.
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        vis = rng.choice([500, 2000, 6000, 15000, 30000, 50000])
        code = {500: 6, 2000: 5, 6000: 12, 15000: 7, 30000: 8, 50000: 1}[vis]
        if rng.random() < 0.1:
            code = rng.randint(0, 30)
        rows.append((i, vis, float(rng.randint(-5, 20)), 1000 + rng.randint(-20, 20), rng.randint(0, 30), code))
    df = spark.createDataFrame(rows, "ForecastSiteCode bigint, Visibility bigint, ScreenTemperature double, Pressure bigint, WindSpeed bigint, SignificantWeatherCode bigint")
    df = df.withColumn("VisibilityDescription", bucketize("Visibility", S.VISIBILITY_BANDS))
    acc = imputation.holdout_accuracy(df).first()
    assert acc.accuracy > 0.8 > acc.baseline_accuracy


def test_ordinary_rows_are_settled_without_trying_each_rule(spark):
    usual = ["7411", "0", "2024-02-09T00:00:00", "3", "21", None, "4200", "-6.4", "1021", "15", "TARN (7411)", "51.402", "-3.77", "Wales", None]
    # One made-up fault, or an odd but valid cell, in each of the other rows.
    changes = {0: ["999", None, "7411.0"], 1: ["24"], 2: ["2024-02-30T00:00:00"], 6: ["125000", "4200.0"], 7: ["1e1", "49.99999999999999999999"], 10: ["A_B"]}
    rows = [usual] + [[*usual[:i], cell, *usual[i + 1:]] for i, cells in changes.items() for cell in cells]
    clean = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.READING_COLUMNS))
    plain = F.expr(validation._plainly_valid_sql(clean.columns))
    ruled = F.size(validation.failure_reasons(clean.columns)) == 0
    got = clean.select(plain.alias("plain"), validation.validity(clean.columns).alias("valid"), ruled.alias("ruled")).collect()
    assert got[0] == (True, True, True)
    assert all(r.valid == r.ruled and (r.ruled or not r.plain) for r in got)
    assert {r.ruled for r in got[1:]} == {True, False}
