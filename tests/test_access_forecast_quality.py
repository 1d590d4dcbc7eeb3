"""Exact quantiles, radius joins, the forecast, the quality report and large census responses, on made-up rows."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanflow.operators.geo import EARTH_RADIUS_M, pairs_within
from urbanflow.operators.quantiles import exact_quantiles
from urbanflow.plans import forecast, parking, quality
from urbanflow.sources.census_response import RECORD_FIELDS, scan_indicator


def test_quantiles_equal_sorting_all_values(spark):
    rng = np.random.default_rng(3)
    spread, common = rng.normal(size=500).round(2), np.where(rng.random(500) < 0.6, 7, rng.integers(0, 20, 500))
    rows = [(float(a), int(b) if i % 5 else None, None, 1.5 if i == 9 else None) for i, (a, b) in enumerate(zip(spread, common))]
    df = spark.createDataFrame(rows, "spread DOUBLE, common INT, nothing DOUBLE, one DOUBLE").repartition(4)
    fractions = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r.column_name, r.fraction): r.value for r in exact_quantiles(df, df.columns, fractions).collect()}
    values = {"spread": spread, "common": common[np.arange(500) % 5 > 0], "one": [1.5]}
    assert got == {(c, q): pytest.approx(np.quantile(v, q), abs=1e-12) for c, v in values.items() for q in fractions}


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


@pytest.mark.parametrize("centre, spread", [((0, 180), 0.01), ((89.995, 0), None), ((-89.999, 90), None), ((41, -8.6), 0.01), ((70, -180), 0.03)])
def test_pairs_within_at_the_date_line_and_the_poles(spark, centre, spread):
    rng = random.Random(1)
    around = lambda: (
        max(-90.0, min(90.0, centre[0] + rng.uniform(-0.01, 0.01))),
        rng.uniform(-180, 180) if spread is None else (centre[1] + rng.uniform(-spread, spread) + 180) % 360 - 180)
    points, others = [around() for _ in range(60)], [(i, *around()) for i in range(60)]
    got = pairs_within(
        spark.createDataFrame([*points, (None, 1.0)], "lat DOUBLE, lon DOUBLE"), "lat", "lon",
        spark.createDataFrame([*others, (99, 0.0, None)], "i INT, y DOUBLE, x DOUBLE"), "y", "x", 500.0).collect()
    expected = {(p, i) for p in points for i, *o in others if distance(p, o) <= 500}
    assert len(got) == len(expected) > 20
    assert {((r._q_lat, r._q_lon), r._c_i) for r in got} == expected


# --- forecast

READINGS = "file_name STRING, file_pos INT, id STRING, date TIMESTAMP_NTZ, occupied_spot_number INT, total_spot_number INT"


def test_forecast_by_hand(spark):
    at = lambda month, day, hour: dt.datetime(2024, month, day, hour)
    rows = [("f", 0, "a", at(2, 1, 8), 8, 10), ("f", 0, "a", at(2, 1, 20), 2, 10), ("f", 0, "b", at(2, 1, 8), 4, 10),
            ("f", 0, "b", at(2, 2, 8), None, 10), ("f", 0, "b", at(2, 1, 20), 2, 10),
            ("g", 1, "a", at(3, 1, 8), 0, 10), ("g", 2, "new", at(3, 1, 8), 9, 9), ("g", 3, None, at(3, 1, 3), None, None)]
    got = forecast.forecast_occupancy(spark.createDataFrame(rows, READINGS), city_weight=1.0)
    # City: mean 40, at eight 60 and at twenty 20.  Bay a: mean 50, at eight 80; one reading weighs as much as the city.
    assert {r.file_pos: r.predicted_perc for r in got.collect()} == {
        1: pytest.approx(50 + (30 + 20) / 2), 2: pytest.approx(60), 3: pytest.approx(40)}
    later = spark.createDataFrame(rows[-3:], READINGS)
    assert [r.predicted_perc for r in forecast.forecast_occupancy(later).collect()] == [None] * 3


def test_forecast_beats_the_plain_mean(spark, data_dir):
    readings = parking.load_readings(spark, f"{data_dir}/sf0.01")[0]
    errors = {r.column_name: r.value for r in forecast.forecast_errors(readings, forecast.forecast_occupancy(readings)).collect()}
    assert errors["forecast"] <= 0.8 * errors["plain_mean"]


# --- quality

def test_repeated_and_impossible_rows(spark):
    nan = float("nan")
    rows = spark.createDataFrame(
        [("a", nan, None), ("a", nan, None), ("a", None, nan), (None, 91.0, 0.0), (None, 91.0, 0.0), (None, 91.0, 0.0), ("b", 90.0, -180.0)],
        "name STRING, lat DOUBLE, lon DOUBLE")
    counts = quality.source_counts("made_up", rows, F.col("name").isNull(), quality.repeated_rows(rows), (F.col("lat"), F.col("lon")))
    assert [tuple(r) for r in counts.collect()] == [("made_up", 7, 3, 3, 6)]
    none = quality.source_counts("empty", rows.limit(0), F.lit(True), quality.repeated_rows(rows.limit(0)), None)
    assert [tuple(r) for r in none.collect()] == [("empty", 0, 0, 0, None)]


# --- census responses

@pytest.mark.parametrize("part_bytes", [300, 1 << 27])
def test_a_large_response_is_read_in_parts(spark, tmp_path, part_bytes):
    names = ['Sé "velha" {"geocod":', "a}b],\"2011\":[", "x\\", "Vila {Nova}", ""]
    record = lambda i: {f: names[i % 5] if f == "geodsg" else f"{i}" for f in RECORD_FIELDS}
    data = {"2021": [record(i) for i in range(12)], "2001": [], "2011": [record(i) for i in range(12, 30)]}
    other = {"Dados": {"1900": [record(99)]}}
    (tmp_path / "a.json").write_text(json.dumps([{"IndicadorCod": "1", "Dados": data, "Ultimo": "2021"}, other], separators=(",", ":"), ensure_ascii=False))
    (tmp_path / "b.json").write_text(json.dumps([{"Dados": {}}, other], separators=(",", ":")))
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
    try:
        got = sorted(map(tuple, scan_indicator(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert got == sorted((year, *r.values()) for year, records in data.items() for r in records)
