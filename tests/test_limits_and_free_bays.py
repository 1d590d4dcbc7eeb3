"""Air-quality limits and the nearest free bay, with hand-worked answers on made-up rows."""

import datetime as dt

import pytest

from urbanflow.plans import parking
from urbanflow.schemas import READINGS


def test_free_bays_by_hand(spark):
    early, late = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 9)
    rows = [("full", early, 41.0, 5, 5), ("full", late, 41.0, 6, 5), ("z", early, 41.001, 1, 3), ("y", early, 41.001, 0, 9),
            ("far", late, 41.01, 0, 9), ("none", early, 41.0, 0, 0), ("unknown", early, 41.0, None, 4), (None, early, 41.0, 0, 4),
            ("also full", early, 41.0, 2, 2), ("full", early, 41.0, 0, 5)]
    readings = spark.createDataFrame(
        [(i, n, d, lat, -8.6, o, t) for i, (n, d, lat, o, t) in enumerate(rows)],
        "file_pos INT, id STRING, date TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, occupied_spot_number INT, total_spot_number INT")
    found = {(r.id, r.date): (r.free_bay_id, r.distance_m and round(r.distance_m), r.free_spots) for r in parking.nearest_free_bay(readings).collect()}
    assert found == {("full", early): ("y", 111, 9), ("also full", early): ("y", 111, 9), ("full", late): (None, None, None)}


def test_free_bays_shuffle_only_what_they_need(spark, monkeypatch):
    seen, real = [], parking.deduplicated_readings
    monkeypatch.setattr(parking, "deduplicated_readings", lambda readings: seen.append(set(readings.columns)) or real(readings))
    parking.nearest_free_bay(spark.createDataFrame([], READINGS))
    assert seen == [{"id", "date", "file_pos", "latitude", "longitude", "occupied_spot_number", "total_spot_number"}]
