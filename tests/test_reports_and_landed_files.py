"""Full periods, GeoJSON points, the pollution and parking correlation, and damaged landed files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from urbanflow.functions.columns import file_stamp
from urbanflow.plans import parking, reports
from urbanflow.schemas import POLLUTANTS
from urbanflow.sources.versions import latest_stamp, write_version


def at(hour):
    return dt.datetime(2024, 6, 1, hour)


def test_full_periods(spark):
    counts = [("a", 1, 4, 4), ("a", 2, 5, 4), ("a", 3, None, 4), ("a", 4, 4, 4), ("a", 5, 3, 4), ("a", 6, 4, 4),
              ("b", 1, 0, 0), ("b", 2, 1, 2), (None, 1, 4, 4)]
    readings = spark.createDataFrame(
        [(i, at(h), o, t) for i, h, o, t in counts],
        "id STRING, date TIMESTAMP_NTZ, occupied_spot_number INT, total_spot_number INT")
    assert sorted(map(tuple, parking.full_periods(readings).collect())) == [
        ("a", at(1), at(4), at(5), 3), ("a", at(6), at(6), None, 1)]


def test_geojson_points(spark):
    texts = ['{"type":"Point","coordinates":[-8.61,41.1]}', '{ "extra": 1, "coordinates": [-8.5, 41.2, 7] }',
             '{"coordinates":[-8.4]}', "{}", '{"coordinates":[null,41.3]}', None]
    rows = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name STRING, file_pos INT, location STRING")
    found = {r.file_pos: (r.latitude, r.longitude) for r in parking.geojson_points(rows).collect()}
    assert found == {0: (41.1, -8.61), 1: (41.2, -8.5), 2: (None, -8.4), 3: (None, None), 4: (41.3, None), 5: (None, None)}


def test_air_parking_correlation(spark):
    day = dt.date(2024, 6, 1)
    means = [("s", 1, 1.0), ("s", 2, 2.0), ("s", 3, 3.0), ("s", 9, 50.0), ("alone", 9, 1.0)]
    hourly = spark.createDataFrame(
        [(s, day, h, v, *[5.0] * (len(POLLUTANTS) - 1)) for s, h, v in means],
        "Location_ID STRING, date DATE, hour INT, " + ", ".join(f"{p}_mean_hour DOUBLE" for p in POLLUTANTS))
    readings = spark.createDataFrame(
        [(at(1), 30.0), (at(1), 10.0), (at(2), 10.0), (at(2), None), (at(3), 0.0), (at(4), 7.0)],
        "date TIMESTAMP_NTZ, occupied_perc DOUBLE")
    found = {(r.Location_ID, r.pollutant): (r.hours, r.correlation)
             for r in reports.air_parking_correlation(hourly, readings).collect()}
    assert len(found) == 2 * len(POLLUTANTS)
    assert found["s", POLLUTANTS[0]] == (3, pytest.approx(-1.0))
    assert found["s", POLLUTANTS[1]] == (3, None)  # constant
    assert found["alone", POLLUTANTS[0]] == (0, None)


def test_second_sixty_is_no_stamp(spark):
    names = spark.createDataFrame([("a_20240601005960.json",), ("a_20240601005959.json",)], "name STRING")
    found = [r[0] for r in names.select(file_stamp(F.col("name"))).collect()]
    assert found == [None, dt.datetime(2024, 6, 1, 0, 59, 59)]


def test_partitioned_versions_are_found(spark, tmp_path):
    rows = spark.range(4).withColumn("part", F.col("id") % 2)
    write_version(rows, str(tmp_path), "20240601000000")
    write_version(rows, str(tmp_path), "20240602000000", partition_by=["part"])
    assert latest_stamp(spark, str(tmp_path)) == "20240602000000"
