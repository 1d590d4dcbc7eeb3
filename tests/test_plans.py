"""Jobs on small tables built here, covering the rules that are easy to get wrong."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from urbanflow.operators.materialise import materialise
from urbanflow.plans import  geocode, parking
from urbanflow.schemas import TABLES, struct
from urbanflow.sources.snapshots import quarantined, readings_and_status

T0 = dt.datetime(2024, 1, 1)


def entity(eid, lat=41.1, lon=-8.6, occupied=1, total=8, address="Rua A", vehicles=("twoWheeledVehicle",), coords=None,
           no_address=False):
    loc = None if lat is None else {"value": {"type": "Point", "coordinates": coords if coords is not None else [lon, lat]}}
    return {
        "id": eid, "type": "OnStreetParking",
        "address": None if no_address else {"value": {"streetAddress": address}},
        "location": loc,
        "allowedVehicleType": None if vehicles is None else {"value": list(vehicles)},
        "availableSpotNumber": {"value": None if total is None or occupied is None else total - occupied},
        "occupiedSpotNumber": {"value": occupied},
        "totalSpotNumber": {"value": total},
        "dataProvider": {"value": "p"}, "description": {"value": " d "},
    }


def landed(spark, files):
    """Landed-entities rows from ``{file_name: [entity, ...]}``."""
    rows = []
    for name, ents in files.items():
        for pos, e in enumerate(ents):
            rows.append({"file_name": name, "file_pos": pos, "landed_at": T0, **e})
    return spark.createDataFrame(rows, struct(TABLES["bay_snapshots"]))


def test_greatest_name_wins_and_bad_files_are_rejected(spark):
    files = {
        "a_20240601120000.json": [entity("x", occupied=1)],
        "b_20240601120000.json": [entity("x", occupied=2)],
        "c_20240601130000.json": [entity("x"), entity("y", no_address=True)],
        "d_20240601140000.json": [entity("x", coords=[-8.6])],
        "e_20240601150000.json": [entity("x", vehicles=())],
        "manual_abc.json": [entity("x")],
        "f_20240601160000.json": [entity("x", vehicles=None)],
    }
    readings, status = readings_and_status(landed(spark, files))
    got = sorted((r.file_name, r.occupied_spot_number, r.date) for r in readings.collect())
    assert got == [
        ("b_20240601120000.json", 2, dt.datetime(2024, 6, 1, 12)),
        ("f_20240601160000.json", 1, dt.datetime(2024, 6, 1, 16)),
    ]
    reasons = {r.file_name: r.reason for r in quarantined(status).collect()}
    assert reasons == {
        "c_20240601130000.json": "malformed_entity",
        "d_20240601140000.json": "malformed_entity",
        "e_20240601150000.json": "malformed_entity",
        "manual_abc.json": "unstamped",
    }
    by_name = {r.file_name: r.status for r in status.collect()}
    assert by_name["a_20240601120000.json"] == "superseded"


def test_only_the_list_of_read_files_is_broadcast(spark):
    readings, _ = readings_and_status(landed(spark, {"a_20240601120000.json": [entity("x")]}))
    assert "rightHint=(strategy=broadcast)" in readings._jdf.queryExecution().optimizedPlan().toString()


def test_summary_deals_readings_out_before_grouping_them(spark):
    readings, _ = readings_and_status(landed(spark, {"a_20240601120000.json": [entity("x", occupied=2), entity("x", occupied=4)]}))
    areas = spark.createDataFrame(
        [(41.1, -8.6, 4000001, "C", "F")], "latitude double, longitude double, postal_code int, concelho string, freguesia string")
    summary = parking.snapshot_summary(readings, areas)
    assert "REPARTITION_BY_NUM" in summary._jdf.queryExecution().executedPlan().toString()
    assert [(r.id, r.concelho, r.postal_code, r.occupied_spot_number_mean, r.total_spot_number) for r in summary.collect()] == [
        ("x", "C", 4000001, 3.0, 8)]


def test_capacity_is_found_without_sorting_readings(spark):
    files = {"a_20240601130000.json": [entity("x", total=9)],
             "b_20240601120000.json": [entity("x", total=None), entity("y", total=7), entity("z", total=5)]}
    capacity = parking.location_capacity(materialise(readings_and_status(landed(spark, files))[0]))
    assert "Sort" not in capacity._jdf.queryExecution().executedPlan().toString()
    assert [r.total_spot_number for r in capacity.collect()] == [7]


def test_capacity_is_first_known_total(spark):
    files = {
        "a_20240101080000.json": [entity("x", total=None)],
        "a_20240101090000.json": [entity("x", total=8), entity("z", total=0, address=None)],
        "a_20240101100000.json": [entity("x", total=10)],
    }
    readings, _ = readings_and_status(landed(spark, files))
    assert [r.total_spot_number for r in parking.location_capacity(readings).collect()] == [8]


def test_bay_without_address_gives_no_rolling_row(spark):
    files = {"a_20240101080000.json": [entity("x", address=None), entity("y")]}
    readings, _ = readings_and_status(landed(spark, files))
    assert [r.id for r in parking.rolling_occupancy(readings).collect()] == ["y"]


def test_postcode_lookup_takes_smallest_area(spark):
    rows = [
        (4200072, "d", "Porto", "x", "D", "P", "X", "Não", "Zeta"),
        (4200072, "d", "Porto", "x", "D", "P", "X", "Não", "Alfa"),
        (4200072, "d", "Porto", "x", "D", "P", "X", "Não", None),
        (4100001, "d", "Maia", "x", "D", "M", "X", "Sim", None),
    ]
    df = spark.createDataFrame(rows, struct(TABLES["postcode_areas"]))
    got = {r.codigo_postal: (r.concelho, r.freguesia) for r in parking.postcode_area_lookup(df).collect()}
    assert got == {4200072: ("Porto", "Alfa"), 4100001: ("Maia", None)}


def test_range_lookup_last_definition_wins(spark):
    gaz = spark.createDataFrame(
        [(1, 41.0, -8.0, "a", "4410-000"), (2, 41.0, -8.0, "b", "4410-001"), (3, 41.0, -8.0, "c", "4410-999")],
        struct(TABLES["parking_gazetteer"]),
    )
    ranges = spark.createDataFrame(
        [(4410001, 4410999, 1, "X", ["x"]), (4410001, 4410999, 2, "Y", ["y", "z"])], struct(TABLES["postcode_ranges"])
    )
    got = {r.point_id: (r.concelho, r.freguesia) for r in parking.postcode_range_areas(gaz, ranges).collect()}
    assert got == {1: (None, None), 2: ("Y", ["y", "z"]), 3: ("Y", ["y", "z"])}


def test_geocoder_rules(spark):
    schema = struct(TABLES["geocode_cache"])
    rows = [
        (41.0, -8.0, "primary", T0, ("4000-001", "", "X", "Y", "Porto", None), None, None),
        (41.1, -8.0, "primary", T0, ("", "A", "", "", "Porto", None), None, None),
        (41.1, -8.0, "secondary", T0, None, [("4000-002", ["postal_code"])], None),
        (41.2, -8.0, "secondary", T0, None, [("X", ["sublocality_level_1"]), ("Y", ["locality"]), ("C", ["administrative_area_level_2", "political"])], None),
    ]
    cache = spark.createDataFrame(rows, schema)
    prim = {(r.latitude): (r.postcode, r.concelho, r.freguesia) for r in geocode.primary_fields(cache).collect()}
    assert prim[41.0] == ("4000-001", "Porto", "X")
    comps = {(r.latitude, r.variant): (r.postcode, r.concelho, r.freguesia) for r in geocode.component_areas(cache).collect()}
    assert comps[(41.2, 1)] == ("", "C", "Y")
    assert comps[(41.2, 2)] == ("", "C", "")
    points = spark.createDataFrame([(41.0, -8.0), (41.1, -8.0), (41.2, -8.0), (41.3, -8.0)], "latitude DOUBLE, longitude DOUBLE")
    fb = {r.latitude: (r.provider, r.postcode, r.freguesia) for r in geocode.geocode_with_fallback(points, cache).collect()}
    assert fb == {41.0: ("primary", "4000-001", "X"), 41.1: ("secondary", "4000-002", ""),
                  41.2: ("secondary", "", "Y"), 41.3: ("none", "", "")}


@pytest.fixture(scope="module")
def small_processed(spark, data_dir):
    return parking.load_processed(spark, f"{data_dir}/sf0.001", keep_file_pos=True).checkpoint(eager=True)


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_carry_no_text_through_the_rolling_window(spark):
    readings, _ = readings_and_status(landed(spark, {"a_20240601120000.json": [entity("x")]}))
    gazetteer, areas = (spark.createDataFrame([], struct(TABLES[t])) for t in ("parking_gazetteer", "postcode_areas"))
    plan = executed_plan(parking.processed_occupancy(readings, gazetteer, areas))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("street_address" in line for line in windows)


def test_capacities_are_worked_out_once(spark):
    readings, _ = readings_and_status(landed(spark, {"a_20240601120000.json": [entity("x")]}))
    gazetteer, areas = (spark.createDataFrame([], struct(TABLES[t])) for t in ("parking_gazetteer", "postcode_areas"))
    assert "file_pos" not in executed_plan(parking.point_areas(readings, gazetteer, areas))
