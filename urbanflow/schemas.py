"""Declared schemas of the raw inputs and the processed outputs.

Every read declares its schema, so a drifted file fails at the scan instead
of producing silently retyped columns further down.  Schemas are DDL strings
that Spark parses into ``StructType``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# The parking entity in the broker's entity-attribute shape: every attribute
# is wrapped in an object with a single ``value`` field.
ENTITY = (
    "id STRING, type STRING, "
    "address STRUCT<value: STRUCT<streetAddress: STRING>>, "
    "location STRUCT<value: STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>>, "
    "allowedVehicleType STRUCT<value: ARRAY<STRING>>, "
    "availableSpotNumber STRUCT<value: INT>, "
    "occupiedSpotNumber STRUCT<value: INT>, "
    "totalSpotNumber STRUCT<value: INT>, "
    "dataProvider STRUCT<value: STRING>, "
    "description STRUCT<value: STRING>"
)

# The entity attributes, in order (the top-level fields of ENTITY).
ENTITY_ATTRIBUTES = [
    "id", "type", "address", "location", "allowedVehicleType", "availableSpotNumber",
    "occupiedSpotNumber", "totalSpotNumber", "dataProvider", "description",
]

TABLES: dict[str, str] = {
    # One row per entity of a landed snapshot file.
    "bay_snapshots": "file_name STRING, file_pos INT, landed_at TIMESTAMP_NTZ, " + ENTITY,
    "parking_gazetteer": (
        "point_id BIGINT, latitude DOUBLE, longitude DOUBLE, street_address STRING, postcode STRING"
    ),
    "postcode_areas": (
        "codigo_postal INT, distrito STRING, concelho STRING, freguesia STRING, "
        "distrito_map STRING, concelho_map STRING, freguesia_map STRING, "
        "alteracao_ratf STRING, freguesia_final STRING"
    ),
    "postcode_ranges": "lo INT, hi INT, priority INT, concelho STRING, freguesia ARRAY<STRING>",
    "area_overrides": "latitude DOUBLE, longitude DOUBLE, concelho STRING, freguesia STRING",
    "geocode_cache": (
        "latitude DOUBLE, longitude DOUBLE, provider STRING, fetched_at TIMESTAMP_NTZ, "
        "address STRUCT<postcode: STRING, city_district: STRING, suburb: STRING, "
        "town: STRING, city: STRING, county: STRING>, "
        "address_components ARRAY<STRUCT<long_name: STRING, types: ARRAY<STRING>>>, "
        "formatted_address STRING"
    ),
    "air_readings": (
        "sheet_row BIGINT, name STRING, timestamp TIMESTAMP_NTZ, date_observed STRING, "
        "time_observed STRING, latitude DOUBLE, longitude DOUBLE, no2 DOUBLE, o3 DOUBLE, "
        "ox DOUBLE, pm1 DOUBLE, pm10 DOUBLE, pm25 DOUBLE, co DOUBLE"
    ),
    "transit_stops": (
        "stop_id STRING, feed STRING, stop_code STRING, stop_name STRING, stop_desc STRING, "
        "stop_lat DOUBLE, stop_lon DOUBLE, zone_id STRING, stop_url STRING"
    ),
    "stop_times": (
        "feed STRING, trip_id STRING, arrival_time STRING, departure_time STRING, "
        "stop_id STRING, stop_sequence INT, stop_headsign STRING, pickup_type INT, "
        "drop_off_type INT, shape_dist_traveled DOUBLE"
    ),
    "service_calendar": (
        "service_id STRING, monday INT, tuesday INT, wednesday INT, thursday INT, "
        "friday INT, saturday INT, sunday INT, start_date STRING, end_date STRING"
    ),
    "census_values": (
        "period STRING, geocod STRING, geodsg STRING, dim_3 STRING, dim_3_t STRING, "
        "dim_4 STRING, dim_4_t STRING, ind_string STRING, valor STRING"
    ),
}

# Flat readings: one row per entity of an accepted snapshot file.
READINGS = (
    "file_name STRING, file_pos INT, id STRING, street_address STRING, "
    "allowed_vehicle_type STRING, available_spot_number INT, data_provider STRING, "
    "description STRING, latitude DOUBLE, longitude DOUBLE, occupied_spot_number INT, "
    "total_spot_number INT, date TIMESTAMP_NTZ"
)

# The processed occupancy table, one row per bay reading.
PROCESSED = (
    "id STRING, street_address STRING, latitude DOUBLE, longitude DOUBLE, "
    "date TIMESTAMP_NTZ, occupied_spot_number_mean DOUBLE, occupied_spot_number_max DOUBLE, "
    "occupied_spot_number_min DOUBLE, occupied_perc_mean DOUBLE, occupied_perc_max DOUBLE, "
    "occupied_perc_min DOUBLE, concelho STRING, freguesia STRING, total_spot_number INT"
)

# Population per parish, sex and age band.
CENSUS_POPULATION = "freguesia STRING, genero STRING, faixa_etaria STRING, count BIGINT, concelho STRING, ano INT"

CENSUS_RECORD = (
    "geocod STRING, geodsg STRING, dim_3 STRING, dim_3_t STRING, dim_4 STRING, "
    "dim_4_t STRING, ind_string STRING, valor STRING"
)

# Air readings as read from the sensor workbooks (sheet order is the key).
AIR_SHEET = (
    "name STRING, timestamp TIMESTAMP_NTZ, date_observed STRING, time_observed STRING, "
    "latitude DOUBLE, longitude DOUBLE, no2 DOUBLE, o3 DOUBLE, ox DOUBLE, pm1 DOUBLE, "
    "pm10 DOUBLE, pm25 DOUBLE, co DOUBLE"
)

POLLUTANTS = ("no2", "o3", "ox", "pm1", "pm10", "pm25", "co")


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    return struct(ddl).fieldNames()
