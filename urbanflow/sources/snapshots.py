"""Landed parking snapshot files -> file status, rejects and flat readings.

A landed file is an array of broker entities.  The input here is one row per
entity with its ``file_name`` and ``file_pos``, whether it comes from the
landed-entities table or from parsing the JSON files themselves
(:mod:`urbanflow.sources.landing`).

Rules:

* a file's stamp is the 14 digits before its final ``.json``; a name without
  them is *unstamped*;
* of the stamped files sharing a stamp only the greatest name is read; the
  others are *superseded*;
* a read file holding an entity without address or location, with fewer than
  two coordinates or with an empty vehicle list is rejected whole
  (*malformed_entity*).

File-level facts are computed on a one-row-per-file aggregate (partial
aggregation keeps that shuffle small), materialised once; the entity rows
then meet the accepted or the rejected files in a broadcast join, so they are
never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.columns import file_stamp, file_stamp_text, stamp_time
from urbanflow.operators.joins import join_lookup
from urbanflow.operators.materialise import materialise
from urbanflow.schemas import READINGS, columns


def malformed_entity() -> Column:
    """True for an entity that makes its whole file unreadable."""
    coords = F.col("location.value.coordinates")
    vehicles = F.col("allowedVehicleType.value")
    return (
        F.col("address").isNull()
        | F.col("address.value").isNull()
        | F.col("location").isNull()
        | F.col("location.value").isNull()
        | (F.coalesce(F.size(coords), F.lit(0)) < 2)
        | F.coalesce(F.size(vehicles) == 0, F.lit(False))
    )


def snapshot_files(entities: DataFrame, store: bool = False) -> DataFrame:
    """One row per file: ``file_name, stamp, entity_count, landed_at, malformed``.

    With ``store`` the table is written once to the shared folder: it is small (one row per
    file) and read several times, and the stamp is then parsed once per file
    instead of once per entity.
    """
    files = entities.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("entity_count"),
        F.min("landed_at").alias("landed_at"),
        F.max(malformed_entity().cast("int")).alias("_malformed"),
    )
    if store:
        files = materialise(files, "snapshot-files")
    return (
        files.select(
            "file_name",
            file_stamp(F.col("file_name")).alias("stamp"),
            "entity_count",
            "landed_at",
            (F.col("_malformed") == 1).alias("malformed"),
        )
    )


def damaged_snapshot_files(damaged: DataFrame) -> DataFrame:
    """Files without entities in the shape of :func:`snapshot_files`; those that are no JSON array count as malformed."""
    return damaged.select(
        "file_name",
        file_stamp(F.col("file_name")).alias("stamp"),
        F.lit(0).cast("bigint").alias("entity_count"),
        "landed_at",
        (F.col("reason") == "unparsable").alias("malformed"),
    )


def file_status(files: DataFrame) -> DataFrame:
    """Give each file of :func:`snapshot_files` its ``status``.

    ``unstamped``, ``superseded`` (a greater name shares its stamp),
    ``unparsable``, ``no_entities``, ``malformed_entity`` or ``read``.  Unstamped files bypass the per-stamp
    join, so a flood of them never lands in one task.
    """
    stamped = files.where(F.col("stamp").isNotNull())
    winners = stamped.groupBy("stamp").agg(F.max("file_name").alias("_winner"))
    stamped = stamped.join(winners, "stamp").withColumn(
        "status",
        F.when(F.col("file_name") < F.col("_winner"), F.lit("superseded"))
        .when(F.col("entity_count") == 0, F.when(F.col("malformed"), "unparsable").otherwise("no_entities"))
        .when(F.col("malformed"), F.lit("malformed_entity"))
        .otherwise(F.lit("read")),
    )
    unstamped = files.where(F.col("stamp").isNull()).withColumn("status", F.lit("unstamped"))
    cols = ["file_name", "stamp", "status", "entity_count", "landed_at", "malformed"]
    return stamped.select(*cols).unionByName(unstamped.select(*cols))


def quarantined(status: DataFrame) -> DataFrame:
    """Files the readings job rejects, with ``reason``; superseded files are not listed."""
    return status.where(~F.col("status").isin("read", "superseded")).select(
        "file_name", F.col("status").alias("reason"), "entity_count"
    )


def flatten_entities(entities: DataFrame, stamp: Column, *more: Column) -> DataFrame:
    """Flat reading columns of each entity, then ``more``; ``stamp`` becomes ``date``.

    Latitude is the second coordinate and longitude the first (GeoJSON order);
    the vehicle type is the first of the allowed list.
    """
    coords = F.col("location.value.coordinates")
    return entities.select(
        "file_name",
        "file_pos",
        "id",
        F.col("address.value.streetAddress").alias("street_address"),
        F.get(F.col("allowedVehicleType.value"), 0).alias("allowed_vehicle_type"),
        F.col("availableSpotNumber.value").alias("available_spot_number"),
        F.col("dataProvider.value").alias("data_provider"),
        F.col("description.value").alias("description"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 0).alias("longitude"),
        F.col("occupiedSpotNumber.value").alias("occupied_spot_number"),
        F.col("totalSpotNumber.value").alias("total_spot_number"),
        stamp.alias("date"),
        *more,
    )


def accepted_readings(entities: DataFrame, status: DataFrame) -> DataFrame:
    """Flat readings of every file whose status is ``read``.

    The join with the accepted files carries each file's parsed stamp, so no
    entity row parses its file name.
    """
    read_files = status.where(F.col("status") == "read").select("file_name", F.col("stamp").alias("_stamp"))
    return flatten_entities(join_lookup(entities, read_files, ["file_name"]), F.col("_stamp")).select(*columns(READINGS))


def readings_and_status(
    entities: DataFrame, store: bool = False, damaged: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(readings, status)`` of a set of landed entities and, where given, the files without any.

    With ``store`` the readings are written once to the shared folder,
    which cuts the lineage for long pipelines.  By default they are not: a
    column-pruned Parquet scan per branch measured cheaper than writing and
    re-reading the checkpoint.
    """
    files = snapshot_files(entities, store=True)
    if damaged is not None:
        files = files.unionByName(damaged_snapshot_files(damaged))
    status = materialise(file_status(files), "file-status")
    readings = accepted_readings(entities, status)
    if store:
        readings = materialise(readings, "readings")
    return readings, status
