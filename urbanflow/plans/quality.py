"""A check of the raw tables before the jobs use them: repeated rows, missing values, impossible coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.columns import day_night
from urbanflow.plans.air import is_complete
from urbanflow.sources.tables import Tables


def repeated_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row with ``repeated_rows``: how many rows equal an earlier one in ``keys`` (default: all columns).

    Null equals null and NaN equals NaN.  Equal rows are counted before they are shuffled.
    """
    groups = rows.groupBy(*(keys or rows.columns)).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_rows"))


def impossible(latitude: Column, longitude: Column) -> Column:
    """Whether a coordinate lies off the globe or is NaN; null counts as missing, not as impossible."""
    # NaN is greater than every number.
    return F.coalesce(~latitude.between(-90, 90), F.lit(False)) | F.coalesce(~longitude.between(-180, 180), F.lit(False))


def source_counts(
    source: str, rows: DataFrame, incomplete: Column, repeated: DataFrame, coordinates: tuple[Column, Column] | None
) -> DataFrame:
    """One row of the report: counts of all rows, repeated, incomplete and impossibly placed ones."""
    invalid = F.count_if(impossible(*coordinates)) if coordinates else F.lit(None).cast("bigint")
    counts = rows.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.coalesce(incomplete, F.lit(True))).alias("incomplete_rows"),
        invalid.alias("invalid_coordinates"))
    key = F.lit(source).alias("source")
    return counts.select(key, "*").join(repeated.select(key, "*"), "source").select(
        "source", "row_count", "repeated_rows", "incomplete_rows", "invalid_coordinates")


def source_quality_report(snapshots: DataFrame, air: DataFrame, stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """One row per raw table with its counts; a row may count as repeated, incomplete and misplaced at once."""
    coordinates = F.col("location.value.coordinates")
    place = F.get(coordinates, 1), F.get(coordinates, 0)
    street = F.col("address.value.streetAddress")
    lacking = F.col("id").isNull() | street.isNull() | place[0].isNull() | place[1].isNull()
    reports = [
        source_counts("bay_snapshots", snapshots, lacking, repeated_rows(snapshots.where("id IS NOT NULL"), ["file_name", "id"]), place),
        source_counts("air_readings", air, ~is_complete(), repeated_rows(air.drop("sheet_row")),
                      (F.col("latitude"), F.col("longitude"))),
        source_counts("transit_stops", stops, F.col("stop_name").isNull(), repeated_rows(stops), (F.col("stop_lat"), F.col("stop_lon"))),
        source_counts("stop_times", stop_times, day_night(F.col("departure_time")).isNull(), repeated_rows(stop_times), None),
    ]
    first, *others = reports
    for other in others:
        first = first.unionByName(other)
    return first


def source_quality_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return source_quality_report(t.bay_snapshots, t.air_readings, t.transit_stops, t.stop_times)
