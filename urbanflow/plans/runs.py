"""Whole runs: from the files that arrive to the table and the CSV export that others use.

Everything a run writes lies under its own stamp.  The run is listed as published
only after its table, its export and its rejects are complete, so a run that
fails half-way is never picked up and can simply be started again.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators.materialise import materialise
from urbanflow.plans.air import complete_readings, is_complete
from urbanflow.plans.census import census_population
from urbanflow.plans.transit import GROUP_COLUMNS, transit_frequency
from urbanflow.schemas import AIR_SHEET
from urbanflow.sources.census_response import scan_indicator
from urbanflow.sources.exports import write_csv
from urbanflow.sources.text_inputs import import_text_inputs
from urbanflow.sources.versions import run_stamp
from urbanflow.sources.workbooks import scan_workbooks


def publish(
    table: DataFrame, rejects: DataFrame | None, out: str, now: dt.datetime, encoding: str = "UTF-8",
    row_number_order: Sequence[str] | None = None,
) -> DataFrame:
    """Store a run's result as a table and as CSV, with its rejects, then list the run; return the stored table."""
    spark = table.sparkSession
    root, stamp = out.rstrip("/"), run_stamp(now)
    table.write.parquet(f"{root}/{stamp}/table")
    stored = spark.read.schema(table.schema).parquet(f"{root}/{stamp}/table")
    write_csv(stored, f"{root}/{stamp}/export", encoding, row_number_order)
    if rejects is not None:
        rejects.write.parquet(f"{root}/{stamp}/rejects")
    spark.createDataFrame([(stamp,)], "stamp STRING").coalesce(1).write.parquet(f"{root}/published/run={stamp}")
    return stored


def latest_run(spark: SparkSession, out: str) -> str | None:
    """The folder of the newest published run, with its ``table``, ``export`` and ``rejects``; None if there is none."""
    root = out.rstrip("/")
    try:
        files = spark.read.schema("stamp STRING").parquet(f"{root}/published").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return max((f"{root}/{found[1]}" for f in files if (found := re.search(r"/run=(\d{14})/", f))), default=None)


def run_air_report(
    spark: SparkSession, workbooks: str, out: str, now: dt.datetime, summary: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sensor workbooks -> a ``summary`` of the complete readings, exported as UTF-8; incomplete readings are rejects."""
    sheets = materialise(scan_workbooks(spark, workbooks, AIR_SHEET), "air-sheets")
    # Rows stand in the order of their file and place in it.
    readings = sheets.withColumn("sheet_row", F.struct("file", "row_number"))
    return publish(summary(complete_readings(readings)), sheets.where(~is_complete()), out, now)


def run_transit_frequency(
    spark: SparkSession, files: Mapping[str, str], gazetteer: DataFrame, out: str, now: dt.datetime
) -> DataFrame:
    """GTFS and postcode text files -> departures per stop, exported as ISO-8859-1 with row numbers.

    ``files`` gives the path of every transit and postcode file by its name in
    ``TEXT_INPUTS``.  Records that do not fit their columns are rejects.
    """
    tables, unreadable = import_text_inputs(spark, files, f"{out.rstrip('/')}/{run_stamp(now)}/inputs")
    both = lambda name: tables[f"bus_{name}"].withColumn("feed", F.lit("bus")).unionByName(
        tables[f"metro_{name}"].withColumn("feed", F.lit("metro")))
    frequency = transit_frequency(both("stop_times"), both("stops"), tables["metro_calendar"], gazetteer, tables["postcodes"])
    return publish(frequency, unreadable, out, now, "ISO-8859-1", GROUP_COLUMNS)


def run_census_population(spark: SparkSession, responses: str, out: str, now: dt.datetime) -> DataFrame:
    """Stored statistics-office responses -> population per parish, sex and age band, exported as UTF-16."""
    return publish(census_population(scan_indicator(spark, responses)), None, out, now, "UTF-16")
