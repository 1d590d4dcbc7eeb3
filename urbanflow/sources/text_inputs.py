"""Typed tables from the comma-separated text files that the jobs start from.

Each file is read with declared column types in its own character set.  A record
that does not fit them is kept apart as it stands instead of turning into nulls.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.schemas import CENSUS_POPULATION, TABLES, columns, struct
from urbanflow.sources.exports import FAITHFUL

UNREADABLE = "unreadable_record"


class TextInput(NamedTuple):
    """The columns of a text file, in order, and its character set."""

    ddl: str
    encoding: str = "UTF-8"


def _without_feed(table: str) -> str:
    """A table's columns as a single feed's file has them."""
    return ", ".join(f"{f.strip()}" for f in TABLES[table].split(",") if not f.strip().startswith("feed "))


# The stops, timetables and calendar of two transit feeds, the postcode table and the census table.
TEXT_INPUTS = {
    "bus_stops": TextInput(_without_feed("transit_stops")),
    "metro_stops": TextInput(_without_feed("transit_stops")),
    "bus_stop_times": TextInput(_without_feed("stop_times")),
    "metro_stop_times": TextInput(_without_feed("stop_times")),
    "metro_calendar": TextInput(TABLES["service_calendar"]),
    "postcodes": TextInput(TABLES["postcode_areas"]),
    "census": TextInput(CENSUS_POPULATION, "UTF-16"),
}


def read_records(spark: SparkSession, path: str, text_input: TextInput) -> DataFrame:
    """The records of a text file or folder with their types; ``unreadable_record`` holds those that do not fit.

    Text keeps outer spaces, commas, quotes, line breaks and accents; empty text
    is null.  A file whose header names other columns fails.  A value may hold a line break,
    so a file is read by one task; large inputs should come as many files.
    """
    options = FAITHFUL | {
        "encoding": text_input.encoding, "multiLine": "true", "enforceSchema": "false", "columnNameOfCorruptRecord": UNREADABLE}
    records = spark.read.schema(struct(f"{text_input.ddl}, {UNREADABLE} STRING")).options(**options).csv(path)
    texts = [f.name for f in struct(text_input.ddl) if f.dataType.typeName() == "string"]
    return records.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})


def import_text(spark: SparkSession, path: str, text_input: TextInput, out: str) -> tuple[DataFrame, DataFrame]:
    """Store a text file as Parquet under ``out``; return its typed table and the records that could not be read."""
    read_records(spark, path, text_input).withColumn("readable", F.col(UNREADABLE).isNull()).write.partitionBy("readable").parquet(out)
    stored = spark.read.schema(struct(f"{text_input.ddl}, {UNREADABLE} STRING, readable BOOLEAN")).parquet(out)
    return stored.where("readable").select(*columns(text_input.ddl)), stored.where("NOT readable").select(UNREADABLE)


def import_text_inputs(spark: SparkSession, paths: Mapping[str, str], out: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Import the text inputs at ``paths``, by their name in ``TEXT_INPUTS``, each as a table under ``out``.

    Returns the tables by name, and all records that could not be read with their ``source``.
    """
    tables, unreadable = {}, spark.createDataFrame([], f"source STRING, {UNREADABLE} STRING")
    for name, path in paths.items():
        tables[name], rejects = import_text(spark, path, TEXT_INPUTS[name], f"{out.rstrip('/')}/{name}")
        unreadable = unreadable.unionByName(rejects.withColumn("source", F.lit(name)))
    return tables, unreadable


def column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table (``source``) and column: ``row_count``, non-null values (``filled``) and different ones (``distinct_values``)."""
    counts = []
    for source, table in tables.items():
        per_column = [
            F.struct(F.lit(source).alias("source"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                     F.count(c).alias("filled"), F.count_distinct(c).alias("distinct_values"))
            for c in table.columns]
        counts.append(table.agg(F.array(*per_column).alias("_columns")).select(F.inline("_columns")))
    first, *others = counts
    for other in others:
        first = first.unionByName(other)
    return first
