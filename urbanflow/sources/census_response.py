"""Stored statistics-office indicator responses -> one row per year and record.

A response is a JSON array whose first element holds ``Dados``: an object
mapping each year to the array of that year's records.  A response may be of any
size: Spark cuts its text where a record starts, so tasks read parts of one file.
What stands between two records tells where a year begins and where the first
element ends; there are few such places, and every record looks up the last
one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators.materialise import materialise
from urbanflow.schemas import CENSUS_RECORD

RECORD_FIELDS = ["geocod", "geodsg", "dim_3", "dim_3_t", "dim_4", "dim_4_t", "ind_string", "valor"]
# How each record starts.  Inside a text value the quotes would be escaped.
RECORD_START = '{"geocod":'
# The rest of a record: texts and anything else but braces, up to the closing one.
RECORD_REST = r'^(?:"(?:[^"\\]++|\\.)*+"|[^"{}]++)*+\}'
YEAR_OPENS = r'"([^"]*)"\s*:\s*\[\s*$'
DATA_CLOSES = r"\]\s*\}"
NO_RECORDS = r'"Dados"\s*:\s*\{[^{}]*\}'


def scan_indicator(spark: SparkSession, path: str, record_start: str = RECORD_START) -> DataFrame:
    """Every record under every year of the responses at ``path``; values stay text.

    ``record_start`` is the text that all records start with, up to their first value.
    """
    rest = F.col("value").rlike(RECORD_REST)
    after = F.when(rest, F.regexp_replace("value", RECORD_REST, "")).otherwise(F.col("value"))
    pieces = materialise(
        spark.read.options(lineSep=record_start, recursiveFileLookup="true").text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
            F.when(rest, F.from_json(F.concat(F.lit(record_start), "value"), CENSUS_RECORD)).alias("record"),
            F.regexp_extract(after, YEAR_OPENS, 1).alias("year"),
            F.when(rest, after.rlike(DATA_CLOSES)).otherwise(after.rlike(NO_RECORDS)).alias("closes")),
        "response-pieces")
    borders = pieces.where("year <> '' OR closes").groupBy("file").agg(
        F.array_sort(F.collect_list(F.struct("place", "year", "closes"))).alias("borders"))
    before = F.filter("borders", lambda b: b["place"] < F.col("place"))
    records = pieces.where("record IS NOT NULL").join(borders, "file").withColumn("before", before)
    return records.where(~F.exists("before", lambda b: b["closes"])).select(
        F.element_at("before", -1)["year"].alias("period"), *[f"record.{f}" for f in RECORD_FIELDS])
