"""Timestamped versions of a processed table: write a new one, read the newest.

Each run writes a folder named by its 14-digit run stamp ``yyyyMMddHHmmss``
under one root.  Readers list the root with Spark's ``binaryFile`` source
(content is never read), keep folders whose name is a stamp, and read the
greatest with a declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.schemas import struct

STAMP_DIR = r"/([0-9]{14})/(?:[^/]+=[^/]*/)*[^/]*$"


def run_stamp(now: dt.datetime) -> str:
    """The 14-digit stamp of a run time."""
    return now.strftime("%Y%m%d%H%M%S")


def write_version(df: DataFrame, root: str, stamp: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version ``<root>/<stamp>``; an existing version is never replaced."""
    path = f"{root.rstrip('/')}/{stamp}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_stamp(spark: SparkSession, root: str) -> str | None:
    """The greatest version stamp under ``root``, or None when there is none."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select(F.regexp_extract("path", STAMP_DIR, 1).alias("stamp"))
        .where(F.col("stamp") != "")
    )
    row = files.agg(F.max("stamp")).first()
    return row[0] if row else None


def read_latest_version(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """The newest version under ``root`` read with the declared schema ``ddl``."""
    stamp = latest_stamp(spark, root)
    if stamp is None:
        raise FileNotFoundError(f"no version folder under {root}")
    return spark.read.schema(struct(ddl)).parquet(f"{root.rstrip('/')}/{stamp}")
