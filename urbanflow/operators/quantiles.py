"""Exact quantiles of columns of any size.

Equal values are counted before anything is shuffled, and the counts are sorted
by range.  Each range then learns how many values stand before it, so a task only
adds up its own range, and a quantile is read off where its rank falls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.operators.ids import shuffle_partitions
from urbanflow.operators.materialise import materialise


def exact_quantiles(df: DataFrame, columns: Sequence[str], fractions: Sequence[float]) -> DataFrame:
    """``column_name, fraction, value``: quantiles by linear interpolation at rank ``(count - 1) * fraction``.

    Nulls are left out and NaN is the greatest value.  A column without values
    has no rows.
    """
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = df.select(values.alias("_v")).select("_v.*").where("value IS NOT NULL").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    ranged = materialise(
        counts.repartitionByRange(shuffle_partitions(df), "column_name", "value").withColumn("range", F.spark_partition_id()),
        "value-counts")
    # One row for each range and column.
    sizes = ranged.groupBy("column_name", "range").agg(F.sum("n").alias("size"))
    column = Window.partitionBy("column_name")
    before = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumns({"earlier": F.coalesce(F.sum("size").over(before), F.lit(0)), "total": F.sum("size").over(column)})

    # Each quantile lies between the values at two neighbouring ranks, counted from 0.
    rank = (F.col("total") - 1) * F.col("fraction")
    wanted = sizes.select("column_name", "range", "earlier", "size", "total", F.explode(F.array(*map(F.lit, fractions))).alias("fraction"))
    wanted = wanted.select("*", F.explode(F.array(F.floor(rank), F.ceil(rank))).alias("rank"), (rank - F.floor(rank)).alias("weight")).where(
        (F.col("rank") >= F.col("earlier")) & (F.col("rank") < F.col("earlier") + F.col("size"))).distinct()
    upto = F.sum("n").over(Window.partitionBy("column_name", "range").orderBy("value"))
    # Only ranges that hold a wanted rank are added up.
    held = ranged.join(wanted.select("column_name", "range").distinct(), ["column_name", "range"], "left_semi").withColumn("upto", upto)
    place = F.col("rank") - F.col("earlier")
    found = held.join(wanted, ["column_name", "range"]).where((place < F.col("upto")) & (place >= F.col("upto") - F.col("n")))
    lower, upper = F.min_by("value", "rank"), F.max_by("value", "rank")
    return found.groupBy("column_name", "fraction").agg(
        F.when(F.max("weight") > 0, lower + (upper - lower) * F.max("weight")).otherwise(lower).alias("value"))
