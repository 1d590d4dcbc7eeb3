"""Mixing sources to target weights along a training curriculum.

Every source has a weight at the start and at the end of training and moves
evenly between them.  The integral of a source's weight gives its share of
the token budget; inverting the cumulative demand tells at which point of
training its next document is due.  Documents take their place in a random but
repeatable order within the source, and the mix is sorted by that place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.llm.text import read_table, shuffle_partitions, words
from urbanflow.operators.materialise import materialise

# (weight at the start, weight at the end), given to the sources in turn; the means are 3, 1 and 2.
CURRICULUM = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
# A source's documents are ordered in this many slices, so that a source with a
# large share of the corpus is never ordered in one task.
SLICES = 4096


def source_targets(
    totals: DataFrame, curriculum: Sequence[tuple[float, float]], budget_share: float, max_repeats: int
) -> DataFrame:
    """Add ``start``, ``end`` (weights) and ``target`` to one row per source with its ``source_size``.

    Sources take the curriculum's weights in turn, by code point, null last.
    The budget is shared by mean weight; a target stops at ``max_repeats`` times
    the source's size and the excess is shared again among the others.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(curriculum)
    pick = lambda k: F.element_at(F.array(*[F.lit(float(c[k])) for c in curriculum]), (turn + 1).cast("int"))
    weighed = totals.select("*", pick(0).alias("start"), pick(1).alias("end")).withColumn(
        "weight", (F.col("start") + F.col("end")) / 2)
    # Sources reach their stop in the order of stop / weight.  The level at which the rest
    # of the budget is shared rises while stopped sources are taken out and never after.
    order = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    budget = F.lit(budget_share) * F.sum("source_size").over(whole)
    levelled = (
        weighed.withColumn("stop", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", (budget - F.coalesce(F.sum("stop").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(whole))
    )
    return levelled.select(
        "source", "source_size", "start", "end",
        F.least(F.col("stop"), F.greatest(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target"))


def due_time(share: Column, start: Column, end: Column) -> Column:
    """When in training (0 to 1) a source has served ``share`` of its demand.

    The demand served by time t is start*t + (end-start)*t*t/2; this is its inverse.
    """
    served = share * (start + end) / 2
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * served, F.lit(0.0)))
    return F.when(start + root > 0, F.least(2 * served / (start + root), F.lit(1.0))).otherwise(F.lit(0.0))


def mixing_plan(
    docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
    curriculum: Sequence[tuple[float, float]] = CURRICULUM, budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Per document: ``doc_id, source, size, source_size, target, copies`` and ``positions``.

    ``size`` is the document's length in the unit of the budget, which is
    ``budget_share`` of all sizes.  A source is read in passes over its order;
    a document is taken in a pass when its middle lies before the target.  So a
    source misses its target by half a document at most, no document is taken
    more than ``max_repeats`` times, and reruns agree.  ``positions`` holds the
    place in training (0 to 1) of every copy.  A null source is a source of its
    own; documents of size 0 take no room.  Rows that repeat an id are separate
    documents.  An empty table gives no rows.
    """
    sized = materialise(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.cast("bigint").alias("size"),
        F.xxhash64(F.lit("order"), F.col(id_col)).alias("draw"),
    ).withColumn("slice", F.pmod(F.col("draw"), F.lit(SLICES))), "document-sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    totals = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(totals, curriculum, budget_share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    per_slice = offsets.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")

    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    s = per_slice.select(F.col("source").alias("s"), F.col("slice").alias("k"), "offset", "source_size", "target", "start", "end")
    joined = placed.join(s, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
    middle = F.col("offset") + F.col("inside") + F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.least(
        F.greatest(F.floor((F.col("target") - middle) / F.col("source_size")) + 1, F.lit(0)), F.lit(max_repeats)
    )).otherwise(F.lit(0)).cast("int")
    place = lambda k: due_time(
        (F.col("middle") + k * F.col("source_size")) / F.col("target"), F.col("start"), F.col("end"))
    return joined.withColumns({"middle": middle, "copies": copies}).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), place))
        .otherwise(F.array().cast("array<double>")).alias("positions"))


def mix_documents(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents in training order: one row per copy, with its ``position``, range-sorted by it.

    ``plan`` is :func:`mixing_plan` of the same documents, whose ids must be unique.
    """
    places = plan.where(F.col("copies") > 0).select(F.col("doc_id").alias("_mix_id"), F.explode("positions").alias("position"))
    mixed = docs.drop("position").join(places, docs[id_col] == places["_mix_id"]).drop("_mix_id")
    return mixed.repartitionByRange(shuffle_partitions(docs), "position", id_col).sortWithinPartitions("position", id_col)


def source_mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document, and the target of its source.

    Rows come in training order, documents that are not taken last.
    """
    docs = read_table(spark, folder, "documents")
    plan = mixing_plan(docs, F.size(words(F.col("text"))))
    taken = plan.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"),
        F.try_element_at("positions", F.lit(1)).alias("first_position"))
    order = (F.col("first_position").asc_nulls_last(), F.col("doc_id"))
    return taken.repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order)
