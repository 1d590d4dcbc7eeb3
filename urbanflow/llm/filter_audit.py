"""How a set of document filters act on each other, over every order they can run in.

A document's verdicts do not depend on the order, so documents are first counted
by the set of filters that they fail.  Each such cell then runs through all orders
at once: it is kept until the first filter that it fails.  What the cells
contribute to a step is added up.  Only the counting touches documents; the rest
works on 32 cells for each part of the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.llm.text import read_table, words
from urbanflow.operators.materialise import materialise

# The filters, by the letter that stands for them in an order.
FILTERS = {
    "A": "fewer than MIN_WORDS words",
    "B": "fewer distinct words than MIN_DISTINCT percent of the words",
    "C": "more capitals than MAX_CAPITALS percent of the characters",
    "D": "a character that hints at code or markup",
    "E": "the text of a document with a smaller id",
}
MIN_WORDS = 200
MIN_DISTINCT = 50
MAX_CAPITALS = 2
MARKUP = r"[#$%&*|]"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
STEP = "struct<filter_order: string, step: int, " + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"


def failed_alone(text: Column, tokens: Column) -> Column:
    """The letters of the filters that a text fails whatever the other documents are."""
    n = F.size(tokens)
    fails = {
        "A": n < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(tokens)) < MIN_DISTINCT * n,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS * F.length(text),
        "D": text.rlike(MARKUP),
    }
    return F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in fails.items()])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their source) and ``failed`` (letters): ``n``, ``good`` and ``toxic``."""
    text = F.coalesce("text", F.lit(""))
    verdicts = materialise(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words(text).alias("tokens"))
        .select("doc_id", "part", F.sha2("text", 256).alias("digest"), failed_alone(F.col("text"), F.col("tokens")).alias("alone")),
        "filter-verdicts")
    # Originals are found by id, so a text that fills much of the corpus gathers in no task.
    originals = verdicts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (
        verdicts.join(originals, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
        .groupBy("part", F.concat("alone", F.when(copied, "E").otherwise("")).alias("failed"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("good") == 1).alias("good"),
             F.count_if(F.col("toxic") == 1).alias("toxic"))
    )


def outcomes(order: Column) -> Column:
    """What the documents of a cell add to each step of one order, as an array of steps."""
    nothing = F.lit(0).cast("bigint")

    def apply(state: Column, letter: Column) -> Column:
        fails = F.contains(F.col("failed"), letter)
        removed = fails & ~state["gone"]
        step = F.struct(
            order.alias("filter_order"), (F.size(state["steps"]) + 1).alias("step"),
            F.when(state["gone"] | fails, nothing).otherwise(F.col("n")).alias("kept"),
            F.when(removed, F.col("n")).otherwise(nothing).alias("removed"),
            F.when(fails & state["gone"], F.col("n")).otherwise(nothing).alias("redundant"),
            F.when(F.col("failed") == letter, F.col("n")).otherwise(nothing).alias("unique_fails"),
            F.when(removed, F.col("good")).otherwise(nothing).alias("good_lost"),
            F.when(removed, F.col("toxic")).otherwise(nothing).alias("toxic_lost"))
        return F.struct(
            (state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(step)).cast(f"array<{STEP}>").alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{STEP}>").alias("steps"))
    return F.aggregate(F.split(order, ""), start, apply, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` with the document counts of that step.

    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went before; ``unique_fails`` fail no
    other filter; ``good_lost`` and ``toxic_lost`` are removed documents with
    that label.  ``shapley`` is what the step's filter removes over all orders;
    divided by their number it is the filter's fair share of all removals.

    A null text counts as empty and a null source as the part ``''``.  Rows that
    repeat an id are documents of their own, none the copy of the other; a row
    without an id is no copy.  A label given twice holds if it is given once.
    An empty table gives no rows.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = failure_cells(docs, labels).select("part", F.explode(F.flatten(F.transform(orders, outcomes))).alias("s"))
    summed = steps.groupBy("part", "s.filter_order", "s.step").agg(*[F.sum(f"s.{c}").alias(c) for c in COUNTS])
    applied = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", applied)))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
