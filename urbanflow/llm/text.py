"""Column expressions over whole texts, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators.ids import sequence_id

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which follows the size of the input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def have_own_ids(docs: DataFrame, id_col: str) -> bool:
    """Whether no id is null or shared by two rows."""
    return docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1 or id is null").isEmpty()


def with_own_ids(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """Add a whole number ``name`` that no two rows share and that keeps the order of the ids.

    It is the id itself, unless ids repeat or are null; then the rows are numbered in
    the order of id and text.
    """
    return docs.withColumn(name, F.col(id_col)) if have_own_ids(docs, id_col) else sequence_id(docs, [id_col, text_col], name)


def by_own_id(rows: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(rows)`` for rows of ``doc_id`` and ``text``, whose result has a row for each ``doc_id``.

    Rows that share an id, or have none, are numbered for the work as in :func:`with_own_ids`
    and get their ids back.
    """
    if have_own_ids(rows, "doc_id"):
        return work(rows)
    numbered = sequence_id(rows, ["doc_id", "text"], "number")
    done = work(numbered.select(F.col("number").alias("doc_id"), "text"))
    ids = numbered.select(F.col("number").alias("doc_id"), F.col("doc_id").alias("id"))
    return done.join(ids, "doc_id").select(F.col("id").alias("doc_id"), *[c for c in done.columns if c != "doc_id"])
