"""Finding benchmark questions in a corpus, also with other numbers and names.

Questions and documents are turned into templates: numbers, names and units of
measure become placeholders, case and punctuation go.  Documents that hold
most of a question's template windows are candidates.  In a candidate the
placeholders' values must match up one to one with those of the question;
otherwise the two only share their phrasing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import read_table, words
from urbanflow.operators.materialise import materialise

WINDOW_WORDS = 5
MIN_SHARE = 0.8
UNITS = (
    "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "second", "seconds", "minute", "minutes",
    "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "meter", "meters", "metre",
    "metres", "kilometer", "kilometers", "mile", "miles", "gram", "grams", "kilogram", "kilograms", "liter", "liters",
    "euro", "euros", "dollar", "dollars", "cent", "cents", "percent", "degrees",
)
NAME, NUMBER, UNIT = "<name>", "<number>", "<unit>"
MARK = "\x01"


def clean(text: Column) -> Column:
    """The text in lower case without punctuation; names begin with a mark.

    Every capitalised word counts as a name, since nothing tells a name that begins a
    sentence from another word there.
    """
    marked = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(?=\p{Lu}\p{Ll})", MARK)
    return F.lower(F.regexp_replace(marked, r"(?<!\p{N})[\p{P}\p{S}]+|[\p{P}\p{S}]+(?!\p{N})", " "))


def template(cleaned: Column) -> Column:
    """The cleaned text with a placeholder for every name, number and unit after a number."""
    named = F.regexp_replace(cleaned, MARK + r"[^\x20\x09-\x0D]+", NAME)
    numbered = F.regexp_replace(named, r"(?<![^\x20\x09-\x0D])\p{N}[^\x20\x09-\x0D]*", NUMBER)
    return F.regexp_replace(numbered, f"(?<={NUMBER} )(?:{'|'.join(UNITS)})(?![^ \\t\\n\\r])", UNIT)


def _starts(w: Column) -> Column:
    """First words of the windows; a text shorter than a window is one window, an empty one none."""
    return F.when(F.size(w) > 0, F.sequence(F.lit(0), F.greatest(F.size(w) - WINDOW_WORDS, F.lit(0)))).otherwise(
        F.array().cast("array<int>"))


def _window_hash(w: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW_WORDS)])


def _windows_with_values(df: DataFrame, text_col: str, names: bool = True) -> DataFrame:
    """One row per window: ``window`` (hash), ``at`` and ``slots``, the values of its placeholders.

    Without ``names`` names stay as they are, as in a text all in capitals.
    """
    w, v = F.col("_template"), F.col("_clean")
    slots = lambda i: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1)), lambda k: F.when(
            F.get(w, i + k).isin(NAME, NUMBER, UNIT), F.get(v, i + k))), lambda x: x.isNotNull())
    entries = F.transform(_starts(w), lambda i: F.struct(
        _window_hash(w, i).alias("window"), i.alias("at"), slots(i).alias("slots")))
    cleaned = clean(F.col(text_col)) if names else F.replace(clean(F.col(text_col)), F.lit(MARK), F.lit(""))
    keep = [c for c in df.columns if c != text_col]
    return df.withColumn("_template", words(template(cleaned))).withColumn("_clean", words(cleaned)).select(
        *keep, F.inline(entries))


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for every benchmark item that a document holds.

    ``benchmark`` has ``item_id`` and ``text``.  A document holds an item when at
    least 0.8 of the item's distinct five-word template windows occur in it and, where
    most of them line up, the values of placeholders match one to one.  An
    item shorter than a window is found only in an equally short document; null
    and empty texts hold and leak nothing.  Repeated rows count once.
    """
    questions = benchmark.select("item_id", "text").distinct()
    items = materialise(_windows_with_values(questions, "text").union(
        _windows_with_values(questions, "text", names=False)).distinct(), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("n_windows"))
    index = materialise(items.select("window", "item_id", F.col("at").alias("item_at")).distinct(), "benchmark-index")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    w = F.col("w")
    found = (
        rows.select("doc_id", words(template(clean(F.col("text")))).alias("w"))
        .select("doc_id", F.explode(F.transform(_starts(w), lambda i: _window_hash(w, i))).alias("window"))
        .join(index, "window").distinct().groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
        .join(sizes, "item_id").where(F.col("n") >= MIN_SHARE * F.col("n_windows"))
        .select("doc_id", "item_id", (F.col("n") / F.col("n_windows")).alias("share"))
    )
    found = materialise(found, "leak-candidates")

    suspects = rows.join(found.select("doc_id").distinct(), "doc_id")
    theirs = items.select("item_id", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    aligned = (
        _windows_with_values(suspects, "text").join(theirs, "window").join(found, ["doc_id", "item_id"])
        .groupBy("doc_id", "item_id", "share", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("n"), F.flatten(F.collect_set(F.arrays_zip("slots", "item_slots"))).alias("values"))
    )
    distinct = lambda column: F.size(F.array_distinct(column))
    one_to_one = (distinct(F.col("values")) == distinct(F.col("values.slots"))) & (
        distinct(F.col("values")) == distinct(F.col("values.item_slots")))
    return (
        aligned.groupBy("doc_id", "item_id", "share")
        .agg(F.max_by(one_to_one, F.struct("n", one_to_one, "shift")).alias("consistent"))
        .where("consistent").select("doc_id", "item_id", "share")
    )


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus hold which benchmark items."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
