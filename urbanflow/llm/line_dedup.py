"""Removing lines that repeat an earlier line, exactly or up to one changed word.

Lines within one edit of each other become equal when one word is taken out of
each, so lines emit the hashes of all their variants with one word deleted and
meet where variants are equal.  One edit leaves one half of a line untouched;
only lines that share a half with another line emit variants, and only
of their other half.  Each line is compared with the earliest line of every
meeting, never with all of them, and the edit distance is then checked on the
words themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import WORD, read_table, with_own_ids, words
from urbanflow.operators.materialise import materialise

# One changed word in five leaves lines four fifths alike; shorter lines must be equal.
MIN_WORDS_FOR_EDIT = 5
# Running results over long lines are built in stretches of so many words.
STRETCH = 128
_PLACE = "decimal(38,0)"


def _place(doc_id: Column, line: Column) -> Column:
    """One number that orders lines by document, then by line."""
    return (doc_id.cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + line).cast(_PLACE)


def _placed(values: Column) -> Column:
    """A hash of every word with its place; together (by exclusive or) they tell one word list from another."""
    return F.transform(values, lambda word, i: F.xxhash64(i, word))


def _together(hashes: Column, start: Column) -> Column:
    return F.aggregate(hashes, start, lambda total, h: total.bitwiseXOR(h))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(start: Column, changes: Column) -> Column:
    """``start``, and then start changed (by exclusive or) by the first change, the first two, and so on.

    Appending copies an array, so long lists are worked through in stretches.
    """
    run = lambda first, values: F.aggregate(
        values, F.array(first), lambda found, change: F.array_append(found, F.element_at(found, -1).bitwiseXOR(change)))
    stretches = lambda values: F.transform(
        F.sequence(F.lit(1), F.size(values), F.lit(STRETCH)), lambda at: F.slice(values, at, STRETCH))
    joined = lambda parts: _named(
        run(start, F.transform(parts, lambda part: _together(part, F.lit(0).cast("bigint")))),
        lambda starts: F.flatten(F.transform(parts, lambda part, i: F.slice(run(F.get(starts, i), part), 2, STRETCH))))
    long = F.concat(F.array(start), _named(_named(changes, stretches), joined))
    return F.when(F.size(changes) <= STRETCH, run(start, changes)).otherwise(long)


def _deletions(values: Column) -> Column:
    """For each word of a list, the hash that the list has without it.

    Leaving out the next word instead of this one changes a single place, so
    every hash follows from the one before it.
    """
    moved_up = _placed(F.slice(values, 2, F.size(values)))
    changes = F.zip_with(F.slice(_placed(values), 1, F.size(values) - 1), moved_up, lambda a, b: a.bitwiseXOR(b))
    return _named(changes, lambda c: _running(_together(moved_up, F.lit(0).cast("bigint")), c))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two unequal word lists differ by one word replaced, added or left out."""
    longer = F.when(F.size(a) >= F.size(b), a).otherwise(b)
    shorter = F.when(F.size(a) >= F.size(b), b).otherwise(a)
    split = F.array_position(F.zip_with(longer, shorter, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    gap = F.size(longer) - F.size(shorter)
    rest = F.slice(longer, split + 1, F.size(longer))
    return (gap <= 1) & (split > 0) & (rest == F.slice(shorter, split + 1 - gap, F.size(longer)))


def _halves(w: Column) -> Column:
    """Hashes of the halves that a line may share with a line one edit away.

    In this order: the start and the end of half the words rounded down, then
    both rounded up where that differs.
    """
    n = F.size(w)
    shorter, longer = F.floor(n / 2).cast("int"), F.floor((n + 1) / 2).cast("int")
    pair = lambda k: [F.xxhash64(F.lit(True), k, F.slice(w, 1, k)), F.xxhash64(F.lit(False), k, F.slice(w, n - k + 1, k))]
    return F.when(n >= MIN_WORDS_FOR_EDIT, F.when(
        shorter == longer, F.array(*pair(shorter))).otherwise(F.array(*pair(shorter), *pair(longer))))


def _variants(w: Column, half: Column, which: Column) -> Column:
    """Hashes under which a line meets lines one edit away that share the given half.

    ``which`` is the place of the half in :func:`_halves`.  ``role`` tells what
    was deleted: a line with a word deleted and ``longer`` meets a whole
    ``shorter`` line, and ``same`` meets ``same`` with the word deleted at the
    same place.
    """
    n = F.size(w)
    size, head = F.floor((n + F.when(which < 2, 0).otherwise(1)) / 2).cast("int"), which % 2 == 0
    rest = F.when(head, F.slice(w, size + 1, n)).otherwise(F.slice(w, 1, n - size))
    entry = lambda role, *parts: F.struct(F.xxhash64(half, *parts).alias("variant"), F.lit(role).alias("role"))
    deleted = F.flatten(F.transform(_deletions(rest), lambda r, i: F.array(entry("same", n, i, r), entry("longer", n, F.lit(-1), r))))
    whole = F.array(entry("shorter", n + 1, F.lit(-1), _together(_placed(rest), F.lit(0).cast("bigint"))))
    none = F.slice(whole, 1, 0)
    return F.concat(
        F.when(size == F.floor(n / 2), deleted).otherwise(none), F.when(size == F.floor((n + 1) / 2), whole).otherwise(none))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``removed``, the numbers (from 0) of its lines that repeat an earlier line.

    A line repeats an earlier one when their words are equal or, from five words
    on, one word was replaced, added or left out.  Lines are judged on
    the input, in the order of document id and line; lines without words never
    count.  Documents without repeated lines have no row.  Ids must be unique whole numbers.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.split(F.col(text_col), "\n").alias("text_lines"))
    lines = materialise(
        texts.select("doc_id", F.posexplode("text_lines").alias("line", "text")).where(F.col("text").rlike(WORD))
        .select("doc_id", "line", words(F.col("text")).alias("w"))
        .select("doc_id", "line", F.xxhash64("w").alias("content"), _halves(F.col("w")).alias("halves")), "lines")
    place = _place(F.col("doc_id"), F.col("line"))
    first = lines.groupBy("content").agg(F.min(place).alias("place"))

    # The first of equal lines stands for all; keep the halves it shares with another line.
    halves = (
        lines.where(F.col("halves").isNotNull()).withColumn("at", place).join(first, "content").where(F.col("at") == F.col("place"))
        .select("doc_id", "line", F.posexplode("halves").alias("which", "half"))
    )
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    wanted = halves.join(shared, "half").groupBy("doc_id").agg(F.collect_list(F.struct("line", "half", "which")).alias("wanted"))
    candidates = materialise(
        wanted.join(texts, "doc_id").select("doc_id", "text_lines", F.inline("wanted"))
        .select(_place(F.col("doc_id"), F.col("line")).alias("place"), words(F.get("text_lines", F.col("line"))).alias("w"),
                "half", "which"), "candidate-lines")

    variants = materialise(candidates.select(
        "place", F.inline(_variants(F.col("w"), F.col("half"), F.col("which")))), "line-variants")
    earliest = variants.groupBy("variant").agg(
        F.min(F.when(F.col("role") != "longer", F.col("place"))).alias("for_longer"),
        F.min(F.when(F.col("role") != "shorter", F.col("place"))).alias("for_others"),
        F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = (
        variants.join(earliest, "variant")
        .select("place", F.when(F.col("role") == "longer", F.col("for_longer")).otherwise(F.col("for_others")).alias("earlier"))
        .where(F.col("earlier") < F.col("place")).distinct()
    )
    content = candidates.select("place", "w").dropDuplicates(["place"])
    changed = (
        pairs.join(content, "place").join(content.select(F.col("place").alias("earlier"), F.col("w").alias("v")), "earlier")
        .where(one_edit_apart(F.col("w"), F.col("v"))).select("place").distinct().withColumn("changed", F.lit(True))
    )
    judged = first.join(changed, "place", "left")
    return (
        lines.select("doc_id", "line", "content").join(judged, "content")
        .where(F.col("changed").isNotNull() | (F.col("place") < place))
        .groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that :func:`repeated_lines` finds.

    Adds ``n_lines`` and ``n_removed``; other columns stay as they are.  A null
    text stays null.  Ids are whole numbers; rows that share an id, or have none, count
    as documents of their own in the order of their texts.
    """
    docs = with_own_ids(docs.drop("n_lines", "n_removed"), id_col, text_col, "_own")
    removed = repeated_lines(docs, "_own", text_col).select(F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"))
    lines = F.col("_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    text = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    joined = docs.join(removed, F.col("_own") == F.col("_id"), "left")
    return joined.withColumn("_lines", F.split(F.col(text_col), "\n")).withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_removed": F.coalesce(F.size("_removed"), F.lit(0)), text_col: text,
    }).drop("_own", "_id", "_removed", "_lines")


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The texts of the corpus without lines that repeat earlier ones."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
