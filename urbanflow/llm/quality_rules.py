"""Rule-based quality filter whose cutoffs are certified on labelled documents.

Each rule compares one measure of a text with a cutoff.  Cutoffs are chosen per
stratum (language) on labelled documents that no rule was fitted to before: a
cutoff is allowed when an exact binomial test shows, at the given confidence,
that it rejects at most a given share of good documents.  The confidence is
split over all rules and strata tested (Bonferroni); within a rule cutoffs are
tried from lenient to strict and stop at the first failure, which needs no
further correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import read_table, words
from urbanflow.operators.materialise import materialise

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of good documents all rules together may reject in a stratum, and the
# probability that this holds for every stratum.
FALSE_REJECTION = 0.10
CONFIDENCE = 0.95

# Rules: measure -> cutoffs from lenient to strict; a document above the cutoff is rejected.
CUTOFFS = {
    "symbol_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05),
    "repeat_share": (0.45, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05),
    "copied_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "capital_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15),
    "word_length": (40.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0),
}
POSITION_BITS = 28


def _repeated_positions(keys: Column, positions: Column) -> Column:
    """Of parallel arrays, the positions whose key occurs more than once, in ascending order.

    Key and position share one 64-bit number, so that a plain numeric sort
    brings equal keys together.
    """
    low = (1 << POSITION_BITS) - 1
    packed = F.sort_array(F.zip_with(keys, positions, lambda k, p: k.bitwiseAND(~low).bitwiseOR(p.cast("bigint"))))
    same = lambda a, b: F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)
    s = F.col("_packed")
    return packed, F.transform(
        F.filter(s, lambda x, i: F.coalesce(same(x, F.get(s, i - 1)), F.lit(False)) | F.coalesce(same(x, F.get(s, i + 1)), F.lit(False))),
        lambda x: x.bitwiseAND(F.lit(low)).cast("int"))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts over each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words`` (words inside a three-word sequence that occurs
    more than once) and ``n_capitals``.  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    w, low = F.col("_w"), F.lit(0)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    starts = F.when(F.size(w) >= 3, F.sequence(low, F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    triple = lambda i, order: F.xxhash64(*[F.get(w, i + k) for k in order])

    first_keys = F.transform(starts, lambda i: triple(i, (0, 1, 2)))
    packed, repeated = _repeated_positions(first_keys, starts)
    out = docs.withColumn("_w", words(F.col(text_col))).withColumn("_packed", packed).withColumn("_at", repeated)
    # Only part of the hash fits beside a position; a second, independent hash of
    # the few positions left settles which sequences really repeat.
    packed, repeated = _repeated_positions(F.transform("_at", lambda i: triple(i, (2, 0, 1))), F.col("_at"))
    out = out.withColumn("_packed", packed).withColumn("_at", F.sort_array(repeated))
    at = F.col("_at")
    covered = F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))), low, lambda a, b: a + b)
    return out.withColumns({
        "n_words": F.size(w).cast("bigint"),
        "word_chars": F.length(F.array_join(w, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("bigint"),
        "_lines": lines,
        "n_repeat_words": covered.cast("bigint"),
    }).withColumns({
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
    }).drop("_w", "_packed", "_at", "_lines")


def _shares() -> dict[str, Column]:
    """The measures that rules compare with their cutoffs; 0 where a text has no words."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "copied_line_share": share("n_dup_lines", "n_lines"),
        "capital_share": share("n_capitals", "word_chars"),
        "word_length": share("word_chars", "n_words"),
    }


def allowed_rejections(n: Column, rate: float, risk: Column) -> Column:
    """The most rejections among ``n`` good documents that still prove a rate below ``rate``.

    That is the largest k with P(Binomial(n, rate) <= k) <= ``risk``, summed
    exactly term by term in logarithms; -1 when not even 0 rejections prove it.
    """
    odds = math.log(rate) - math.log1p(-rate)
    first = n * math.log1p(-rate)
    start = F.struct(first.alias("term"), F.exp(first).alias("total"), F.lit(-1).cast("bigint").alias("k"))

    def step(state: Column, k: Column) -> Column:
        """``total`` covers 0..k; go on to k + 1 while the total stays within the risk."""
        term = state["term"] + F.log((n - k) / (k + 1)) + odds
        fits = (state["total"] <= risk) & (state["k"] == k - 1)
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"),
                        F.when(fits, k).otherwise(state["k"]).alias("k"))

    # The probability at the expected number of rejections is about a half, far above any risk.
    candidates = F.sequence(F.lit(0).cast("bigint"), F.floor(n * rate))
    return F.aggregate(candidates, start, step)["k"]


def certified_cutoffs(labelled: DataFrame, false_rejection: float = FALSE_REJECTION,
                      confidence: float = CONFIDENCE) -> DataFrame:
    """One row per stratum with a cutoff per rule, null where none helps.

    ``labelled`` has ``stratum``, ``good`` (boolean) and the measures.  Among the
    certified cutoffs the one that removes most bad documents net of good ones
    is taken, the more lenient at a tie.  Rows with a null stratum are a stratum
    of their own.
    """
    rate = false_rejection / len(CUTOFFS)
    above = lambda m, c, good: F.count_if((F.col(m) > c) & (F.col("good") == good))
    counts = labelled.where(F.col("good").isNotNull()).groupBy("stratum").agg(
        F.count_if("good").alias("n_good"),
        *[F.struct(above(m, c, True).alias("good"), above(m, c, False).alias("bad")).alias(f"{m}_{i}")
          for m, cutoffs in CUTOFFS.items() for i, c in enumerate(cutoffs)])
    tests = counts.agg(F.count(F.lit(1)).alias("n_strata"))
    risk = F.lit(1 - confidence) / (F.col("n_strata") * len(CUTOFFS))
    tested = counts.crossJoin(F.broadcast(tests)).withColumn("most", allowed_rejections(F.col("n_good"), rate, risk))
    best = {}
    for m, cutoffs in CUTOFFS.items():
        options = F.array(*[F.struct(
            (F.col(f"{m}_{i}.bad") - F.col(f"{m}_{i}.good")).alias("net"), F.lit(-i).alias("lenient"), F.lit(c).alias("cutoff"),
            (F.col(f"{m}_{i}.good") <= F.col("most")).alias("ok")) for i, c in enumerate(cutoffs)])
        best[m] = F.array_max(F.filter(options, lambda o: o["ok"] & (o["net"] > 0)))["cutoff"].alias(m)
    return tested.select("stratum", "n_good", "most", *best.values())


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang") -> DataFrame:
    """``doc_id``, the counts of :func:`text_measures`, ``base_failed`` and ``kept`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  ``base_failed``
    marks texts under 50 words and texts with over half their words in repeated
    sequences; they are not kept.  Others are kept unless a certified rule of
    their stratum rejects them.  In a stratum with too few labels to certify
    anything only the base rules apply, as cutoffs of other strata say nothing about
    its good documents.  Repeated rows are judged alike.
    """
    measured = materialise(
        text_measures(docs.select(F.col(id_col).alias("doc_id"), F.col(stratum_col).alias("stratum"), F.col(text_col).alias("text")))
        .drop("text").withColumns(_shares()), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    good = labels.select(F.col("doc_id").alias("_label_id"), (F.col("quality") == 1).alias("good"))
    # The certified rules see only what the base rules leave to them.
    held_out = measured.where(~failed).join(good, F.col("doc_id") == F.col("_label_id")).drop("_label_id")
    cutoffs = materialise(certified_cutoffs(held_out), "cutoffs")
    own = cutoffs.select(F.col("stratum").alias("_s"), F.struct(*CUTOFFS).alias("_c"))
    judged = measured.join(own, F.col("stratum").eqNullSafe(F.col("_s")), "left")
    rejected = F.lit(False)
    for m in CUTOFFS:
        rejected = rejected | F.coalesce(F.col(m) > F.col(f"_c.{m}"), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"), *CUTOFFS)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document of the corpus."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
