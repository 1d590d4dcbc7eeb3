"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is the majority of that bit over the hashes of a document's
word shingles.  Two fingerprints within ``distance`` bits of each other have a
common neighbour within half that distance, so every distinct fingerprint is
sent to all its neighbours within half the distance and fingerprints that meet
there are linked.  For an even distance all that meet are close enough; each is
linked to the smallest of them, never to all others, which keeps a crowded
neighbourhood linear in its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.components import connected_components
from urbanflow.llm.text import read_table, words
from urbanflow.operators.materialise import materialise

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCK_HASHES = 1 << 17


def majority_bits(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit majority of each run ``hashes[start:end]``; zero for an empty run.

    A bit is set when it is set in more than half of the run.
    """
    out = np.zeros(len(starts), np.uint64)
    full = np.flatnonzero(ends > starts)
    first = 0
    while first < len(full):
        last = max(first + 1, int(np.searchsorted(ends[full], starts[full[first]] + BLOCK_HASHES, "right")))
        rows = full[first:last]
        low = starts[rows[0]]
        ones = np.zeros((len(rows), 64), np.int64)
        if len(rows) == 1:  # one long document: count it piece by piece
            for at in range(low, ends[rows[0]], BLOCK_HASHES):
                piece = hashes[at:min(at + BLOCK_HASHES, ends[rows[0]])]
                ones[0] += np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        else:
            bits = np.unpackbits(hashes[low:ends[rows[-1]]].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones[:] = np.add.reduceat(bits, starts[rows] - low, axis=0, dtype=np.int32)
        wins = 2 * ones > (ends[rows] - starts[rows])[:, None]
        out[rows] = np.packbits(wins, axis=1, bitorder="little").view(np.uint64)[:, 0]
        first = last
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(1)
        offsets = np.asarray(column.offsets).astype(np.int64)
        hashes = np.ascontiguousarray(np.asarray(column.values), dtype=np.int64)
        prints = majority_bits(hashes, offsets[:-1], offsets[1:])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the SimHash of each whole text as a signed 64-bit number.

    A-Z are lower-cased.  Every shingle counts as often as it occurs; a text
    with fewer words than a shingle is one shingle, and a text without words
    (or null) has fingerprint 0.
    """
    w = F.col("w")
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0))),
        lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(w, i + k) for k in range(shingle)])),
    )
    listed = docs.select(
        F.col(id_col).alias("doc_id"), words(F.translate(F.col(text_col), ASCII_UPPER, ASCII_UPPER.lower())).alias("w")
    ).select("doc_id", F.when(F.size(w) > 0, grams).otherwise(F.array().cast("array<bigint>")).alias("h"))
    id_type = listed.schema["doc_id"].dataType.simpleString()
    return listed.mapInArrow(_fingerprint_batches, f"doc_id {id_type}, bits bigint")


def _ball(radius: int) -> list[int]:
    """All masks of at most ``radius`` set bits out of 64, as signed numbers."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints ``bits`` within ``distance`` of each other.

    Each fingerprint emits its neighbours within half the distance.  With an odd
    distance the wider half-ball meets the narrower one, and only a meeting
    with a member of the narrower one links.
    """
    near, far = distance // 2, (distance + 1) // 2
    masks = [(m, int(m).bit_count() if m >= 0 else int(m + (1 << 64)).bit_count()) for m in _ball(far)]
    ball = F.array(*[F.struct(F.lit(m).cast("bigint").alias("m"), F.lit(n <= near).alias("inner")) for m, n in masks])
    met = distinct.select("bits", F.explode(ball).alias("v")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("v.m")).alias("spot"), F.col("v.inner").alias("inner"))
    hub = met.groupBy("spot").agg(F.min(F.when(F.col("inner"), F.col("bits"))).alias("hub"), F.count(F.lit(1)).alias("n"))
    # Spark takes the neighbours for as few as the fingerprints they come from, and would broadcast them.
    return (
        met.join(hub.where((F.col("n") > 1) & F.col("hub").isNotNull()).drop("n").hint("merge"), "spot")
        .where(F.col("bits") != F.col("hub"))
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("hub"))) <= distance)
        .select(F.col("bits").alias("a"), F.col("hub").alias("b")).distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every document.

    Documents are in one component when a chain of fingerprints, each within
    ``distance`` bits of the next, joins them; its id is the smallest document
    id in it.  Texts without words share fingerprint 0 and so one component.
    Rows that repeat a document id are kept and judged alike.  An empty table
    gives no rows.
    """
    prints = materialise(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = materialise(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct, distance), "a", "b")
    rooted = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id")


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
