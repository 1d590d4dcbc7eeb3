"""Removing passages that repeat across documents, by partitioned word windows.

Consecutive windows whose smallest word run is the same travel as one packed
string to the bucket of that run (see :mod:`windows`), where sorting brings
equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import by_own_id, read_table
from urbanflow.llm.windows import WindowSearch, as_words, merged, repeated_runs, run_hashes, text_blocks

WINDOW_WORDS = 13
ANCHOR_WORDS = 5


def windows_of_earlier_documents(texts: list[bytes], ids: np.ndarray, length: int) -> np.ndarray:
    """For every window of each text in turn, whether a document with a smaller id has an equal one.

    ``texts`` come in the order of ``ids``.  Windows are sorted by a hash, and
    those with one hash are compared word by word with the first of them; the ones
    that differ from it are compared again among themselves.
    """
    units = as_words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    n_words = len(units.values)
    # One space follows each word, so a word ends where the next one begins.
    borders = np.r_[units.left, len(units.data)].astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n_words, [None, pa.py_buffer(borders), pa.py_buffer(units.data)])
    numbers = np.asarray(words.dictionary_encode().indices)
    n_windows = np.maximum(np.diff(units.bounds) - length + 1, 0)
    owner = np.repeat(ids, n_windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + np.repeat(units.bounds[:-1], n_windows)
    hashes = run_hashes(units.values, length)[at]
    again = np.zeros(len(owner), bool)
    rest = np.arange(len(owner))
    while len(rest):
        order = rest[np.argsort(hashes[rest], kind="stable")]
        new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
        first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        equal = np.ones(len(order), bool)
        for step in range(length):
            equal &= numbers[at[order] + step] == numbers[at[first] + step]
        again[order] = equal & (owner[first] != owner[order])
        rest = np.sort(order[~equal])
    return again


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last_row, data, offsets in text_blocks(batch.column(1)):
            units = as_words(data, offsets)
            n_words = np.diff(units.bounds)
            removed, kept = [], []
            for i in range(last_row - row):
                first, last = merged(batch.column(2)[row + i])
                removed.append(int((last - first).sum()))
                low, high = units.bounds[i], units.bounds[i + 1]
                edges = [low, *(np.stack([first, last], 1).ravel() + low).tolist(), high]
                kept.append(b" ".join(
                    units.data[units.left[a]:units.right[b - 1]] for a, b in zip(edges[::2], edges[1::2]) if b > a))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:last_row], pa.array(n_words), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed`` and ``kept`` (words joined by one space) of every document.

    Removes each word covered by a run of ``length`` words that also occurs in a
    document with a smaller id.  Repeats are judged on the input.  Words
    are runs of characters other than ASCII white space.  Ids are whole numbers; rows that
    share an id, or have none, count as documents of their own in the order of their texts.
    A null text has no words, and texts shorter than ``length`` are kept.
    """
    search = WindowSearch(as_words, length, ANCHOR_WORDS, True,
                          lambda texts, ids: windows_of_earlier_documents(texts, ids, length))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return by_own_id(rows, lambda own: own.join(repeated_runs(own, search), "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _kept, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of earlier documents leaves of every document of the corpus."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
