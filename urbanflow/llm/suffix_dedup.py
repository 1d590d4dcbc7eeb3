"""Removing repeated byte strings of a corpus by sorting suffixes.

Suffixes are sorted up to the window length by bucket-pointer refinement:
equal first bytes form a bucket; a suffix's next, twice as long prefix is known
from its bucket and the bucket of the suffix that starts where the first
prefix ends.  New buckets are reused at once by the next round, and suffixes
alone in their bucket take no further part.  Only suffixes near a repeat are
sorted at all, bucket by bucket on the executors (see :mod:`windows`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import by_own_id, read_table
from urbanflow.llm.windows import WindowSearch, as_bytes, merged, repeated_runs

WINDOW_BYTES = 100
ANCHOR_BYTES = 28
FIRST_BYTES = 8


def repeated_windows(texts: list[bytes], length: int) -> np.ndarray:
    """For every window of each text in turn, whether an equal one starts earlier in the list."""
    data = np.frombuffer(b"".join(texts) + bytes(FIRST_BYTES), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(ends[-1])  # bytes left in the own text
    starts = np.lib.stride_tricks.sliding_window_view(data, FIRST_BYTES)[:ends[-1]]
    live = np.flatnonzero(room >= FIRST_BYTES)
    key = np.ascontiguousarray(starts[live]).view(np.uint64)[:, 0]
    bucket = np.zeros(len(room), np.uint64)
    covered, used = FIRST_BYTES, np.uint64(0)
    while True:
        _, own, n = np.unique(key, return_inverse=True, return_counts=True)
        bucket[live] = own.astype(np.uint64) + used
        used += np.uint64(len(n))
        if covered == length:
            break
        step = min(covered, length - covered)
        live = live[(n[own] > 1) & (room[live] >= covered + step)]
        key = (bucket[live] << np.uint64(32)) | bucket[live + step]
        covered += step
    windows = np.flatnonzero(room >= length)
    again = np.zeros(len(room), bool)
    if len(live):
        _, first, own = np.unique(bucket[live], return_index=True, return_inverse=True)
        again[live] = first[own] != np.arange(len(live))
    return again[windows]


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            first, last = merged(runs)
            edges = [0, *np.stack([first, last], 1).ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(first), kept))
        columns = list(zip(*rows)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and ``kept`` (bytes) of every document.

    Removes each byte covered by a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id, or before it in the same
    document.  Repeats are judged on the input.  Ids are whole numbers; rows that share an id,
    or have none, count as documents of their own in the order of their texts.  A null text is
    empty, and texts shorter than ``length`` are kept as they are.  ``kept`` can
    begin or end inside a character.
    """
    search = WindowSearch(as_bytes, length, ANCHOR_BYTES, False, lambda texts, _: repeated_windows(texts, length))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return by_own_id(rows, lambda own: own.join(repeated_runs(own, search), "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every document of the corpus."""
    kept = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
