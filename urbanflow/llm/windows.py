"""Finding fixed-length windows that occur more than once in a corpus.

A window is a run of ``length`` units (bytes or words) of one document.  Its
anchor is the shorter run inside it with the smallest hash, so equal windows
have equal anchors, and consecutive windows mostly share one.  The search has
three steps:

1. every anchor is counted; anchors that occur once rule out all their windows;
2. windows with a repeated anchor travel, packed with their neighbours, to the
   bucket of that anchor;
3. buckets compare whole windows and report the runs to remove.

Only step 2 moves text, and only text near repeats.  The windows of a very
frequent anchor travel one by one, each to a bucket of its own: only equal windows
meet there, however often their surroundings differ.  Equal packages of one block
are merged before they travel, so such a bucket gets one row from each block at
most, or from each repeat inside one document where only other documents count.
A bucket's rows come in the order of documents, so a task keeps the first of equal
packages only, and its memory does not grow with the copies.

Hashes only decide which windows meet; whether they are equal is read off their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.text import shuffle_partitions

BLOCK_BYTES = 1 << 20
BUCKET_BYTES = 1 << 21
# The windows of anchors that occur more often than this travel one by one.
FREQUENT = 20_000
# The part of a hash that serves as anchor and bucket number.  Different runs with one number only
# meet in a bucket, where whole windows are compared; short numbers make the shuffles smaller.
NUMBER_BITS = np.uint64((1 << 48) - 1)

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LOW_HALF = np.uint64(0xFFFFFFFF)
BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits; one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the values weighted by position, and the factors that take the weight of a position back."""
    n = 1 << max(20, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(n, BASE)[:len(values)], out=sums[1:])
    return sums, _powers(n, INVERSE)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]`` that depends on its content and order only."""
    sums, back = _prefix_sums(values)
    return scramble((sums[ends] - sums[starts]) * back[starts])


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` values from each position on."""
    n = max(0, len(values) - size + 1)
    sums, back = _prefix_sums(values)
    return scramble((sums[size:size + n] - sums[:n]) * back[:n])


def _in_document(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Keys that also tell the documents of a block apart."""
    return keys + doc.astype(np.uint64) * np.uint64(INVERSE)


@dataclass
class Units:
    """Documents side by side as units with a hash value each.

    ``bounds`` are the documents' first units (and the total at the end);
    ``data[left[i]:right[i]]`` are the bytes of unit i.
    """

    values: np.ndarray
    bounds: np.ndarray
    data: bytes
    left: np.ndarray
    right: np.ndarray


def as_bytes(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Each byte is a unit."""
    at = np.arange(len(data))
    return Units(BYTE_VALUES[data], offsets, data.tobytes(), at, at + 1)


def as_words(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Each run of bytes other than ASCII white space is a unit; words are kept one space apart."""
    inside = ~IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | np.r_[True, ~inside[:-1]]))
    ends = np.flatnonzero(inside & (first[1:] | np.r_[~inside[1:], True])) + 1
    values = range_hashes(BYTE_VALUES[data], starts, ends)
    bounds = np.searchsorted(starts, offsets)
    # Copy the words into a text in which each is followed by one space.
    sizes = ends - starts + 1
    right = np.cumsum(sizes) - 1
    left = right - sizes + 1
    packed = np.full(int(sizes.sum()), 32, np.uint8)
    target = np.zeros(len(packed) + 1, np.int32)
    np.add.at(target, left, 1)
    np.add.at(target, right, -1)
    packed[np.cumsum(target[:-1]) > 0] = data[inside]
    return Units(values, bounds, packed.tobytes(), left, right)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A text column in blocks of whole documents: first and last row, UTF-8 bytes and offsets.

    A document longer than a block is a block of its own.  Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield row, last, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


@dataclass(frozen=True)
class WindowSearch:
    """What windows are made of, and how buckets tell which of them to remove.

    ``anchor`` is the length of an anchor.  With ``across`` only repeats from
    another document count.
    """

    units: Callable[[np.ndarray, np.ndarray], Units]
    length: int
    anchor: int
    across: bool
    judge: Callable[[list[bytes], np.ndarray], np.ndarray]

    def packages(self, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Consecutive windows with one anchor: document, first window, their number, anchor position and anchor."""
        width = self.length - self.anchor + 1
        hashes = run_hashes(units.values, self.anchor)
        if len(hashes) < width:
            return *(np.zeros(0, np.int64),) * 4, np.zeros(0, np.uint64)
        best = (hashes & ~LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < width:  # smallest of `covered` neighbours -> of up to twice as many
            step = min(covered, width - covered)
            best = np.minimum(best[:-step], best[step:])
            covered += step
        anchors = (best & LOW_HALF).astype(np.int64)
        # Windows that reach over the end of their document do not count.
        valid = np.zeros(len(anchors) + 1, np.int32)
        ends = np.maximum(units.bounds[1:] - self.length + 1, units.bounds[:-1])
        np.add.at(valid, np.minimum(units.bounds[:-1], len(anchors)), 1)
        np.add.at(valid, np.minimum(ends, len(anchors)), -1)
        valid = np.cumsum(valid[:-1]) > 0
        change = np.r_[True, anchors[1:] != anchors[:-1]]
        first = np.flatnonzero(valid & (change | np.r_[True, ~valid[:-1]]))
        last = np.flatnonzero(valid & np.r_[change[1:] | ~valid[1:], True])
        at = anchors[first]
        return np.searchsorted(units.bounds, first, "right") - 1, first, last - first + 1, at, hashes[at] & NUMBER_BITS

    def anchor_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``doc_id``, ``anchor`` and ``n``: how many packages of a document have an anchor."""
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch.column(1)):
                units = self.units(data, offsets)
                doc, _, _, _, keys = self.packages(units)
                _, one, n = np.unique(_in_document(keys, doc), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc[one] + row)), pa.array(keys[one].view(np.int64)), pa.array(n)],
                    ["doc_id", "anchor", "n"])

    def package_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The packages whose anchor is listed for their document; without text where the verdict is clear."""
        names = ["bucket", "doc_id", "first", "windows", "packed"]
        for batch in batches:
            batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column(2)), 0), 0))
            for row, last, data, offsets in text_blocks(batch.column(1)):
                units = self.units(data, offsets)
                doc, first, count, at, key = self.packages(units)
                listed = batch.column(2)[row:last]
                owner = np.repeat(np.arange(last - row), np.asarray(pc.list_value_length(listed)))
                flat = np.asarray(listed.flatten())
                frequent = flat < 0
                wanted = np.where(frequent, ~flat, flat).view(np.uint64)
                keep = np.isin(_in_document(key, doc), _in_document(wanted, owner))
                doc, first, count, at, key = (x[keep] for x in (doc, first, count, at, key))
                often = np.isin(key, wanted[frequent])
                # Cut the packages of frequent anchors into their windows, each with its hash as bucket.
                parts = np.where(often, count, 1)
                owner = np.repeat(np.arange(len(first)), parts)
                first = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
                doc, count, key, single = doc[owner], np.where(often, 1, count)[owner], key[owner], often[owner]
                if single.any():
                    key[single] = run_hashes(units.values, self.length)[first[single]] & NUMBER_BITS
                ids = np.asarray(batch.column(0))[doc + row]
                left, right = units.left[first], units.right[first + count + self.length - 2]
                packed = np.full(len(first), None, object)
                order = np.argsort(ids, kind="stable")
                texts = (units.data[a:b] for a, b in zip(left[order].tolist(), right[order].tolist()))
                for i, text in zip(order.tolist(), self.first_copies(texts, ids[order])):
                    packed[i] = text
                # Join neighbours whose verdict is clear to one row; any bucket will do for them.
                clear = np.equal(packed, None).astype(bool)
                joined = clear[1:] & clear[:-1] & (doc[1:] == doc[:-1]) & (first[1:] == first[:-1] + count[:-1])
                head = np.flatnonzero(np.r_[True, ~joined][:len(first)])
                if len(head):
                    count = np.add.reduceat(count, head)
                bucket = np.where(clear, ids, key.view(np.int64))[head]
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket), pa.array(ids[head]), pa.array((first - units.bounds[doc])[head]), pa.array(count),
                    pa.array(packed[head].tolist(), pa.binary())], names)

    def first_copies(self, packed: Iterable[bytes | None], ids: np.ndarray) -> Iterator[bytes | None]:
        """The packages, which come in the order of documents, without the text of those that repeat an earlier one.

        All windows of such a package repeat earlier ones.
        """
        seen: dict[bytes, int] = {}
        for i, text in enumerate(packed):
            known = i if text is None else seen.setdefault(text, i)
            yield text if known == i or self.across and ids[known] == ids[i] else None

    def removed_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``doc_id``, ``first`` and ``last`` unit (exclusive) of the runs to remove.

        Rows come sorted by bucket, document and first unit; as many whole buckets
        are judged at once as fit the block size.  A larger bucket is thinned while it
        is read.
        """
        waiting: list[pa.RecordBatch] = []
        size, limit = 0, BUCKET_BYTES
        for batch in batches:
            if not len(batch):
                continue
            if size + batch.nbytes > limit:
                buckets = np.asarray(batch.column(0))
                cut = int(np.searchsorted(buckets, buckets[-1]))
                if cut or waiting and buckets[0] != waiting[-1].column(0)[-1].as_py():
                    yield from self.judged([*waiting, batch[:cut]])
                    waiting, limit, batch = [], BUCKET_BYTES, batch[cut:]
                elif waiting:
                    rest, repeats = self.thinned(waiting)
                    yield repeats
                    waiting = [rest]
                    limit = max(BUCKET_BYTES, 2 * rest.nbytes)
                size = sum(b.nbytes for b in waiting)
            waiting.append(batch)
            size += batch.nbytes
        yield from self.judged(waiting)

    def thinned(self, waiting: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Rows without those that repeat an earlier package, and the runs of the latter."""
        rows = pa.concat_batches(waiting)
        ids, first, count = (np.asarray(rows.column(i)) for i in (1, 2, 3))
        order = np.lexsort((first, ids))
        packed = rows.column(4).to_pylist()
        gone = np.zeros(len(rows), bool)
        gone[order] = [p is None for p in self.first_copies((packed[i] for i in order.tolist()), ids[order])]
        return rows.filter(pa.array(~gone)), _runs(ids[gone], first[gone], (first + count + self.length - 1)[gone])

    def judged(self, waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs to remove from some whole buckets."""
        if not sum(map(len, waiting)):
            return
        rows, repeats = self.thinned(waiting)
        yield repeats
        if not len(rows):
            return
        ids, first, count = (np.asarray(rows.column(i)) for i in (1, 2, 3))
        order = np.lexsort((first, ids))
        packed = rows.column(4).to_pylist()
        # `gone` marks windows in the order of the packages; join neighbours of a package to runs.
        gone = self.judge([packed[i] for i in order.tolist()], ids[order])
        owner = np.repeat(np.arange(len(order)), count[order])
        place = np.arange(len(gone)) - np.repeat(np.cumsum(count[order]) - count[order], count[order])
        edge = np.r_[True, owner[1:] != owner[:-1]]
        start = np.flatnonzero(gone & (edge | np.r_[True, ~gone[:-1]]))
        end = np.flatnonzero(gone & np.r_[edge[1:] | ~gone[1:], True])
        at = order[owner[start]]
        yield _runs(ids[at], first[at] + place[start], first[at] + place[end] + self.length)


def _runs(ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, first, last)], ["doc_id", "first", "last"])


def repeated_runs(docs: DataFrame, search: WindowSearch) -> DataFrame:
    """``doc_id`` and ``runs``, the unit ranges of each document that repeat an earlier window.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``.
    """
    anchors = docs.mapInArrow(search.anchor_rows, "doc_id bigint, anchor bigint, n bigint")
    # A document has one row for each of its anchors.
    times = F.count(F.lit(1)) if search.across else F.sum("n")
    repeated = anchors.groupBy("anchor").agg(times.alias("n")).where("n > 1")
    listed = (
        anchors.drop("n").join(repeated, "anchor")
        # Frequent anchors are listed with their bits inverted, which makes them negative.
        .withColumn("anchor", F.when(F.col("n") > FREQUENT, F.bitwise_not("anchor")).otherwise(F.col("anchor")))
        .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    )
    packages = docs.join(listed, "doc_id", "left").select("doc_id", "text", "anchors").mapInArrow(
        search.package_rows, "bucket bigint, doc_id bigint, first bigint, windows bigint, packed binary")
    runs = (
        packages.repartition(shuffle_partitions(docs), "bucket").sortWithinPartitions("bucket", "doc_id", "first")
        .mapInArrow(search.removed_runs, "doc_id bigint, first bigint, last bigint")
    )
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def merged(runs: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching runs joined: their starts and ends, ascending."""
    if not runs.is_valid or not len(runs.values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = (np.asarray(runs.values.field(i)) for i in (0, 1))
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.r_[True, first[1:] > reach[:-1]]
    return first[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(new) - 1]]
