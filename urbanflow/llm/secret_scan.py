"""Finding credentials in whole texts.

One pass of an Aho-Corasick automaton over a text finds every place where a
credential could begin.  A regular expression is tried only there, anchored at
the hit.  Tokens that carry a checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import read_table

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
SPANS = "array<struct<kind: string, start: int, end: int>>"


def checksum_holds(match: re.Match) -> bool:
    """Whether a token ends in the CRC-32 of its random part, as six base-62 digits."""
    body, digits = match[1], match[2]
    value = 0
    for digit in digits:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def longer_than(group: int, size: int) -> Callable[[re.Match], bool]:
    return lambda match: len(match[group]) >= size


# Per kind of credential: the lower-case keywords that begin it, its pattern, and the check of a match.
# A run of hexadecimal digits begins with one of all groups of four.
KINDS: dict[str, tuple[list[str], str, Callable[[re.Match], bool]]] = {
    "assign": (
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", longer_than(1, 8)),
    "access": (["akia"], r"AKIA[A-Z0-9]+", longer_than(0, 16)),
    "hex": (["".join(digits) for digits in product("0123456789abcdef", repeat=4)], r"[0-9a-f]+", longer_than(0, 32)),
    "github": (
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", checksum_holds),
    "npm": (["npm_"], r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", checksum_holds),
}
# The kinds found by their pattern and length alone.
PLAIN_KINDS = ("assign", "access", "hex")


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """All keywords, each with its length and the place of its kind in ``KINDS``."""
    found = ahocorasick.Automaton()
    for place, (keywords, _, _) in enumerate(KINDS.values()):
        for keyword in keywords:
            found.add_word(keyword, (len(keyword), place))
    found.make_automaton()
    return found


PATTERNS = [re.compile(pattern, re.ASCII) for _, pattern, _ in KINDS.values()]
CHECKS = [check for _, _, check in KINDS.values()]
NAMES = list(KINDS)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the credentials in a text, in order; ends are exclusive.

    Matches of one kind do not overlap, and the leftmost come first.
    """
    # Only A to Z change, so characters keep their places.
    lowered = text.encode().lower().decode()
    done = [0] * len(NAMES)
    spans = []
    for last, (size, kind) in automaton().iter(lowered):
        start = last - size + 1
        if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if CHECKS[kind](match):
                spans.append((start, kind, match.end()))
    return sorted(spans)


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text column of each batch by its credentials."""
    for batch in batches:
        found = [
            [{"kind": NAMES[kind], "start": start, "end": end} for start, kind, end in secret_spans(text)] if text else []
            for text in batch.column(1).to_pylist()]
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kinds)], ["doc_id", "secrets"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: kind, start and end (exclusive) in characters.

    A document without credentials, with an empty or with a null text has an
    empty list.  Repeated rows are each reported; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, secrets {SPANS}")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every credential in ``text`` replaced by ``mask``; ids must be unique."""
    def cut(state: Column, span: Column) -> Column:
        # Credentials of different kinds may overlap; they are masked together.
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["text"], between, F.lit(mask)).alias("text"))).otherwise(F.struct(
                F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text")))

    found = find_secrets(docs).where(F.size("secrets") > 0).withColumnsRenamed({"doc_id": "_id", "secrets": "_secrets"})
    masked = F.aggregate(
        "_secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
        lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    return docs.join(found, docs["doc_id"] == found["_id"], "left").withColumn(
        "text", F.when(F.col("_id").isNull(), F.col("text")).otherwise(masked)).drop("_id", "_secrets")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials of each plain kind every document holds, and where all credentials stand."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    spans = F.col("secrets")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in PLAIN_KINDS],
        F.sha2(listed(of_kinds(*PLAIN_KINDS)), 256).alias("base_sha256"), listed(spans).alias("spans"))
