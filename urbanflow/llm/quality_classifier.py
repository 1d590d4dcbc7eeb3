"""Document quality by the votes of similar labelled documents.

A text is described by how often each pair of neighbouring character classes
and each kind of word repetition occurs in it.  A singular value decomposition
of labelled examples turns these counts into short latent vectors.  The
examples' vectors are broadcast; every document is compared with all of them
by exact cosine products, in blocks, and its nearest examples vote with their
similarity.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import read_table
from urbanflow.llm.windows import as_words, text_blocks

# At most so many examples of either label are learnt from, so the model fits any executor.
EXAMPLES_PER_LABEL = 2000
LATENT = 48
NEIGHBOURS = 25
BLOCK_ROWS = 1024

# Character classes: each lower-case letter and each punctuation mark, capitals,
# digits, space, line break, first and later bytes of other characters, the rest.
_CLASSES = [*string.ascii_lowercase, *string.punctuation, string.ascii_uppercase, string.digits, " ", "\n"]
CLASS_OF = np.full(256, len(_CLASSES) + 2, np.int64)
for _i, _chars in enumerate(_CLASSES):
    CLASS_OF[[ord(c) for c in _chars]] = _i
CLASS_OF[128:192] = len(_CLASSES)
CLASS_OF[192:] = len(_CLASSES) + 1
N_CLASSES = len(_CLASSES) + 3
# Beside the pairs: words, words equal to the one before, and one constant.
N_TERMS = N_CLASSES**2 + 3


def term_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Per document of a text column, the counts of its terms, in blocks of rows."""
    for row, last, data, offsets in text_blocks(column):
        words = as_words(data, offsets)
        same = np.r_[0, np.cumsum(np.r_[False, words.values[1:] == words.values[:-1]])] if len(words.values) else np.zeros(1, int)
        classes = CLASS_OF[data]
        pairs = classes[:-1] * N_CLASSES + classes[1:]
        out = np.zeros((last - row, N_TERMS), np.float32)
        for i in range(last - row):
            if offsets[i + 1] - offsets[i] > 1:
                out[i, :N_CLASSES**2] = np.bincount(pairs[offsets[i]:offsets[i + 1] - 1], minlength=N_CLASSES**2)
            low, high = words.bounds[i], words.bounds[i + 1]
            out[i, -3:] = high - low, same[high] - same[low + 1] if high > low else 0, 1
        yield out


def weighted_terms(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Term vectors: weighted log counts of unit length, and the share of repeated words beside them.

    The share stays outside the unit length, or thousands of pair terms would drown it.
    """
    terms = np.log1p(counts) * weights
    terms[:, -2] = 0
    terms /= np.linalg.norm(terms, axis=1, keepdims=True)
    terms[:, -2] = 2 * counts[:, -2] / np.maximum(counts[:, -3], 1)
    return terms


@dataclass
class Model:
    """Term weights, the projection to latent vectors, and the labelled examples."""

    weights: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of unit length."""
        vectors = weighted_terms(counts, self.weights) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good examples among the nearest ones.

        Each label has the same weight in total, however many examples it has.
        """
        similar = self.latent(counts) @ self.examples.T
        k = min(NEIGHBOURS, similar.shape[1])
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        share = np.where(self.labels == 1, self.labels.mean(), 1 - self.labels.mean())
        votes = np.maximum(np.take_along_axis(similar, nearest, 1), 1e-6) ** 8 / share[nearest]
        return (votes * self.labels[nearest]).sum(1) / votes.sum(1)


def fit(counts: np.ndarray, labels: np.ndarray) -> Model:
    """Learn the term weights and latent space from the examples' term counts."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    terms = weighted_terms(counts, weights)
    # Leading singular vectors by subspace iteration from a fixed start.
    k = min(LATENT, *terms.shape)
    basis = np.random.default_rng(1).standard_normal((terms.shape[1], k)).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    model = Model(weights, basis, np.zeros((0, k), np.float32), labels.astype(np.float32))
    model.examples = model.latent(counts)
    return model


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    examples_per_label: int = EXAMPLES_PER_LABEL, examples: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are
    ignored.  They belong to ``examples``, documents with ``doc_id`` and ``text``, or
    else to ``docs`` themselves.  The model is fitted on at most ``examples_per_label`` examples of
    each label, drawn by a hash of the id.  Only the text decides a score; a null
    text counts as empty.  Without labels every score is 0.5.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    drawn = lambda label: labels.where(F.col("quality") == label).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(examples_per_label)
    chosen = drawn(1).union(drawn(0))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [row.tobytes() for block in term_counts(batch.column(1)) for row in block]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["label", "counts"])

    # `chosen` has at most twice `examples_per_label` rows.
    known = (rows if examples is None else examples).join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(
        counted, "label int, counts binary").toArrow()
    if not len(known):
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    matrix = np.frombuffer(b"".join(known["counts"].to_pylist()), np.float32).reshape(-1, N_TERMS)
    order = np.lexsort((matrix @ np.arange(1, N_TERMS + 1) % 9973, np.asarray(known["label"])))
    shared = docs.sparkSession.sparkContext.broadcast(fit(matrix[order], np.asarray(known["label"])[order]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [model.scores(block[i:i + BLOCK_ROWS]) for block in term_counts(batch.column(1))
                      for i in range(0, len(block), BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(scored, f"doc_id {id_type}, score double")


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
