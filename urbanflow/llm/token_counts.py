"""Exact byte-level BPE token counts for every prefix of a text, by dynamic programming.

The encoding of a prefix ends in exactly one token that fits the encoding of
the shorter prefix before it: two tokens fit when encoding them together gives
the two again.  So a word's tokens and the count at each of its bytes follow
from one pass over its bytes, and counts of whole texts are running sums over
words.  Token budgets and truncation points are read off those sums; no text
is encoded twice.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.text import read_table

# How byte-level tokenizers cut a text before merging bytes.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TOKEN_LIMIT = 512
# Words remembered per Python worker; beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 1_500_000
TAIL = 3
NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, mapped to the byte.

    Printable Latin-1 characters stand for themselves, the others for 256, 257, ... in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Token counts of a vocabulary file, remembered by word."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in model["added_tokens"]]
        special = set(self.special)
        self.tokens = {raw(t) for t in model["model"]["vocab"] if t not in special}
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        # For each token, its outermost pieces while it is merged from bytes, and
        # the merge that ends each: at its left end and at its right end.
        self.left_end = {bytes([b]): [(bytes([b]), NEVER)] for b in range(256)}
        self.right_end = dict(self.left_end)
        for (a, b), i in self.ranks.items():
            for ends, outer in ((self.left_end, a), (self.right_end, b)):
                ends.setdefault(a + b, [*ends[outer][:-1], (outer, i), (a + b, NEVER)])
        # Lengths, longest first, of the tokens that end in given last bytes.
        ends: dict[bytes, set[int]] = {}
        for token in self.tokens:
            ends.setdefault(token[-TAIL:], set()).add(len(token))
        self.lengths = {tail: sorted(lengths, reverse=True) for tail, lengths in ends.items()}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        # Token counts of words that follow a single space; None for those whose
        # white space may belong to a neighbour's.
        self.words: dict[str, int | None] = {}

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether encoding ``left + right`` gives exactly these two tokens."""
        ranks = self.ranks
        # Merges run in the order of their rank, and from the left at equal rank.  The tokens
        # stay apart unless a merge across their border comes before those that end its pieces.
        known = not any(
            (rank := ranks.get((a, b))) is not None and rank < a_ends and rank <= b_ends
            for a, a_ends in self.right_end[left] for b, b_ends in self.left_end[right])
        if len(self.pairs) >= REMEMBERED_WORDS:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known

    def prefix_counts(self, word: str) -> list[int]:
        """Number of tokens of each prefix of the word's bytes, the empty one first."""
        data, lengths, tokens, pairs = word.encode(), self.lengths, self.tokens, self.pairs
        counts, last = [0], [b""]
        for end in range(1, len(data) + 1):
            for tail in range(min(TAIL, end), 0, -1):
                for size in lengths.get(data[end - tail:end], ()):
                    start = end - size
                    # Shorter tails stand for tokens that are no longer than themselves.
                    if start < 0 or (token := data[start:end]) not in tokens:
                        continue
                    left = last[start]
                    fits = not start or pairs.get((left, token))
                    if fits or fits is None and self.fits(left, token):
                        break
                else:
                    continue
                break
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def count(self, text: str) -> int:
        """Number of tokens of a text without special strings."""
        return sum(self.prefix_counts(word)[-1] for word in SPLIT.findall(text))

    def after_space(self, word: str) -> int | None:
        """Token count of a space and ``word``, or None if white space next to the space needs the context."""
        known = self.count(" " + word) if word and not word[0].isspace() and not word[-1].isspace() else None
        if len(word) < 100:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            self.words[word] = known
        return known

    def word_counts(self, text: str) -> list[int] | None:
        """Token counts of the text's runs between single spaces, each with the space before it.

        None if white space stands next to a space, which then belongs to no single run.
        """
        first, *rest = text.split(" ")
        words = self.words
        try:
            counts = list(map(words.__getitem__, rest))
        except KeyError:
            counts = [words[w] if w in words else self.after_space(w) for w in rest]
        if None in counts or first and first[-1].isspace():
            return None
        return [self.count(first), *counts]

    def pieces(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text cut at special strings, which are one token each; these come with True."""
        if any(s in text for s in self.special):
            for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
                yield part, part in self.special
        else:
            yield text, False

    def prefix_totals(self, text: str) -> list[tuple[int, int]]:
        """Length in characters and token count of growing prefixes, the empty one first and the whole text last.

        The prefixes end before each single space, or after each word where
        white space is irregular, and around special strings.
        """
        length = used = 0
        totals = [(0, 0)]
        for part, special in self.pieces(text):
            if special:
                steps = [(len(part), 1)]
            elif counts := self.word_counts(part):
                sizes = [len(w) + 1 for w in part.split(" ")]
                sizes[0] -= 1
                steps = zip(sizes, counts)
            else:
                steps = [(len(w), self.prefix_counts(w)[-1]) for w in SPLIT.findall(part)]
            for size, count in steps:
                length, used = length + size, used + count
                totals.append((length, used))
        return totals


    def cut(self, text: str, totals: list[tuple[int, int]], budget: int) -> int:
        """Length of the longest prefix of ``text`` that takes at most ``budget`` tokens; ``totals`` are its prefix totals."""
        place = bisect_right(totals, budget, key=lambda t: t[1]) - 1
        length, used = totals[place]
        if place + 1 == len(totals) or (run := text[length:totals[place + 1][0]]) in self.special:
            return length
        # The budget ends within this run of characters.
        for word in SPLIT.findall(run):
            counts = self.prefix_counts(word)
            if used + counts[-1] > budget:
                end = max(i for i, n in enumerate(counts) if used + n <= budget)
                return length + len(word.encode()[:end].decode(errors="ignore"))
            length, used = length + len(word), used + counts[-1]
        return length


@lru_cache(maxsize=1)
def shared_counter(vocabulary: str) -> PrefixCounter:
    """The counter of a vocabulary; the tasks that a Python worker runs in turn share its memory of words."""
    return PrefixCounter(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", budgets: Sequence[int] = (TOKEN_LIMIT,),
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``cut_<budget>`` for every document.

    ``vocabulary`` is the content of a byte-level BPE vocabulary file in JSON.
    ``cut_<budget>`` is how many characters a truncation to that many
    tokens keeps.  A null text counts as empty; repeated rows
    are counted each.
    """
    budgets = list(budgets)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(shared.value)
        for batch in rows:
            out = {"doc_id": batch.column(0), "n_bytes": [], "n_tokens": []} | {f"cut_{b}": [] for b in budgets}
            for scalar in batch.column(1):
                text = scalar.as_py() or ""
                totals = counter.prefix_totals(text)
                n = totals[-1][1]
                out["n_bytes"].append(len(text.encode()))
                out["n_tokens"].append(n)
                for b in budgets:
                    out[f"cut_{b}"].append(counter.cut(text, totals, b))
            yield pa.RecordBatch.from_pydict({k: v if k == "doc_id" else pa.array(v, pa.int64()) for k, v in out.items()})

    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, ", ".join(
        [f"doc_id {id_type}", "n_bytes bigint", "n_tokens bigint", *[f"cut_{b} bigint" for b in budgets]]))


def token_counts_job(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Token count of every document of the corpus, and whether it exceeds 512 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in ``vocabulary_folder``, by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    counted = count_tokens(read_table(spark, folder, "documents"), vocabulary)
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), f"cut_{TOKEN_LIMIT}")
