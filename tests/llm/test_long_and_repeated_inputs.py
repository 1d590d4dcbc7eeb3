"""Very long lines and addresses, rows that share an id, and unlucky hashes, on made-up rows."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from urbanflow.llm import line_dedup, substring_dedup, suffix_dedup, url_filters, windows

PASSAGE = " ".join(f"w{i}" for i in range(60))


def test_deletion_hashes_of_long_lists(spark):
    sizes = [1, 2, 128, 129, 130, 257, 400]
    df = spark.createDataFrame([(n, [f"w{i % 7}" for i in range(n)]) for n in sizes], "n int, w array<string>")
    without = F.transform("w", lambda _, i: F.concat(F.slice("w", 1, i), F.slice("w", i + 2, F.size("w"))))
    one_by_one = F.transform(without, lambda v: line_dedup._together(line_dedup._placed(v), F.lit(0).cast("bigint")))
    assert [r.n for r in df.where(line_dedup._deletions(F.col("w")) == one_by_one).sort("n").collect()] == sizes


def test_lines_of_very_many_words(spark):
    line = [f"w{i}" for i in range(200_000)]
    texts = [" ".join(line), " ".join(line[:150_000] + line[150_001:]), " ".join(["x", *line[1:]]), " ".join(line[2:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(docs).collect()} == {0: 0, 1: 1, 2: 1, 3: 0}


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    rows = [(5, PASSAGE), (5, PASSAGE), (5, "a short one"), (None, None), (7, "other words\n" + PASSAGE)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    size = len(PASSAGE)
    found = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [
        (0, 0, 0), (5, 11, 0), (5, size, 0), (5, size, size), (7, size + 12, size)]
    found = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 0, 0), (5, 3, 0), (5, 60, 0), (5, 60, 60), (7, 62, 60)]
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.n_lines, r.n_removed) for r in found) == [(0, 0, 0), (5, 1, 0), (5, 1, 0), (5, 1, 1), (7, 2, 1)]


def test_windows_with_one_hash_are_told_apart_by_their_words(monkeypatch):
    monkeypatch.setattr(substring_dedup, "run_hashes", lambda values, size: np.zeros(max(0, len(values) - size + 1), np.uint64))
    texts = [b"a b c d", b"b c d e", b"a b x d", b"b c d e"]
    found = substring_dedup.windows_of_earlier_documents(texts, np.array([1, 2, 3, 3]), 3)
    assert found.tolist() == [False, False, True, False, False, False, True, True]


@pytest.mark.parametrize("remove, operator", [
    (suffix_dedup.remove_repeated_bytes, suffix_dedup), (substring_dedup.remove_repeated_passages, substring_dedup)])
def test_a_large_bucket_keeps_one_of_equal_packages(spark, monkeypatch, remove, operator):
    found = []
    monkeypatch.setattr(operator, "repeated_runs", lambda docs, search: found.append(search) or docs.selectExpr(
        "doc_id", "array(struct(0L as first, 0L as last)) as runs"))
    monkeypatch.setattr(windows, "BUCKET_BYTES", 5000)
    remove(spark.createDataFrame([], "doc_id bigint, text string"))
    search, judged = found[0], []
    monkeypatch.setattr(windows.WindowSearch, "judged", lambda self, rows: judged.append(sum(map(len, rows))) or iter(()))
    window = (PASSAGE * 2).encode()[:1000]
    batches = [pa.record_batch({"bucket": [1] * 20, "doc_id": range(i, i + 20), "first": [0] * 20, "windows": [1] * 20,
                                "packed": pa.array([window] * 20, pa.binary())}) for i in range(0, 2000, 20)]
    removed = sum(map(len, search.removed_runs(batches)))
    assert removed + judged[0] == 2000 and judged[0] < 150


def test_addresses_with_many_names_in_common(spark):
    names = "&".join(f"q{i}=1" for i in range(50))
    bad = [f"http://h{i}.net/x/{hashlib.md5(str(i).encode()).hexdigest()}?{names}" for i in range(100)]
    good = [f"http://g{i}.net/x/{i}" for i in range(100)]
    new = ["http://new.net/x/1?q7=1", "http://new.net/x/2?other=1"]
    pages = spark.createDataFrame(list(enumerate(bad + good + new)), "page_id bigint, url string")
    texts = spark.createDataFrame([(u, u in bad) for u in bad + good], "url string, bad boolean")
    found = {r.page_id: r.verdict for r in url_filters.judge_pages(pages, texts).collect()}
    assert [found[i] for i in range(202)] == ["block"] * 100 + ["allow"] * 100 + ["block", "allow"]
