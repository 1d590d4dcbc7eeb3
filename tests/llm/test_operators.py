"""The corpus operators on small made-up rows, against plain Python versions and hand-worked answers."""

import json
import os
import re
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from urbanflow.llm import (
    decontamination, line_dedup, quality_classifier, quality_rules, simhash_dedup, source_mixing, substring_dedup,
    suffix_dedup, token_counts, url_filters, windows,
)
from urbanflow.operators.materialise import materialise

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, component_id string"
PASSAGE = " ".join(f"w{i}" for i in range(30))


def texts():
    """Made up for the test: null, empty, blank, tied, repeated, nested and very long texts."""
    rng = np.random.default_rng(5)
    vocabulary = ["ab", "cé", "Dog", "runs", "the", "of", "1", "x,y", "Ünder", "zz."]
    long = " ".join(rng.choice(vocabulary, 3000))
    return [
        None, "", " \n\t ", "one", "one two", PASSAGE, "start " + PASSAGE + " end", PASSAGE.upper(),
        "a a a a a a a a a a a a a a a a a a a a", "same line here for all\nother", "same line here for all\nother",
        "same line here for some\nother\n\nlast", "same line here all\nsame line here for all of", long, long + " tail", "x" * 350, "x" * 120,
        PASSAGE + "\n" + PASSAGE, "é" * 130, "\x1f control\x85 sign", "the the the the the", long[500:],
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ["en", None, "de"][i % 3], ["a", "b", None][i % 3], "clash", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def covered(tokens, length, repeats):
    gone = [False] * len(tokens)
    for i in range(len(tokens) - length + 1):
        if repeats(i):
            gone[i:i + length] = [True] * length
    return gone


@pytest.mark.parametrize("frequent", [windows.FREQUENT, 1])
def test_repeated_passages(docs, monkeypatch, frequent):
    monkeypatch.setattr(windows, "FREQUENT", frequent)
    seen, expected = {}, {}
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        gone = covered(words, 13, lambda j: seen.setdefault(tuple(words[j:j + 13]), i) != i)
        expected[i * 3] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert by_id(substring_dedup.remove_repeated_passages(docs), "n_words", "n_removed", "kept") == expected


@pytest.mark.parametrize("frequent", [windows.FREQUENT, 1])
def test_repeated_bytes(docs, monkeypatch, frequent):
    monkeypatch.setattr(windows, "FREQUENT", frequent)
    seen, expected = {}, {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = covered(data, 100, lambda j: seen.setdefault(data[j:j + 100], (i, j)) != (i, j))
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[i * 3] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    found = by_id(suffix_dedup.remove_repeated_bytes(docs), "n_bytes", "n_removed", "n_spans", "kept")
    assert {k: (*v[:3], bytes(v[3])) for k, v in found.items()} == expected


@pytest.mark.parametrize("operator, remove", [
    (suffix_dedup, suffix_dedup.remove_repeated_bytes), (substring_dedup, substring_dedup.remove_repeated_passages)])
def test_only_equal_windows_of_a_frequent_passage_meet(spark, monkeypatch, operator, remove):
    found = []
    monkeypatch.setattr(operator, "repeated_runs", lambda docs, search: found.append(search) or docs.selectExpr(
        "doc_id", "array(struct(0L as first, 0L as last)) as runs"))
    # Made up for the test: one passage in every document, between words that differ.
    rng = np.random.default_rng(6)
    other = lambda: " ".join(map(str, rng.integers(10**6, 10**7, 30)))
    rows = pa.table({"doc_id": range(300), "text": [f"{other()} {PASSAGE} {other()}" for _ in range(300)]})
    remove(spark.createDataFrame([], SCHEMA))
    anchors = {}
    for batch in found[0].anchor_rows(rows.to_batches()):
        for row in batch.to_pylist():
            anchors.setdefault(row["anchor"], []).append(row["doc_id"])
    listed = [[] for _ in range(300)]
    for anchor, ids in anchors.items():
        for i in ids if len(ids) > 1 else ():
            listed[i].append(~anchor)  # frequent
    sent = found[0].package_rows(rows.append_column("anchors", pa.array(listed, pa.list_(pa.int64()))).to_batches())
    buckets = Counter(row["bucket"] for batch in sent for row in batch.to_pylist() if row["packed"] is not None)
    assert len(buckets) > 300 and max(buckets.values()) == 1


def test_repeated_lines(docs):
    kept = by_id(line_dedup.remove_repeated_lines(docs), "text", "n_removed")
    assert kept[0] == (None, 0) and kept[6] == (" \n\t ", 0)
    assert kept[27] == ("same line here for all\nother", 0)
    assert kept[30] == ("", 2)
    assert kept[33] == ("\nlast", 2)  # one word replaced, "other" again; the blank line stays
    assert kept[36] == ("same line here all", 1)  # four words must be equal; one word added
    assert kept[51] == ("", 2)


def test_one_edit(spark):
    pairs = [("a b c", "a x c", True), ("a b c", "a c", True), ("b c", "a b c", True), ("a b c", "a b c d", True),
             ("a b c", "b c d", False), ("a b c", "x b y", False), ("a a", "a a a", True), ("a b", "a b c d", False)]
    df = spark.createDataFrame(pairs, "a string, b string, expected boolean")
    wrong = df.where(line_dedup.one_edit_apart(F.split("a", " "), F.split("b", " ")) != F.col("expected"))
    assert wrong.collect() == []


def test_fingerprint_neighbours_are_not_broadcast(spark):
    distinct = materialise(spark.range(1000).select(F.xxhash64("id").alias("bits")))
    assert "BroadcastHashJoin" not in simhash_dedup.close_links(distinct, 2)._jdf.queryExecution().executedPlan().toString()


def test_simhash_groups(docs):
    import xxhash

    prints = {}
    for i, text in enumerate(texts()):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 3]).encode(), 42) for j in range(max(1, len(words) - 2))] if words else []
        prints[i * 3] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(simhash_dedup.near_duplicate_groups(docs), "bits", "component_id")
    assert {k: (b % (1 << 64), c) for k, (b, c) in found.items()} == {k: (prints[k], root[k]) for k in prints}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_links_join_chains(spark, distance):
    bits = [0, 1, 3, 7, 1 << 40, (1 << 40) | 15, 0xFF00, 0xFF07, -1, -2]
    df = spark.createDataFrame([(b,) for b in bits], "bits bigint")
    from urbanflow.llm.components import connected_components

    roots = {r["node"]: r["root"] for r in connected_components(simhash_dedup.close_links(df, distance), "a", "b").collect()}
    expected = {b: b for b in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if ((a ^ b) % (1 << 64)).bit_count() <= distance:
                    expected[a] = expected[b] = min(expected[a], expected[b])
    assert {b: roots.get(b, b) for b in bits} == expected


def test_token_counts_match_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(open(path, encoding="utf-8").read())
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    found = by_id(token_counts.count_tokens(docs, open(path, encoding="utf-8").read()), "n_bytes", "n_tokens", "cut_512")
    for i, text in enumerate(texts()):
        n_bytes, n_tokens, cut = found[i * 3]
        assert (n_bytes, n_tokens) == (len((text or "").encode()), size(text or ""))
        assert size((text or "")[:cut]) <= 512 and (n_tokens > 512 or cut == len(text or ""))
    for text in ["it's we'll  'sx \n\n a", "a<|endoftext|> b", "  lead", "trail  ", "tab\t x", "é ½ ² Ⅷ 😀😀"]:
        assert counter.prefix_totals(text)[-1] == (len(text), size(text))
    for word in [" interesting", "Unbelievably", " ththhaen"]:
        assert counter.prefix_counts(word) == [size(word[:i]) for i in range(len(word) + 1)]


def test_source_mixing(docs):
    size = F.length(F.coalesce("text", F.lit("")))
    plan = source_mixing.mixing_plan(docs, size)
    rows = plan.collect()
    assert len(rows) == len(texts()) and sorted(map(str, rows)) == sorted(map(str, source_mixing.mixing_plan(docs, size).collect()))
    totals, longest, taken, target = Counter(), Counter(), Counter(), {}
    for r in rows:
        totals[r.source] += r["size"]
        longest[r.source] = max(longest[r.source], r["size"])
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert r.copies <= 2 and len(r.positions) == r.copies and all(0 <= p <= 1 for p in r.positions)
    assert sum(target.values()) == pytest.approx(1.5 * sum(totals.values()))
    for s in totals:
        assert target[s] <= 2 * totals[s] and abs(taken[s] - target[s]) <= longest[s] / 2 + 1
    mixed = source_mixing.mix_documents(docs, plan)
    assert mixed.count() == sum(r.copies for r in rows) and mixed.columns == [*docs.columns, "position"]


def test_mixed_documents_come_in_training_order(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = [(r.first_position is None, r.first_position or 0, r.doc_id) for r in source_mixing.source_mixing_job(spark, str(tmp_path)).collect()]
    assert len(found) == len(texts()) and found == sorted(found)


def test_excess_over_a_stop_is_shared_again(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000), ("c", 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in source_mixing.source_targets(totals, ((3.0, 3.0), (1.0, 1.0), (2.0, 2.0)), 1.5, 2).collect()}
    # a stops at 20; b, third in weight, and the null source share the other 1645 as 1 to 3, and b stops at 200.
    assert found == pytest.approx({"a": 20, "b": 200, "c": 0, None: 1445})


def test_text_measures(docs):
    expected = {}
    for i, text in enumerate(texts()):
        text = text or ""
        words = WORD.findall(text)
        grams = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        counts = Counter(grams)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected[i * 3] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                           sum(covered(words, 3, lambda j: counts[grams[j]] > 1)))
    measured = quality_rules.text_measures(docs)
    assert by_id(measured, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == expected


def test_allowed_rejections_is_the_exact_binomial_bound(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 50, 200, 1000, 5000)], "n bigint")
    found = {r.n: r.k for r in df.select("n", quality_rules.allowed_rejections(F.col("n"), 0.02, F.lit(0.01)).alias("k")).collect()}
    for n, k in found.items():
        tail = lambda m: sum(comb(n, j) * 0.02**j * 0.98**(n - j) for j in range(m + 1)) if n <= 1000 else None
        if n <= 1000:
            assert (k < 0 or tail(k) <= 0.01) and tail(k + 1) > 0.01
    assert found[5000] > found[1000] > found[200] == -1


def test_rules_reject_what_labels_call_bad(spark):
    # Made up for the test: plain and symbol-ridden texts.
    good, bad = "plain words make a text " * 1, "plain*** words### make%%% a&&& text$$$ "
    body = lambda kind, i: " ".join(f"{w}{i}x{j}" for j in range(12) for w in (good if kind else bad).split())
    rows = [(i, body(i % 4, i), "en" if i % 2 else None) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    kept = by_id(quality_rules.judge(docs, labels), "kept")
    assert all(kept[i][0] == (i % 4 != 0) for i in kept)
    assert all(k for (k,) in by_id(quality_rules.judge(docs, labels.limit(0)), "kept").values())


def test_cutoffs_of_other_languages_do_not_reject(spark):
    # Made up for the test: symbols mark bad texts in one language and good ones in a rare language.
    body = lambda mark, i: " ".join(f"w{i}x{j}{mark}" for j in range(60))
    rows = [(i, body("" if i % 4 else "***", i), "en") for i in range(2400)] + [(i, body("***", i), "xx") for i in range(3000, 3005)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", ((F.col("doc_id") % 4 != 0) | (F.col("lang") == "xx")).cast("int").alias("quality"))
    kept = by_id(quality_rules.judge(docs, labels), "kept")
    assert all(kept[i][0] == (i >= 3000 or i % 4 != 0) for i in kept)


def test_classifier_learns_held_out_documents(spark):
    # Made up for the test: running text and shouted text.
    rng = np.random.default_rng(3)
    words = ["river", "stone", "of", "the", "walks", "slowly", "and", "green"]
    text = lambda i: " ".join(rng.choice(words, 60)) if i % 3 else " ".join(rng.choice(words, 60)).upper().replace(" ", "!! ")
    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id bigint, quality int")
    scores = by_id(quality_classifier.score_documents(docs, labels), "score")
    assert all((scores[i][0] >= 0.5) == (i % 3 > 0) for i in range(300))
    assert len(scores) == 302 and all(0 <= s <= 1 for (s,) in scores.values())
    assert set(by_id(quality_classifier.score_documents(docs, labels.limit(0)), "score").values()) == {(0.5,)}


def test_url_rules_and_patterns(spark):
    urls = ["https://WWW.Example.org/es/1?x", "http://example.org/en/12", "http://example.org/en/2", "http://a.com/de/x", "http://com/fr/",
            "http://xcom/de/", "no scheme", None, "http://a.org", "http://b.net/de/1", "http://b.net/en/1"] + [f"http://h{i}.com/de/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    texts = pages.select("url", F.col("url").contains("/de/").alias("bad"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_pages(pages, texts).collect()}
    assert found[0] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert found[1][2:] == ("example.org/en/1", "block") and found[2][2:] == ("org/", "allow")
    assert found[3][2:] == ("com/de/", "block") and found[4][2:] == ("com/fr/", "allow")
    assert found[6] == found[7] == ("", "", None, "allow") and found[8] == ("a.org", "", None, "allow")
    assert found[9][2:] == (None, "block") and found[10][2:] == (None, "allow")  # folder "de" implies a blocked page


def test_url_patterns_come_from_bad_texts_and_not_from_the_rules(spark, tmp_path):
    # Made up for the test: running text and shouted text, as documents and as pages.
    rng = np.random.default_rng(4)
    words = ["river", "stone", "of", "the", "walks", "slowly", "and", "green"]
    text = lambda good: " ".join(rng.choice(words, 60)) if good else " ".join(rng.choice(words, 60)).upper().replace(" ", "!! ")
    languages = ["en", "de", "es", "fr"]
    urls = [f"http://a{i}.example.org/es/{i}" for i in range(40)]  # a rule blocks them, though their texts are good
    urls += [f"http://{host}{i}.net/{languages[i % 4]}/{i}" for host in ("clean.b", "shout.c") for i in range(40)]
    page = lambda url: f"<html><head><title>A</title></head><nav>MENU!!</nav><p>{text('shout' not in url)}</p></html>"
    tables = {
        "documents": spark.createDataFrame([(i, text(i % 2)) for i in range(200)], "doc_id bigint, text string"),
        "labels": spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int"),
        "pages": spark.createDataFrame([(i, u, page(u)) for i, u in enumerate(urls)], "page_id bigint, url string, html string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.page_id: r.verdict for r in url_filters.url_filters_job(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(120)] == ["block"] * 40 + ["allow"] * 40 + ["block"] * 40


def test_benchmark_leaks(spark):
    # Made up for the test.
    question = "Last week Anna bought 12 apples and 7 pears, then gave Anna's friend 12 plums at the market near home."
    items = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id bigint, text string")
    rows = ["Intro. " + question + " Outro words follow.", question.upper(), question.replace("12", "30").replace("Anna", "Maria"),
            question.replace("12 plums", "99 plums"), "Something else about apples and pears at the market near home.", None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, items).collect()) == [(0, 1), (1, 1), (2, 1)]


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    vocabulary = json.dumps({"added_tokens": [], "model": {"vocab": {"a": 0}, "merges": []}})
    for result in (
        line_dedup.remove_repeated_lines(nothing), token_counts.count_tokens(nothing, vocabulary),
        quality_classifier.score_documents(nothing, labels), suffix_dedup.remove_repeated_bytes(nothing),
        substring_dedup.remove_repeated_passages(nothing), source_mixing.mixing_plan(nothing, F.lit(1)),
        quality_rules.judge(nothing, labels), simhash_dedup.near_duplicate_groups(nothing),
        decontamination.leaked_items(nothing, spark.createDataFrame([], "item_id bigint, text string")),
        url_filters.judge_pages(nothing.withColumn("url", F.lit("http://a.com/")), spark.createDataFrame([], "url string, bad boolean")),
    ):
        assert result.collect() == []
