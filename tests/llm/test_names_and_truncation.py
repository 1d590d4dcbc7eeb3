"""Benchmark questions with other names at sentence starts, and truncation inside long words; texts are made up for the test."""

import os

from urbanflow.llm import decontamination, token_counts


def test_names_that_begin_a_sentence_are_replaced(spark):
    question = "Tom has 5 apples in a basket. Tom buys 7 more apples at the market. How many apples does Tom have now?"
    other = question.replace("Tom", "Maria").replace("5", "8").replace("7", "11")
    mixed = question.replace("Tom has", "Maria has")  # two names for one: another question
    items = spark.createDataFrame([(1, question)], "item_id bigint, text string")
    docs = spark.createDataFrame(
        list(enumerate([question, other, mixed, "The market has 5 apples. The basket is empty.", question.lower()])), "doc_id bigint, text string")
    assert sorted(r.doc_id for r in decontamination.leaked_items(docs, items).collect()) == [0, 1, 4]


def test_truncation_ends_inside_a_word_without_spaces(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = ["漢字仮名交じり文" * 300, "abcdefghij" * 500, "word " * 500 + "x" * 3000, "a" * 200, "über,alles;" * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in token_counts.count_tokens(docs, open(path, encoding="utf-8").read()).collect():
        text = texts[r.doc_id]
        assert size(text[:r.cut_512]) <= 512
        assert r.cut_512 == len(text) or size(text[:r.cut_512]) >= 505
