"""Encoding through the word table against the tokenizers library, on made-up texts that include odd ones."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.llm import word_table


@pytest.fixture(scope="module")
def tokenizer():
    return word_table.plain_tokenizer(word_table.default_tokenizer())


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(2)
    parts = ["Don't", "İΣς", "é", " ́", " ", "　", "\x1c", "\x85", "日本語", "42nd", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "\t ", "\x0b", "...", "🙂", "x" * 70]
    return [None, "", " \n ", "word " * 5000, *("".join(rng.choice(parts, 15)) for _ in range(300)), "Same text", "Same text"]


@pytest.mark.parametrize("block_words,placed", [(4_000_000, 500_000), (60, 7)])
def test_ids_and_text_equal_the_library(spark, tokenizer, texts, monkeypatch, block_words, placed):
    monkeypatch.setattr(word_table, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(word_table, "PLACED_WORDS", placed)
    docs = spark.createDataFrame([(str(i), t, 1) for i, t in enumerate(texts)], "doc_id string, text string, ids int").repartition(3)
    got = word_table.encode_texts(docs).withColumn("decoded", word_table.decoded(F.col("ids"))).collect()
    assert len(got) == len(texts)
    for row in got:
        want = tokenizer.encode(texts[int(row.doc_id)] or "", add_special_tokens=False).ids
        assert row.ids == want, repr(texts[int(row.doc_id)])
        assert row.decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_rows_without_or_with_repeated_ids_all_stay(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (7, "a"), (7, "a"), (7, None)], "doc_id smallint, text string")
    got = sorted((str(r.doc_id), len(r.ids)) for r in word_table.encode_texts(docs).collect())
    assert got == [("7", 0), ("7", 1), ("7", 1), ("None", 1), ("None", 2)]


def test_empty_table_gives_no_rows(spark):
    assert word_table.encode_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_gives_checksums_of_whole_texts(spark, data_root, tokenizer):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = word_table.document_words(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        whole = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(whole.encode()).hexdigest())
