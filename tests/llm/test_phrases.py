"""Phrase mining against a plain count of every phrase, on made-up texts that include odd ones."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlift.llm import phrases

SCHEMA = "text string, lang string, phrase string, n int"


def _plain(rows, min_count, top, longest=5):
    """The same phrases from counts of every run of words in memory."""
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 1}
        inner = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= counts[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                cuts = [(1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    words = ["The", "the", "old", "house", "é", "straße", "x y", "a", "A", "\x1c", "new"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "?!"]
    rows = [("".join(w + m for w, m in zip(rng.choice(words, 40), rng.choice(marks, 40))), ["en", "de", None][i % 3]) for i in range(60)]
    return rows + [(None, "en"), ("", None), (" \t\n", "en"), ("a " * 300, "und"), ("one two three four five six. " * 9, "en"), ("lone", "fr")] + rows[:7]


@pytest.mark.parametrize("min_count,top", [(3, 1000), (5, 6)])
def test_phrases_equal_plain_counts(spark, texts, min_count, top):
    docs = spark.createDataFrame([(*row, "clash", 1) for row in texts], SCHEMA).repartition(5)
    got = sorted(map(tuple, phrases.mine_phrases(docs, min_count, top).collect()))
    assert got == _plain(texts, min_count, top)
    assert any(len(row[2].split(" ")) == 5 for row in got) or top == 6


def test_blocks_and_a_full_bitmap_change_nothing(spark, texts, monkeypatch):
    # Small blocks split the texts of a task; a bitmap that is all ones cuts nowhere.
    docs = spark.createDataFrame([(*row, "clash", 1) for row in texts], SCHEMA).coalesce(2)
    monkeypatch.setattr(phrases, "_bitmap", lambda pairs: np.full(4096, 255, np.uint8))
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 100)
    assert sorted(map(tuple, phrases.mine_phrases(docs, 4).collect())) == _plain(texts, 4, 2000)


def test_large_counts_stay_exact(spark):
    counts = spark.createDataFrame([("en", "a", 10**12 + 1), ("en", "b", 10**12 + 3)], "lang string, phrase string, a long")
    pair = spark.createDataFrame([("en", "a b", 2, 10**12 - 1)], "lang string, phrase string, size int, a long")
    totals = spark.createDataFrame([("en", 10**15 + 7)], "lang string, n long")
    row = phrases._best_cut(pair, counts, totals).first()
    assert row.score == 1000 * (10**12 - 1) * (10**15 + 7) // ((10**12 + 1) * (10**12 + 3))


def test_empty_table_gives_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_reads_whole_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()]
    got = phrases.document_phrases(spark, folder)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _plain(rows, 100, 2000)
