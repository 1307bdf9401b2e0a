"""Toxicity scores from subword vectors, so misspelt and unseen word forms are caught.

A word is the bag of itself and its character n-grams, each with a small
vector; a passage is the average of its words, and a linear softmax on it
tells toxic from clean. Vectors and softmax are trained together in numpy on
a bounded sample of labelled texts.

Toxic words are few in a long text, so an average over all of it would hide
them: the model reads passages of ``PASSAGE_WORDS`` words, and the most toxic
passage gives a text its score. A word counts where it first occurs, so that
a harmless word does not add up by being repeated.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PASSAGE_WORDS = 24
HOP_WORDS = 12
# Most labelled texts of each class that the model learns from, and their most bytes together.
SAMPLE_DOCS = 3000
SAMPLE_BYTES = 64 << 20
GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
WIDTH = 8
EPOCHS = 5
RATE = 1.0
BATCH = 256
KEPT_WORDS = 400_000

PARTS = re.compile(r"\w+")


def distinct_words(text: str | None) -> list[str]:
    """The words of a text in the order in which they first occur."""
    return list(dict.fromkeys((text or "").split()))


def subwords(word: str) -> list[int]:
    """Buckets of a raw word's parts and of their n-grams in UTF-8, with marks for the ends."""
    grams: list[int] = []
    for part in PARTS.findall(word.lower()):
        marked = b"<%s>" % part.encode("utf-8", "replace")
        grams.append(zlib.crc32(marked) % BUCKETS)
        for n in GRAMS:
            if n < len(marked):
                grams += [zlib.crc32(marked[i : i + n]) % BUCKETS for i in range(len(marked) - n + 1)]
    return grams


class _Weights(dict):
    """Average toxicity weight of each word's subwords, kept per Python worker."""

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        grams = subwords(word)
        weight = sum(map(self.buckets.__getitem__, grams)) / len(grams) if grams else 0.0
        self[word] = weight
        return weight


@dataclass
class ToxicityModel:
    """What scoring needs of the trained vectors: each bucket's pull towards toxic, and the offsets."""

    buckets: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    _weights: _Weights | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_weights": None}

    def log_odds(self, text: str | None) -> float:
        """Log odds of the most toxic passage; an empty text has the model's offset."""
        if self._weights is None:
            self._weights = _Weights(self.buckets)
        words = distinct_words(text)
        if not words:
            return self.bias
        sums = np.zeros(len(words) + 1)
        np.cumsum(np.fromiter(map(self._weights.__getitem__, words), float, len(words)), out=sums[1:])
        if len(words) <= PASSAGE_WORDS:
            return self.bias + sums[-1] / len(words)
        starts = np.append(np.arange(0, len(words) - PASSAGE_WORDS, HOP_WORDS), len(words) - PASSAGE_WORDS)
        return self.bias + float((sums[starts + PASSAGE_WORDS] - sums[starts]).max()) / PASSAGE_WORDS

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.log_odds(text) + self.shift, -30, 30))))


class _Subwords:
    """Subword buckets of many words, by the place of the word, in one array."""

    def __init__(self, words: Iterable[str]):
        buckets, ends = array("i"), array("q", [0])
        for word in words:
            buckets.extend(subwords(word))
            ends.append(len(buckets))
        self.buckets, self.ends = np.frombuffer(buckets, np.int32), np.frombuffer(ends, np.int64)

    def __len__(self) -> int:
        return len(self.ends) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        if place >= len(self):
            raise IndexError(place)
        return self.buckets[self.ends[place] : self.ends[place + 1]]


def _passages(texts: list[str]) -> tuple[list[list[str]], np.ndarray]:
    """Passages that cover each text whole, and the position of the text that each comes from.

    Words that texts share are held once.
    """
    held: dict[str, str] = {}
    found, source = [], []
    for i, text in enumerate(texts):
        words = [held.setdefault(w, w) for w in distinct_words(text)]
        last = max(0, len(words) - PASSAGE_WORDS)
        for start in [*range(0, last, PASSAGE_WORDS), last]:
            found.append(words[start : start + PASSAGE_WORDS])
            source.append(i)
    return found, np.array(source)


def _telling(odds: np.ndarray, source: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """All clean passages, and of each toxic text the most toxic one: the others may well be clean."""
    order = np.lexsort((odds, source))
    last = np.append(source[order][1:] != source[order][:-1], True)
    return np.union1d(np.flatnonzero(labels == 0), order[last])


def train(texts: list[str], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> ToxicityModel:
    """Fit subword vectors and softmax together on labelled texts (1: toxic).

    Without texts of both classes the model scores every text by the share
    of toxic ones.
    """
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(np.zeros(BUCKETS), 0.0, shift=30.0 if share else -30.0)
    rng = np.random.default_rng(seed)
    passages, source = _passages(texts)
    labels = np.asarray(toxic)[source]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for p in passages for w in p))}
    coded = [np.array([vocabulary[w] for w in p], np.int32) for p in passages]
    del passages
    grams = _Subwords(vocabulary)
    del vocabulary

    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    seen = np.full(BUCKETS, 1e-8, np.float32)
    used = np.arange(len(coded))
    for epoch in range(epochs):
        if epoch:
            pull = vectors @ (softmax[:, 1] - softmax[:, 0])
            words = np.array([pull[g].mean() if len(g) else 0.0 for g in grams])
            used = _telling(np.array([words[c].mean() if len(c) else 0.0 for c in coded]), source, labels)
        share = labels[used].mean()
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        for at in np.array_split(rng.permutation(used), max(1, len(used) // BATCH)):
            words, place = np.unique(np.concatenate([coded[i] for i in at] + [np.zeros(0, np.int64)]), return_inverse=True)
            if not len(words):
                continue
            owner = np.repeat(np.arange(len(at)), [len(coded[i]) for i in at])
            bag = np.zeros((len(at), len(words)), np.float32)
            np.add.at(bag, (owner, place), 1)
            bag /= np.maximum(bag.sum(1, keepdims=True), 1)
            sizes = np.array([len(grams[w]) for w in words])
            rows = np.concatenate([grams[w] for w in words])
            of = np.repeat(np.arange(len(words)), sizes)
            sizes = np.maximum(sizes, 1)[:, None]
            means = np.stack([np.bincount(of, vectors[rows, d], len(words)) for d in range(WIDTH)], 1) / sizes
            hidden = bag @ means.astype(np.float32)
            logits = hidden @ softmax + offset
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(at)), labels[at]] -= 1
            error *= weight[at][:, None]
            back = (bag.T @ (error @ softmax.T)) / sizes
            buckets, slot = np.unique(rows, return_inverse=True)
            step = np.stack([np.bincount(slot, back[of, d], len(buckets)) for d in range(WIDTH)], 1)
            seen[buckets] += (step**2).mean(1)
            softmax -= RATE * hidden.T @ error / len(at)
            offset -= RATE * error.mean(0)
            vectors[buckets] -= RATE * step / np.sqrt(seen[buckets])[:, None]
    pull = softmax[:, 1] - softmax[:, 0]
    model = ToxicityModel((vectors @ pull).astype(float), float(offset[1] - offset[0]))
    model.slope, model.shift = _calibrated(np.array([model.log_odds(t) for t in texts]), np.asarray(toxic))
    return model


def _calibrated(odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that put score 0.5 where most training texts fall on their side."""
    order = np.argsort(odds)
    values, labels = odds[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    best = np.flatnonzero(missed == missed.min())
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    cut = edges[best[len(best) // 2]]
    slope = 4 / max(1e-6, float(np.std(values)))
    return slope, -slope * float(cut)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents of each class, drawn by a hash of their id.

    There are at most ``most`` of each class, with ``SAMPLE_BYTES`` of text together.
    """
    draws = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    picks = [draws.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(picks[0].unionByName(picks[1])), "doc_id").where("text IS NOT NULL")
    so_far = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = texts.withColumns({"held": F.sum(F.octet_length("text")).over(so_far), "place": F.count(F.lit(1)).over(so_far)})
    return held.where((F.col("held") <= SAMPLE_BYTES) & (F.col("place") <= most)).select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> ToxicityModel:
    """Train on a bounded sample of ``docs`` that ``labels`` marks toxic (1) or clean (0)."""
    sample = labelled_sample(docs, labels, most).toPandas().sort_values(["toxic", "text"])
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=int))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic), judged on whole texts.

    Null and empty texts get the model's offset. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = shared.value.score
        for batch in texts:
            yield pd.Series([judge(t) for t in batch], dtype=float)

    return docs.withColumn("score", F.pandas_udf(scores, "double")("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a model trained on labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
