"""Language-model scores of documents by stupid backoff (Brants et al. 2007).

A word scores the relative frequency of the n-gram it ends, or ``BACKOFF``
times the score with one word of context less where the corpus never has it.
A document's own words do not count for it, so a text scores well only if
others read like it.

Documents are handled in groups, and the counts are one table partitioned by
n-gram hash. Most n-grams occur in one group only, which can count them by
itself. So a group first sends short fingerprints of its n-grams and learns
which of them another group has as well; only for these it sends whole hashes
and gets totals back. A fingerprint that two n-grams share by chance costs a
question and changes no count. An n-gram travels once per group however often
it occurs, and no part of the table is held by more than one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.hashing import mixed

ORDER = 5
BACKOFF = 0.4
# Characters of text in a group, on average, and words whose n-grams one partition counts.
GROUP_CHARS = 6_000_000
PART_WORDS = 1_000_000
# Longest n-grams with fingerprints; longer ones are asked for if all of these within them are shared.
MARKED = 3
# Bits of an n-gram's hash, and those of a fingerprint beyond the ones that number all n-grams.
HASH_BITS = 60
SPARE_BITS = 3

_TEXTS = "grp long, doc_id long, size long, text binary"
_MESSAGE = "part long, grp long, n long, grams binary, counts binary"
_SCORES = "doc_id long, n_words long, log_score double, word_score double"
_TEXT_TYPES = pa.schema([("grp", pa.int64()), ("doc_id", pa.int64()), ("size", pa.int64()), ("text", pa.binary())])
_MESSAGE_TYPES = pa.schema([("part", pa.int64()), ("grp", pa.int64()), ("n", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
_SCORE_TYPES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_score", pa.float64()), ("word_score", pa.float64())])


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with bytes of equal weight side by side."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def packed_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit numbers, packed as differences."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpacked(data, n), dtype=np.uint64)


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-cased texts, each compressed, and their sizes in bytes."""
    for batch in batches:
        texts = [text.lower() for text in batch["text"].cast(pa.binary()).to_pylist()]
        small = pa.array([pa.compress(text, "zstd", asbytes=True) for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["grp"], batch["doc_id"], pa.array(map(len, texts), pa.int64()), small], schema=_TEXT_TYPES)


def unpacked_texts(texts: pa.Table) -> Iterator[bytes]:
    for text, size in zip(texts["text"].to_pylist(), texts["size"].to_pylist()):
        yield pa.decompress(text, size, "zstd", asbytes=True) if size else b""


def _table(rows: list[tuple], types: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), types)], schema=types) if rows else types.empty_table()


class Grams:
    """The n-grams of a group of documents for n from 1 to ``order``.

    ``starts`` has the places in the group's words where n-grams of each n
    begin, and ``hashes`` their hashes, all of one n after those of another.
    """

    def __init__(self, texts: Iterable[bytes], order: int):
        split = (text.split() for text in texts)
        found = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in split]
        self.sizes = np.array([len(f) for f in found], np.int64)
        self.doc = np.repeat(np.arange(len(found), dtype=np.int32), self.sizes)
        words = np.concatenate(found)
        self.starts, hashes = [], []
        runs = np.zeros(len(words), np.uint64)
        for n in range(order):
            runs = mixed(runs[: max(0, len(words) - n)] + words[n:])
            self.starts.append(np.flatnonzero(self.doc[: len(runs)] == self.doc[n:]))
            hashes.append(runs[self.starts[-1]] >> np.uint64(64 - HASH_BITS))
        self.ends = np.cumsum([len(h) for h in hashes])
        self.hashes = np.concatenate(hashes)

    def count(self, marks: np.ndarray, bits: int) -> None:
        """Count n-grams in the group and in each document, and choose those to ask for.

        ``marks`` tells for each distinct fingerprint, in ascending order, whether another group has it.
        """
        self.order = np.argsort(self.hashes, kind="stable")
        ordered = self.hashes[self.order]
        docs = np.concatenate([self.doc[s] for s in self.starts])[self.order]
        fresh = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        first = np.flatnonzero(fresh)
        self.gram = np.cumsum(fresh, dtype=np.int32) - 1
        self.totals = np.diff(first, append=len(ordered))
        fresh[1:] |= docs[1:] != docs[:-1]
        self.own = np.diff(np.flatnonzero(fresh), append=len(ordered))[np.cumsum(fresh) - 1]

        marked = self.order < self.ends[min(MARKED, len(self.ends)) - 1]
        prints = ordered[marked] >> np.uint64(HASH_BITS - bits)
        shared = np.ones(len(ordered), bool)
        shared[self.order[marked]] = marks[np.cumsum(np.append(False, prints[1:] != prints[:-1])[: len(prints)])]
        # An n-gram is elsewhere only if both shorter ones within it are.
        shorter = np.zeros(len(self.doc) + 1, bool)
        for starts, of_n in zip(self.starts, np.split(shared, self.ends[:-1])):
            if starts is not self.starts[0]:
                of_n &= shorter[starts] & shorter[starts + 1]
            shorter[:] = False
            shorter[starts] = of_n
        self.asked = np.flatnonzero(shared[self.order[first]])
        self.asked_hashes = ordered[first[self.asked]]

    def word_scores(self, corpus_words: int) -> np.ndarray:
        """Natural log score of every word, from its n-grams' totals less the document's own share of them.

        A word that no other document has scores as if it had been seen half a time.
        """
        others = np.empty(len(self.order), np.int64)
        others[self.order] = self.totals[self.gram] - self.own
        by_n = np.split(others, self.ends[:-1])
        score = np.log(np.maximum(by_n[0], 0.5) / np.maximum(1, corpus_words - self.sizes)[self.doc])
        context = by_n[0]
        for n, (starts, full) in enumerate(zip(self.starts[1:], by_n[1:]), 1):
            known = full > 0
            seen = np.log(np.where(known, full, 1) / np.maximum(context[starts], 1))
            score[starts + n] = np.where(known, seen, score[starts + n] + np.log(BACKOFF))
            context = np.zeros(len(self.doc), np.int64)
            context[starts] = full
        return score


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum over the words) and ``word_score`` (their mean).

    Null, empty and blank texts have no words, a sum of 0 and no mean. Rows
    with null or repeated ids are scored each on its own. Other columns are not
    carried. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = F.sum(F.length("text")), F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    chars, words = (int(n or 0) for n in docs.agg(*sizes).first())
    groups = 1 + chars // GROUP_CHARS
    part_bits = (words // PART_WORDS).bit_length()
    bits = min(HASH_BITS, (MARKED * words).bit_length() + SPARE_BITS)

    def messages(grp: int, values: np.ndarray, width: int, counts: np.ndarray | None = None) -> pa.Table:
        """Ascending numbers of ``width`` bits, cut into the partitions that their first bits name."""
        borders = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(width - part_bits)
        at = [0, *np.searchsorted(values, borders).tolist(), len(values)]
        return _table(
            [
                (part, grp, b - a, packed_sorted(values[a:b]), None if counts is None else packed(counts[a:b]))
                for part, (a, b) in enumerate(zip(at, at[1:]))
                if b > a
            ],
            _MESSAGE_TYPES,
        )

    def mark(key: tuple, texts: pa.Table) -> pa.Table:
        found = Grams(unpacked_texts(texts), min(order, MARKED)).hashes
        prints = np.sort(found >> np.uint64(HASH_BITS - bits))
        return messages(key[0].as_py(), prints[np.diff(prints, prepend=~prints[:1]) != 0], bits)

    def compare(key: tuple, sent: pa.Table) -> pa.Table:
        """Tell each group which of its fingerprints another group has."""
        start = np.uint64(key[0].as_py() << (bits - part_bits))
        seen = np.zeros(1 << (bits - part_bits), np.uint8)
        rows = list(zip(*(sent[c].to_pylist() for c in ("part", "grp", "n", "grams"))))
        for _, _, n, prints in rows:
            at = unpacked_sorted(prints, n) - start
            seen[at] += seen[at] < 2
        return _table(
            [(part, grp, n, np.packbits(seen[unpacked_sorted(prints, n) - start] > 1).tobytes(), None) for part, grp, n, prints in rows],
            _MESSAGE_TYPES,
        )

    def counted(texts: pa.Table, replies: pa.Table) -> tuple[Grams, list[np.ndarray]]:
        """A group's n-grams, and other groups' totals of those it asked for as far as they are there."""
        marks, totals = [np.zeros(0, bool)], []
        for _, n, shared, counts in sorted(zip(*(replies[c].to_pylist() for c in ("part", "n", "grams", "counts"))), key=lambda r: r[0]):
            if counts is None:
                marks.append(np.unpackbits(np.frombuffer(shared, np.uint8), count=n).astype(bool))
            else:
                totals.append(unpacked(counts, n).astype(np.int64))
        grams = Grams(unpacked_texts(texts), order)
        grams.count(np.concatenate(marks), bits)
        return grams, totals

    def ask(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        grams, _ = counted(texts, replies)
        return messages(key[0].as_py(), grams.asked_hashes, HASH_BITS, grams.totals[grams.asked])

    def add_up(key: tuple, sent: pa.Table) -> pa.Table:
        part, grp, sizes, found, counts = (sent[c].to_pylist() for c in sent.column_names)
        hashes = np.concatenate([unpacked_sorted(f, n) for f, n in zip(found, sizes)])
        _, place = np.unique(hashes, return_inverse=True)
        own = np.concatenate([unpacked(c, n) for c, n in zip(counts, sizes)]).astype(np.int64)
        replies = np.split(np.bincount(place, own)[place].astype(np.int64) - own, np.cumsum(sizes)[:-1])
        return _table([(p, g, n, None, packed(t)) for p, g, n, t in zip(part, grp, sizes, replies)], _MESSAGE_TYPES)

    def score(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        grams, totals = counted(texts, replies)
        if totals:
            grams.totals[grams.asked] += np.concatenate(totals)
        sums = np.bincount(grams.doc, grams.word_scores(words), len(grams.sizes))
        means = pa.array(sums / np.maximum(grams.sizes, 1), mask=grams.sizes == 0)
        return pa.Table.from_arrays([texts["doc_id"], pa.array(grams.sizes), pa.array(sums), means], schema=_SCORE_TYPES)

    # All three steps over the texts name the same grouping, so that Spark shuffles them once.
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("grp")
    texts = docs.select(group, "doc_id", "text").mapInArrow(packed_texts, _TEXTS).groupBy("grp")
    shared = texts.applyInArrow(mark, _MESSAGE).groupBy("part").applyInArrow(compare, _MESSAGE)
    asked = texts.cogroup(shared.groupBy("grp")).applyInArrow(ask, _MESSAGE)
    totals = asked.groupBy("part").applyInArrow(add_up, _MESSAGE)
    return texts.cogroup(shared.unionByName(totals).groupBy("grp")).applyInArrow(score, _SCORES)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under the five-gram model of all other documents."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
