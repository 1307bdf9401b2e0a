"""Collocations: phrases whose words stand together more often than chance would have it.

All texts of a language form one weighted graph. Its nodes are runs of words,
and an edge is the longest phrase (``LONGEST`` words at most) that starts at
some place of a text, linking the run it begins with to the one it ends with.
Edges are counted once, over all texts; every shorter count follows from them:
a phrase occurs as often as edges leave it, plus as often as a piece ends
with it, which shorter edges record. A phrase that always goes on, or always
comes, in the same way lies on an unbranched path, and only the longer phrase
of that path is reported.

Two passes read the texts. The first counts words, and pairs of neighbours by
a hash. Pairs too rare for any reported phrase then cut the texts into shorter
pieces, so the second pass counts only edges that a frequent phrase can lie
on. Rare pairs are told from a bitmap of bounded size; a pair that it takes
for frequent by mistake costs work and changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.llm.hashing import mixed, rows_of
from ledgerlift.llm.staging import Stage

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# Words taken together before their counts leave a task.
BLOCK_WORDS = 2_000_000
# Bits for each frequent pair, and the most bits of the bitmap (32 MB).
PAIR_BITS = 16
MOST_BITS = 1 << 28
# Bits in one value of Spark's bitmap functions.
CHUNK_BITS = 1 << 15
# Parts in which a language's best phrases are first picked.
TOP_PARTS = 64

BREAKS = b".,;:!?\n\x0b\x0c\r"
CAPITALS = bytes(range(65, 91))
LETTERS = bytes.maketrans(CAPITALS + BREAKS, CAPITALS.lower() + b"." * len(BREAKS))
COUNTS = pa.schema([("lang", pa.string()), ("word", pa.string()), ("pair", pa.int64()), ("n", pa.int64())])
EDGES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class _Numbers(dict):
    """Number of each word of one language in a block; 0 ends a piece."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]]):
        super().__init__({b".": 0})
        self.lang, self.words = lang, words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append((self.lang, word))
        return number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[str, bytes]], np.ndarray]]:
    """Texts as word numbers, each piece followed by 0, with the language and letters of every number."""
    words, langs, held, size = [("", b"")], {}, [], 0
    for text, lang in rows_of(batches):
        if lang not in langs:
            langs[lang] = _Numbers(lang, words)
        parts = (text.encode("utf-8", "replace").translate(LETTERS) + b".").replace(b".", b" . ").split()
        held.append(np.fromiter(map(langs[lang].__getitem__, parts), np.int64, len(parts)))
        size += len(parts)
        if size >= BLOCK_WORDS:
            yield words, np.concatenate(held)
            words, langs, held, size = [("", b"")], {}, [], 0
    if held:
        yield words, np.concatenate(held)


def _pairs(words: list[tuple[str, bytes]], numbers: np.ndarray) -> np.ndarray:
    """A hash for each place and the next; it means nothing where either is the end of a piece."""
    hashes = np.array([xxhash.xxh64_intdigest(word, zlib.crc32(lang.encode())) for lang, word in words], np.uint64)
    return mixed(mixed(hashes[numbers[:-1]]) + hashes[numbers[1:]]).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, numbers in _blocks(batches):
        counts = np.bincount(numbers, minlength=len(words))[1:]
        langs, letters = zip(*words[1:]) if len(words) > 1 else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(letters, pa.binary()).cast(pa.string()), pa.nulls(len(counts), pa.int64()), pa.array(counts)], schema=COUNTS
        )
        inside = (numbers[:-1] > 0) & (numbers[1:] > 0)
        pairs, counts = np.unique(_pairs(words, numbers)[inside], return_counts=True)
        none = pa.nulls(len(pairs), pa.string())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(pairs), pa.array(counts)], schema=COUNTS)


def _longest_phrases(words: list[tuple[str, bytes]], numbers: np.ndarray, kept: np.ndarray, longest: int) -> pa.RecordBatch:
    """Each distinct longest phrase of two words or more with its count; ``kept`` tells the pairs not to cut at."""
    length, going = np.ones(len(numbers), np.int64), np.ones(len(numbers), bool)
    for k in range(longest - 1):
        going = going & np.append(kept[k:], np.zeros(k + 1, bool))[: len(numbers)]
        length += going
    at = np.flatnonzero(length > 1)
    length, key = length[at], numbers[at]
    for k in range(1, longest):
        following = np.where(length > k, numbers[np.minimum(at + k, len(numbers) - 1)], 0)
        key = np.unique(key * len(words) + following, return_inverse=True)[1]
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    spans = [numbers[a : a + n].tolist() for a, n in zip(at[first].tolist(), length[first].tolist())]
    phrases = pa.array([b" ".join([words[w][1] for w in span]) for span in spans], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array([words[span[0]][0] for span in spans], pa.string()), phrases, pa.array(counts)], schema=EDGES)


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """Bytes of a bitmap with the bit of every hash in ``pairs`` set; its length is bounded."""
    wanted = max(CHUNK_BITS, min(MOST_BITS, PAIR_BITS * pairs.count()))
    bits = 1 << (wanted - 1).bit_length()
    place = F.pmod("pair", F.lit(bits)) + 1
    chunks = pairs.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("set"))
    found = np.zeros((bits // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for row in chunks.toLocalIterator():
        found[row.chunk - 1] = np.frombuffer(row["set"], np.uint8)
    return found.ravel()


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language by score, from columns ``text`` and ``lang``.

    Texts are split at ``. , ; : ! ?`` and line breaks into pieces, and those
    at spaces and tabs into words, with A-Z lower-cased. A phrase has 2 to
    ``longest`` words and occurs ``min_count`` times or more. Cut in two, its
    score is 1000 times its count times all words of the language, over the
    counts of both parts, rounded down; the cut with the lowest score counts.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (counts of the parts), ``n`` (words of the language) and ``score``. A null
    language is ``und``, a null text is empty. Repeated rows count each time.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    stage = Stage(spark, "phrases")
    texts = docs.select(F.coalesce("text", F.lit("")), F.coalesce(F.col("lang").cast("string"), F.lit("und")))

    # Each block's counts are combined already, so they are dealt by key before Spark adds them up.
    counted = texts.mapInArrow(_count_words, "lang string, word string, pair long, n long").repartition("lang", "word", "pair")
    counted = stage.write(counted.groupBy("lang", "word", "pair").agg(F.sum("n").alias("n")))
    frequent = counted.where(F.col("n") >= min_count)
    bits = spark.sparkContext.broadcast(_bitmap(frequent.where("pair IS NOT NULL")))

    def edges_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = bits.value
        for words, numbers in _blocks(batches):
            place = _pairs(words, numbers) & (8 * len(bitmap) - 1)
            known = (bitmap[place >> 3] >> (place & 7)) & 1 == 1
            yield _longest_phrases(words, numbers, known & (numbers[:-1] > 0) & (numbers[1:] > 0), longest)

    edges = texts.mapInArrow(edges_of, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.size(F.split("phrase", " "))
    flow = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(2), size)).alias("size"))
    flow = flow.groupBy("lang", F.expr("substring_index(phrase, ' ', size)").alias("phrase"), "size").agg(F.sum("n").alias("a"))
    phrases = stage.write(flow.where(F.col("a") >= min_count))

    single = frequent.where("word IS NOT NULL").select("lang", F.col("word").alias("phrase"), F.col("n").alias("a"))
    totals = counted.where("word IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    scored = _best_cut(phrases, single.unionByName(phrases.drop("size")), totals)
    return _ranked(scored.join(_inner(phrases), ["lang", "phrase"], "left_anti"), top)


def _inner(phrases: DataFrame) -> DataFrame:
    """Phrases inside a path without branches: one word more, before or after, and still the same count."""
    wider = phrases.where("size > 2").select("lang", "a", F.explode(F.expr(
        "array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")).alias("phrase"))
    return wider.join(phrases, ["lang", "phrase", "a"], "left_semi")


def _best_cut(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase at its lowest-scoring cut, the earliest of equal ones; products stay exact in 38 digits."""
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumns(
        {"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")}
    )
    part = lambda text, count: counts.select("lang", F.col("phrase").alias(text), F.col("a").alias(count))
    sized = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(CAST(a AS DECIMAL(19)) * n * 1000) DIV (CAST(l AS DECIMAL(19)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    return sized.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The best ``top`` phrases of each language, picked in parts first, so that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))
    for group in (["lang", part], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all documents, per language."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
