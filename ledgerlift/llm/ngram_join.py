"""Groups of documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Equal shingle sets are reduced to one set first. Each set then enters
``BANDS`` buckets, keyed by ``BAND_HASHES`` minima of hash permutations of its
shingles; two sets at the threshold share a bucket except with a chance below
one in a billion. In a bucket, a signature tree finds the pairs that link:
every node holds the combined bitmap of its sets' shingles and their range of
sizes, and walking two nodes down together drops pairs of nodes whose largest
possible overlap is too small. What remains is compared exactly.

Only groups matter, not every pair, so a bucket whose sets already belong to
one group is left alone, and large families of near copies cost few
comparisons. A large bucket is split into blocks: first each block is searched
with a few sets that all blocks share, then, if its sets still belong to
several groups, each pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.components import connected_components
from ledgerlift.llm.hashing import map_groups, map_rows, mixed, run_hashes, word_hashes
from ledgerlift.llm.staging import Stage
from ledgerlift.session import bounded_broadcast

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BANDS = 40
BAND_HASHES = 4
# Buckets searched before all others; they tie most near copies together.
FIRST_BANDS = 3
BLOCK_SETS = 2000
SHARED_SETS = 16
SIGNATURE_WORDS = 64
LEAVES_AT_ONCE = 200_000

SETS = "doc_id long, n_shingles long, first_hash long, second_hash long, keys array<long>"
_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("first_hash", pa.int64()), ("second_hash", pa.int64()), ("keys", pa.list_(pa.int64()))])
_MEMBERS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("doc_id", pa.int64()), ("component", pa.int64()), ("shingles", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text; a text of fewer words is one shingle."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def band_keys(shingles: np.ndarray) -> list[int]:
    """Keys of the buckets that a set of shingles enters."""
    seeds = mixed(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64))
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    odd = (seeds | np.uint64(1))[:, None]
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        least = np.minimum(least, ((part[None, :] ^ seeds[:, None]) * odd).min(1))
    bands = least.reshape(BANDS, BAND_HASHES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_HASHES):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
    return keys.view(np.int64).tolist()


def overlap_links(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    if 100 * min(len(a), len(b)) < LEAST_PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= LEAST_PERCENT * (len(a) + len(b) - shared)


class SignatureTree:
    """Binary tree over sets, in which similar sets should stand side by side.

    Level 0 holds the sets themselves. A node's largest overlap with another
    is the number of bitmap positions both have, plus the shingles that share
    a position with another one of their set.
    """

    def __init__(self, sets: list[np.ndarray]):
        n, bits = len(sets), SIGNATURE_WORDS * 64
        marks = np.zeros((n, bits), bool)
        for i, s in enumerate(sets):
            marks[i, s % np.uint64(bits)] = True
        sizes = np.array([len(s) for s in sets])
        level = (np.packbits(marks, axis=1).view(np.uint64), sizes, sizes, sizes - marks.sum(1))
        self.levels = [level]
        while len(level[1]) > 1:
            pairs = lambda x, join: join.reduceat(x, np.arange(0, len(x), 2), axis=0)
            level = tuple(pairs(x, f) for x, f in zip(level, (np.bitwise_or, np.minimum, np.maximum, np.maximum)))
            self.levels.append(level)

    def possible(self, depth: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which pairs of nodes of a level may hold a linking pair of sets."""
        bits, least, most, hidden = self.levels[depth]
        overlap = np.bitwise_count(bits[i] & bits[j]).sum(1, dtype=np.int64) + np.minimum(hidden[i], hidden[j])
        needed = LEAST_PERCENT * (least[i] + least[j])
        near = (100 * most[i] >= LEAST_PERCENT * least[j]) & (100 * most[j] >= LEAST_PERCENT * least[i])
        return near & ((100 + LEAST_PERCENT) * overlap >= needed)

    def pairs(self, apart) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may link, walking down from the root against itself.

        ``apart(depth, i, j)`` tells which pairs of nodes still hold sets of
        different groups; the others are dropped.
        """
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            depth, i, j = waiting.pop()
            if len(i) > LEAVES_AT_ONCE // 4:
                half = len(i) // 2
                waiting += [(depth, i[half:], j[half:]), (depth, i[:half], j[:half])]
                continue
            keep = apart(depth, i, j)
            i, j = i[keep], j[keep]
            keep = self.possible(depth, i, j)
            i, j = i[keep], j[keep]
            if not len(i):
                continue
            if depth == 0:
                yield i, j
                continue
            below = len(self.levels[depth - 1][1])
            left, right = np.repeat(2 * i, 4) + np.tile([0, 0, 1, 1], len(i)), np.repeat(2 * j, 4) + np.tile([0, 1, 0, 1], len(j))
            keep = (left <= right) & (right < below)
            if depth == 1:
                keep &= left < right
            waiting.append((depth - 1, left[keep], right[keep]))


def linked_sets(sets: list[np.ndarray], groups: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions that link and together join all groups that links join.

    ``groups`` tells which sets are known to belong together.
    """
    root = {g: g for g in groups}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    links: list[tuple[int, int]] = []

    def compare(i: int, j: int) -> None:
        a, b = find(groups[i]), find(groups[j])
        if a != b and overlap_links(sets[i], sets[j]):
            root[max(a, b)] = min(a, b)
            links.append((i, j))

    # Similar sets tend to share their smallest shingles, so sorting by them puts families together.
    order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())
    for i, j in zip(order, order[1:]):
        compare(i, j)
    if len({find(g) for g in groups}) == 1:
        return links
    for i in order[1:]:
        compare(order[0], i)
    tree = SignatureTree([sets[i] for i in order])

    def apart(depth: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Nodes whose sets all belong to one and the same group hold nothing new."""
        own = np.unique([find(groups[k]) for k in order], return_inverse=True)[1]
        least, most = own, own
        for _ in range(depth):
            pairs = np.arange(0, len(least), 2)
            least, most = np.minimum.reduceat(least, pairs), np.maximum.reduceat(most, pairs)
        return (np.minimum(least[i], least[j]) != np.maximum(most[i], most[j]))

    for left, right in tree.pairs(apart):
        for i, j in zip(left.tolist(), right.tolist()):
            compare(order[i], order[j])
    return links


def _describe(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        shingles = shingle_set(text)
        if not len(shingles):
            yield doc_id, 0, None, None, None
            continue
        whole = [int(np.bitwise_xor.reduce(mixed(shingles + np.uint64(k)))) for k in (1, 2)]
        yield doc_id, len(shingles), *(np.array(whole, np.uint64).view(np.int64).tolist()), band_keys(shingles)


def _search(key: tuple, members: Iterator[tuple]) -> Iterator[tuple]:
    ids, groups, sets = [], [], []
    for _, _, doc_id, component, shingles in members:
        ids.append(doc_id)
        groups.append(component)
        sets.append(np.frombuffer(shingles, np.uint64))
    for i, j in linked_sets(sets, groups):
        yield ids[i], ids[j]


def _blocks(all_pairs: bool) -> Column:
    """Blocks of a bucket of ``n`` sets that a set is searched in."""
    count = F.ceil(F.col("n") / BLOCK_SETS)
    own = F.pmod(F.xxhash64("doc_id"), count)
    every = F.sequence(F.lit(0).cast("long"), count - 1)
    if all_pairs:
        return F.transform(every, lambda other: F.least(own, other) * count + F.greatest(own, other))
    shared = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < SHARED_SETS
    return F.when(shared, every).otherwise(F.array(own))


def _links(docs: DataFrame, sets: DataFrame, groups: DataFrame | None, bands: int, stage: Stage) -> DataFrame:
    """Links found in the first ``bands`` buckets of each set, where these still hold several groups."""
    rows = sets.select("doc_id", F.explode(F.slice("keys", 1, bands)).alias("bucket"))
    if groups is None:
        rows = rows.withColumn("component", F.col("doc_id"))
    else:
        rows = rows.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "bucket", F.coalesce("component", "doc_id").alias("component")
        )
    buckets = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("members"),
    ).where("low < high")
    # Of buckets with the same members, one is searched.
    buckets = buckets.groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    places = rows.join(buckets, "bucket").select("doc_id", "component", "bucket", F.explode(_blocks(groups is not None)).alias("block"))
    searched = places.groupBy(F.col("doc_id").alias("_id"), "component").agg(F.collect_list(F.struct("bucket", "block")).alias("places"))
    # Few documents share a bucket: while they are, their texts are picked out without a shuffle.
    searched = bounded_broadcast(stage.write(searched))

    def members(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, component, places in rows:
            shingles = shingle_set(text).tobytes()
            for place in places:
                yield place["bucket"], place["block"], doc_id, component, shingles

    texts = docs.select("doc_id", "text").join(searched, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "component", "places")
    sent = map_rows(texts, members, "bucket long, block long, doc_id long, component long, shingles binary", _MEMBERS, 500)
    return stage.write(map_groups(sent, ["bucket", "block"], ["doc_id"], _search, "a long, b long", _LINKS))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Words are split at ASCII white space and A-Z is lower-cased. Null, empty
    and blank texts have no shingles and link with nothing. Rows with a null
    ``doc_id`` are returned on their own, without a component; rows that
    repeat an id count as one document as far as its links go. Other columns
    are not carried.
    """
    stage = Stage(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = stage.write(map_rows(docs, _describe, SETS, _SETS, 500))
    same = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("first_hash", "second_hash")
    sets = stage.write(same.agg(F.min(F.struct("doc_id", "keys")).alias("s")).select("first_hash", "second_hash", "s.doc_id", "s.keys"))

    links = _links(docs, sets, None, FIRST_BANDS, stage)
    groups = stage.write(connected_components(links))
    links = links.unionByName(_links(docs, sets, groups, BANDS, stage))
    groups = connected_components(links)

    named = sets.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "first_hash", "second_hash", F.coalesce("component", "doc_id").alias("component_id")
    )
    return described.join(named, ["first_hash", "second_hash"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
