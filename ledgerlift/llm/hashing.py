"""Hashes of words and word runs in numpy, and rows read back in sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KEPT_WORDS = 400_000


class _WordHashes(dict):
    """64-bit hash of each word, kept per Python worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


@lru_cache(maxsize=1)
def _known() -> _WordHashes:
    return _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, with A-Z lower-cased; empty for null."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(_known().__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over all of them, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; none when there are fewer."""
    runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        runs = mixed(runs + words[i : i + len(runs)])
    return runs


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, a few hundred converted at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 2000) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of at most ``most`` rows."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == most:
            yield batch()
            held = []
    if held:
        yield batch()


def map_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, types: pa.Schema, most: int = 2000) -> DataFrame:
    """Run ``work`` over the rows of each partition; ``schema`` and ``types`` name the same columns."""
    return df.mapInArrow(lambda batches: in_batches(work(rows_of(batches)), types, most), schema)


def map_groups(df: DataFrame, keys: list[str], order: list[str], work: Callable[[tuple, Iterator[tuple]], Iterator[tuple]], schema: str, types: pa.Schema) -> DataFrame:
    """Run ``work`` over each group of ``keys``, whose rows stream in ``order``.

    ``keys`` must be the first columns of ``df``. Many small groups share a
    task, and no group is held as a whole unless ``work`` does so.
    """
    dealt = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def each(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, members in groupby(rows, key=lambda row: row[: len(keys)]):
            yield from work(key, members)

    return map_rows(dealt, each, schema, types)
