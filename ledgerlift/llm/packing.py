"""Documents packed into training sequences of a fixed length with little padding.

Each task deals its documents at random into a few open groups and packs a
group once it holds enough tokens, so no shuffle is needed and memory stays
bounded however long the input or a text is. Within a group, a document
longer than a sequence fills whole sequences first; what remains is placed
first-fit decreasing, with a tournament tree finding the first sequence that
has room. Sequences left with a larger gap are then filled by cutting the
documents of the emptiest ones.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
OPEN_GROUPS = 4
GROUP_TOKENS = 2_000_000
LARGEST_GAP = 16
ID_BYTES = 4

PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class RoomTree:
    """Tournament tree over the room left in each bin; finds the first bin with enough."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.best = [room] * (2 * self.leaves)

    def first_fit(self, need: int) -> int:
        """Take ``need`` from the first bin that has it and return the bin's number."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.best[node] < need:
                node += 1
        found = node - self.leaves
        self.best[node] -= need
        while node > 1:
            node //= 2
            self.best[node] = max(self.best[2 * node], self.best[2 * node + 1])
        return found


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS, gap: int = LARGEST_GAP) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document's position, start in it, length).

    ``lengths`` are positive. Every token of every document lies in exactly
    one piece; no sequence exceeds ``size``, and all but the last have at most
    ``gap`` places free.
    """
    full = [[(i, s, size)] for i, n in enumerate(lengths) for s in range(0, n - size + 1, size)]
    rest = sorted(((n % size, i) for i, n in enumerate(lengths) if n % size), key=lambda x: (-x[0], x[1]))
    tree = RoomTree(len(rest), size)
    bins: list[list[tuple[int, int, int]]] = []
    for n, i in rest:
        at = tree.first_fit(n)
        if at == len(bins):
            bins.append([])
        bins[at].append((i, lengths[i] - n, n))
    filled = lambda pieces: sum(p[2] for p in pieces)
    bins.sort(key=filled, reverse=True)
    low, high = 0, len(bins) - 1
    free = size - filled(bins[0]) if bins else 0
    while low < high:
        if free <= gap:
            low += 1
            free = size - filled(bins[low])
        elif not bins[high]:
            high -= 1
        else:
            i, start, n = bins[high].pop()
            part = min(n, free)
            bins[low].append((i, start, part))
            free -= part
            if part < n:
                bins[high].append((i, start + part, n - part))
    return full + [b for b in bins if b]


def _packed(batches: Iterator[pa.RecordBatch], path: str, end_id: int, size: int, names: pa.Schema) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    deal, coder = random.Random(task), encoder(path)
    end = end_id.to_bytes(ID_BYTES, "little")
    groups: list[list[tuple]] = [[] for _ in range(OPEN_GROUPS)]
    held = [0] * OPEN_GROUPS
    made = task << 40

    def pack(group: list[tuple]) -> Iterator[pa.RecordBatch]:
        nonlocal made
        rows, waiting = [], 0
        for pieces in pack_lengths([len(ids) // ID_BYTES for _, ids in group], size):
            at = 0
            for i, start, n in pieces:
                key, ids = group[i]
                rows.append((key, start, n, ids[start * ID_BYTES : (start + n) * ID_BYTES], len(ids) // ID_BYTES, made, at))
                at += n
                waiting += n
            made += 1
            if waiting >= GROUP_TOKENS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), names)], schema=names)
                rows, waiting = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), names)], schema=names)

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = coder.encode(text.as_py()) + end
            g = deal.randrange(OPEN_GROUPS)
            groups[g].append((key, ids))
            held[g] += len(ids) // ID_BYTES
            if held[g] >= GROUP_TOKENS:
                yield from pack(groups[g])
                groups[g], held[g] = [], 0
    yield from pack([doc for group in groups for doc in group])


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a sequence.

    A document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone. ``ids`` holds the piece's ids as little-endian unsigned
    32-bit integers. Null and repeated ``doc_id`` values are packed like any
    other row; other columns of ``docs`` are not carried. An empty table gives
    no rows.
    """
    types = {"start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
    key = pa.string() if dict(docs.dtypes)["doc_id"] == "string" else pa.int64()
    names = pa.schema([("doc_id", key), *types.items()])
    schema = f"doc_id {'string' if key == pa.string() else 'long'}, {PIECE}"
    path = tokenizer or default_tokenizer()
    slim = docs.select(F.col("doc_id").cast("string" if key == pa.string() else "long"), F.col("text"))
    return slim.mapInArrow(lambda batches: _packed(batches, path, end_id, size, names), schema)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece with its place and checksum."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
