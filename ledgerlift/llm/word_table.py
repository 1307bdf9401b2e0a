"""Encoding and decoding texts through a table of distinct words.

For tokenizers that drop white space and never join what it parts, a text's
ids are those of its words in turn. Texts are split into words where they
lie. Each word then goes to the task that its hash names, which encodes it
once however many texts hold it, and its ids come back to all places where it
stood. Texts themselves never move: what moves is each word once per block of
texts, and the numbers that stand for the words of a text.

Blocks are written to the shared folder before words are looked up, so a lost
task finds the same numbers again.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from ledgerlift.llm.hashing import in_batches, rows_of
from ledgerlift.llm.staging import Stage

# Words of the texts that form one block, and words whose ids are put in place at a time.
BLOCK_WORDS = 4_000_000
PLACED_WORDS = 500_000
# New words that go through the tokenizer in one call.
ENCODED_AT_ONCE = 20_000
# Tasks that split texts, for each task that encodes words.
SPLITS_PER_BUCKET = 2
ZSTD = pa.Codec("zstd", 9)


def default_tokenizer() -> str:
    """Path of the 49k vocabulary of lower-case words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def plain_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, set to neither cut nor fill up its output."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def squeeze(data: bytes) -> bytes:
    """Compressed bytes that know their own length."""
    return len(data).to_bytes(8, "little") + ZSTD.compress(data, asbytes=True)


def expand(data: bytes) -> bytes:
    return ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def pack(numbers: np.ndarray) -> list[bytes]:
    """Numbers from 0 up in compressed parts of seven bits; a part holds only numbers that go on in it."""
    parts, longer = [], True
    while longer:
        goes_on = numbers > 127
        parts.append(squeeze((numbers & 127 | goes_on << 7).astype(np.uint8).tobytes()))
        numbers, longer = numbers[goes_on] >> 7, goes_on.any()
    return parts


def unpack(parts: list[bytes]) -> np.ndarray:
    numbers = np.zeros(0, np.int64)
    for part in reversed(parts):
        bits = np.frombuffer(expand(part), np.uint8).astype(np.int64)
        higher, numbers = numbers, bits & 127
        numbers[bits > 127] |= higher << 7
    return numbers


class _Seen(dict):
    """Number of each word in order of its first place."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _block(doc_ids: list, places: list[np.ndarray], seen: _Seen, buckets: int) -> Iterator[tuple]:
    """Rows of one block: its texts as word numbers, and its words by bucket."""
    name, numbers = uuid.uuid4().hex, np.concatenate(places)
    words = list(seen)
    # Frequent words get small numbers and equally frequent ones stand in order, as both compress well.
    often = np.bincount(numbers, minlength=len(words)).tolist()
    order = sorted(range(len(words)), key=lambda i: (-often[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    yield name, None, doc_ids, pack(np.array([len(p) for p in places])), pack(rank[numbers]), None
    dealt = np.array([zlib.crc32(words[i]) % buckets for i in order], np.int64)
    for bucket in np.unique(dealt).tolist():
        members = np.flatnonzero(dealt == bucket)
        yield name, bucket, None, None, pack(np.diff(members, prepend=0)), squeeze(b"\n".join([words[order[i]] for i in members.tolist()]))


def _split(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple]:
    doc_ids, places, seen, size = [], [], _Seen(), 0
    for doc_id, text in rows_of(batches):
        # Only ASCII white space is cut at here; the tokenizer deals with any other.
        words = text.encode("utf-8", "replace").split()
        doc_ids.append(doc_id)
        places.append(np.fromiter(map(seen.__getitem__, words), np.int64, len(words)))
        size += len(words) + 1
        if size >= BLOCK_WORDS:
            yield from _block(doc_ids, places, seen, buckets)
            doc_ids, places, seen, size = [], [], _Seen(), 0
    if doc_ids:
        yield from _block(doc_ids, places, seen, buckets)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Ids of each block's words; a bucket's blocks follow each other and share what is encoded."""
    tokenizer, known, current = plain_tokenizer(path), {}, None
    for block, bucket, numbers, packed in rows_of(batches):
        if bucket != current:
            known, current = {}, bucket
        words = expand(packed).split(b"\n")
        new = [word for word in words if word not in known]
        for start in range(0, len(new), ENCODED_AT_ONCE):
            part = new[start : start + ENCODED_AT_ONCE]
            coded = tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            known.update(zip(part, (np.array(c.ids, "<u4").tobytes() for c in coded)))
        ids = [known[word] for word in words]
        row = block, numbers, pack(np.array([len(i) // 4 for i in ids])), squeeze(b"".join(ids))
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], ["block", "numbers", "sizes", "ids"])


def _place(texts: pa.Table, words: pa.Table) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids of each text of one block, its words' ids put where they stand."""
    row = texts.slice(0, 1).to_pylist()[0]
    per_text, numbers = unpack(row["sizes"]), unpack(row["numbers"])
    answers = [(np.cumsum(unpack(w["numbers"])), unpack(w["sizes"]), np.frombuffer(expand(w["ids"]), "<i4")) for w in words.to_pylist()]
    most = sum(len(a[0]) for a in answers)
    sizes, starts, before = np.zeros(most, np.int64), np.zeros(most, np.int64), 0
    for members, counts, ids in answers:
        sizes[members] = counts
        starts[members] = before + np.cumsum(counts) - counts
        before += len(ids)
    pool = np.concatenate([a[2] for a in answers]) if answers else np.zeros(0, np.int32)
    ends, doc_ids = np.cumsum(per_text), texts["doc_ids"].chunk(0).flatten()
    first = 0
    while first < len(per_text):
        begin = ends[first] - per_text[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + PLACED_WORDS, "right")))
        there = numbers[begin : ends[last - 1]]
        counts = sizes[there]
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = pool[np.repeat(starts[there] - upto[:-1], counts) + np.arange(upto[-1])]
        offsets = upto[np.concatenate([[0], ends[first:last] - begin])]
        yield doc_ids.slice(first, last - first), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
        first = last


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole ``text``, without special tokens.

    A null text is empty and has no ids. Rows without an id or with a repeated
    one each get a row; ``doc_id`` may have any type. An empty table gives no rows.
    """
    path = tokenizer or default_tokenizer()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    buckets = texts.rdd.getNumPartitions() // SPLITS_PER_BUCKET + 1
    doc_id = docs.schema["doc_id"].dataType
    fields = [("block", StringType()), ("bucket", IntegerType()), ("doc_ids", ArrayType(doc_id)), ("sizes", ArrayType(BinaryType())), ("numbers", ArrayType(BinaryType())), ("words", BinaryType())]
    schema = StructType([StructField(*field) for field in fields])

    types = to_arrow_schema(schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(_split(batches, buckets), types, 1)

    blocks = Stage(docs.sparkSession, "word-table").write(texts.mapInArrow(split, schema))
    asked = blocks.where("bucket IS NOT NULL").select("block", "bucket", "numbers", "words")
    asked = asked.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    answers = asked.mapInArrow(lambda batches: _encode(batches, path), "block string, numbers array<binary>, sizes array<binary>, ids binary")
    split_texts = blocks.where("bucket IS NULL").select("block", "doc_ids", "sizes", "numbers")

    def place(texts: pa.Table, words: pa.Table) -> pa.Table:
        parts = list(_place(texts, words))
        return pa.table([pa.chunked_array(column) for column in zip(*parts)], ["doc_id", "ids"])

    result = StructType([StructField("doc_id", doc_id), StructField("ids", ArrayType(IntegerType()))])
    return split_texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(place, result)


def decoded(ids: Column, tokenizer: str | None = None) -> Column:
    """The text of an array of ids: each id is joined to its piece, and one space parts the pieces.

    Ids count up from 0, so the table of pieces is an array, and an id finds
    its row by place. Its size is that of the vocabulary. Ids outside it are skipped.
    """
    coder = plain_tokenizer(tokenizer or default_tokenizer())
    pieces = [coder.id_to_token(i) or "" for i in range(coder.get_vocab_size(with_added_tokens=True))]
    table = F.split(F.lit(" ".join(pieces)), " ")
    return F.array_join(F.transform(ids, lambda i: F.get(table, i)), " ")


def document_words(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksums of all documents' ids, and the checksum of what they decode to."""
    coded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids")), 256).alias("decoded_sha256"),
    )
