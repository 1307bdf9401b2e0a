"""Token ids in length-delimited binary record files with an offset index.

A record is framed like this, all numbers little-endian:

    length of the body      8 bytes
    masked CRC-32 of those  4 bytes
    body                    document id (8), 1 if it is null (1), bytes per id (1), ids
    masked CRC-32 of it     4 bytes
    newline                 1 byte

A checksum is masked (rotated and shifted by a constant) so that a record
whose body holds framed records is still told apart from its own frame. Files
follow each other in ascending document id, and so do the records in each.
The index, a Parquet table beside them, says where every record lies, so a
reader can fetch records in any order without reading the files through.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.llm.tokens import default_tokenizer, encoder
from ledgerlift.session import bounded_broadcast, new_work_dir

END_ID = 2
# Most records in a file, which a reader takes in as a whole.
FILE_RECORDS = 20_000
# Fewest documents worth a task of their own.
TASK_DOCS = 1000
HEAD = struct.Struct("<QI")
BODY = struct.Struct("<qBB")
CHECK = struct.Struct("<I")
MASK = 0xA282EAD8

INDEX = "doc_id long, file string, position long, size long, n_tokens long, before_in_file long, ids_crc32 long"
SEQUENCE = "doc_id long, file string, before_in_file long, ids binary"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One record without its newline; ``ids`` are little-endian unsigned 32-bit integers.

    Ids that all fit in two bytes are stored in two bytes each.
    """
    values = np.frombuffer(ids, "<u4")
    width = 2 if not len(values) or values.max() < 1 << 16 else 4
    body = BODY.pack(doc_id or 0, doc_id is None, width) + values.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(body))
    return length + CHECK.pack(masked_crc(length)) + body + CHECK.pack(masked_crc(body))


def unframe(data: memoryview, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id, ids and end position of the record at ``at``; raises ValueError if it is damaged."""
    length, check = HEAD.unpack_from(data, at)
    start = at + HEAD.size
    if masked_crc(data[at : at + 8]) != check or start + length + CHECK.size > len(data):
        raise ValueError(f"damaged record length at byte {at}")
    body = data[start : start + length]
    if masked_crc(body) != CHECK.unpack_from(data, start + length)[0]:
        raise ValueError(f"damaged record at byte {at}")
    doc_id, null, width = BODY.unpack_from(body)
    return None if null else doc_id, np.frombuffer(body[BODY.size :], f"<u{width}"), start + length + CHECK.size + 1


def in_id_order(docs: DataFrame) -> DataFrame:
    """``docs`` sorted in partitions that follow each other in ascending id; null ids come first.

    The ranges are found from the ids alone, so texts are read once.
    """
    most = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(most, docs.count() // TASK_DOCS))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    below = F.filter(F.lit(bounds or []).cast("array<bigint>"), lambda bound: bound < F.col("doc_id"))
    return docs.repartitionById(parts, F.least(F.size(below), F.lit(parts - 1))).sortWithinPartitions("doc_id")


def write_records(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text, end it with ``end_id`` and write the records and their index under ``path``.

    A null text counts as empty. Null ids come first; repeated ids and rows
    each get a record of their own. An empty table gives no records.
    """
    coder = tokenizer or default_tokenizer()
    end = end_id.to_bytes(4, "little")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(coder).encode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = zip(part.column(0).to_pylist(), part.column(1))
                yield pa.RecordBatch.from_pydict({"record": pa.array([frame(k, encode(t.as_py()) + end) for k, t in rows], pa.binary())})

    ordered = in_id_order(docs.select(F.col("doc_id").cast("long"), "text"))
    # A string column is written byte for byte, and Spark commits whole files only.
    records = ordered.mapInArrow(frames, "record binary").select(F.col("record").cast("string"))
    records.write.option("maxRecordsPerFile", FILE_RECORDS).text(f"{path}/records")
    spark = docs.sparkSession
    index = _files(spark, path).mapInArrow(_entries, INDEX)
    index.write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/records").select("path", "content")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Every record of the files: its id, file, place, size, ids, and the ids before it in the file."""
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, at, before = memoryview(content.as_buffer()), 0, 0
            while at < len(data):
                doc_id, ids, end = unframe(data, at)
                yield doc_id, name, at, end - at, ids, before
                at, before = end, before + len(ids)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_INDEX = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("position", pa.int64()), ("size", pa.int64()), ("n_tokens", pa.int64()), ("before_in_file", pa.int64()), ("ids_crc32", pa.int64())])
_SEQUENCE = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("before_in_file", pa.int64()), ("ids", pa.binary())])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(((k, f, at, size, len(ids), before, zlib.crc32(ids.astype("<u4"))) for k, f, at, size, ids, before in _records(batches)), _INDEX)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(((k, f, before, ids.astype("<u4").tobytes()) for k, f, _, _, ids, before in _records(batches)), _SEQUENCE)


def _with_starts(rows: DataFrame, path: str) -> DataFrame:
    """Rows of records with ``start``: the ids of all records before them."""
    spark = rows.sparkSession
    totals = spark.read.parquet(f"{path}/index").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # One row per file. Names hold the number of the task and that of its file.
    numbers = [F.regexp_extract("file", pattern, 1).cast("int") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)[^/]*$")]
    order = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("file_start"))
    return rows.join(bounded_broadcast(starts), "file").withColumn("start", F.col("file_start") + F.col("before_in_file"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: ``doc_id``, ``start`` (ids of all records before it) and ``ids``.

    Checksums are verified; a damaged record fails the job.
    """
    return _with_starts(_files(spark, path).mapInArrow(_sequences, SEQUENCE), path).select("doc_id", "start", "ids")


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every record, as found when the files were read back for the index."""
    return _with_starts(spark.read.parquet(f"{path}/index"), path).select("doc_id", "start", "n_tokens", "ids_crc32")


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """``doc_id`` and ``ids`` of every record in a random order that ``seed`` fixes.

    Only index rows are shuffled; each task then fetches its records from
    their places in the files.
    """
    order = spark.read.parquet(f"{path}/index").select("file", "position", "size")
    drawn = order.withColumn("_at", F.xxhash64(F.lit(seed), "file", "position")).orderBy("_at").drop("_at")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        opened: dict[str, pa.NativeFile] = {}

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, position, size in zip(*(c.to_pylist() for c in batch.columns)):
                    if name not in opened:
                        store, inner = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", name))
                        opened[name] = store.open_input_file(inner)
                    doc_id, ids, _ = unframe(memoryview(opened[name].read_at(size, position)))
                    yield doc_id, ids.astype("<u4").tobytes()

        yield from _batches(rows(), pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())]))

    return drawn.mapInArrow(fetch, "doc_id long, ids binary")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records in a new shared folder and report what the files hold."""
    path = new_work_dir(spark, "token-records")
    write_records(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_summary(spark, path)
