"""Near-duplicate vectors through product quantisation, with an exact check of every candidate.

An index is fitted on a bounded sample: coarse cells, and for each subspace of
a vector's offset from its cell a small codebook. Every vector is filed under
its nearest cell as one byte per subspace. A search then looks up the distance
to each code in a table instead of computing it, and only candidates within
reach are compared by exact cosine.

Which cells to probe follows from the plane between a cell and the query's own:
a cell is skipped only if that plane is out of reach, as all its vectors then
are. The table distance is allowed the error that each code is known to have.
So no link is lost, however the vectors are spread. Where they vary evenly in
many directions few planes are out of reach; cells are therefore large, so that
a vector is sent to few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ledgerlift.llm.components import connected_components
from ledgerlift.llm.hashing import map_groups, map_rows
from ledgerlift.llm.staging import Stage

LEAST_COSINE = 0.93
SUBSPACES = 8
CODES = 256
SAMPLE_VECTORS = 20_000
# Vectors of the largest label that share a cell, on average.
VECTORS_A_CELL = 4000
MOST_CELLS = 512
BLOCK_VECTORS = 4000
ROUNDS = 8
SLACK = 1e-6

_FILED = pa.schema([("label", pa.int64()), ("cell", pa.int64()), ("block", pa.int64()), ("query", pa.int32()), ("vec_id", pa.int64()), ("copies", pa.int64()), ("codes", pa.binary()), ("error", pa.float64()), ("vector", pa.binary())])
FILED = "label long, cell long, block long, query int, vec_id long, copies long, codes binary, error double, vector binary"
_FOUND = pa.schema([("vec_id", pa.int64()), ("n_links", pa.int64()), ("other", pa.int64())])


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` to every centre."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1), 0)


def _centres(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres; fewer than ``k`` when ``x`` has fewer rows."""
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(ROUNDS):
        own = _nearest(x, centres).argmin(1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class VectorIndex:
    """Coarse cells and the codebook of each subspace of the offsets from them."""

    cells: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, seed: int = 5) -> VectorIndex:
        rng = np.random.default_rng(seed)
        centres = _centres(sample, cells, rng)
        offsets = sample - centres[_nearest(sample, centres).argmin(1)]
        return cls(centres, [_centres(part, CODES, rng) for part in np.array_split(offsets, min(SUBSPACES, sample.shape[1]), axis=1)])

    def parts(self, offsets: np.ndarray) -> list[np.ndarray]:
        return np.array_split(offsets, len(self.books), axis=1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell, codes and distance to the coded place of each vector."""
        own = _nearest(x, self.cells).argmin(1)
        parts = self.parts(x - self.cells[own])
        codes = np.stack([_nearest(p, b).argmin(1) for p, b in zip(parts, self.books)], 1)
        left = np.concatenate([p - b[c] for p, b, c in zip(parts, self.books, codes.T)], 1)
        return own, codes.astype(np.uint8), np.sqrt((left**2).sum(1))

    def probes(self, x: np.ndarray, reach: float) -> np.ndarray:
        """Which cells can hold a vector within ``reach`` of each row of ``x``; its own always can."""
        away = _nearest(x, self.cells)
        own = away.argmin(1)
        between = np.sqrt(_nearest(self.cells, self.cells))[own]
        plane = (away - away[np.arange(len(x)), own][:, None]) / (2 * np.maximum(between, 1e-12))
        return plane <= reach + SLACK

    def distances(self, query: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to coded vectors of a cell, by table look-up."""
        tables = [_nearest(p, b) for p, b in zip(self.parts(query - self.cells[cell]), self.books)]
        return np.sqrt(sum(t[:, c] for t, c in zip(tables, codes.T)))


def _unit(vectors: list[bytes], kind: str) -> np.ndarray:
    """Vectors of length 1, in double precision, from the raw numbers of non-zero ones."""
    x = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors link when their labels are equal and not null and their cosine,
    in double precision, is at least ``least`` (above 0). Null, empty and zero
    vectors and those with null or non-finite components link with nothing,
    nor do vectors of different lengths. Equal vectors are searched for once
    and counted by their copies. An empty table gives no rows.
    """
    spark, stage = vectors.sparkSession, Stage(vectors.sparkSession, "vectors")
    # Single-precision numbers travel as they are, in half the space.
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType == FloatType() else "<f8"
    given = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    marks = [F.xxhash64("v", F.lit(i)) for i in (1, 2)]
    rows = given.withColumn("v", F.when(usable, F.col("v"))).withColumns({"m1": marks[0], "m2": marks[1]})
    rows = stage.write(rows)
    distinct = rows.where("v IS NOT NULL AND vec_id IS NOT NULL").groupBy("label", "m1", "m2").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.any_value("v").alias("v")
    )
    distinct = stage.write(distinct)
    labels = distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("width"))
    largest, width = labels.agg(F.max("n"), F.max("width")).first()

    if largest:
        index = _fitted(distinct, largest, width)
        found = stage.write(_found(distinct, index, width, least, kind))
        links = connected_components(found.where("other IS NOT NULL").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    else:
        found = spark.createDataFrame([], "vec_id long, n_links long, other long")
        links = spark.createDataFrame([], "node long, component long")
    counts = found.groupBy(F.col("vec_id").alias("_of")).agg(F.sum("n_links").alias("others"))
    classes = distinct.join(counts, F.col("vec_id") == F.col("_of"), "left").join(links, F.col("vec_id") == F.col("node"), "left")
    classes = classes.select(
        "label", "m1", "m2",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    joined = rows.withColumn("label", F.when(F.col("v").isNotNull() & F.col("vec_id").isNotNull(), F.col("label"))).join(classes, ["label", "m1", "m2"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _fitted(distinct: DataFrame, largest: int, width: int) -> VectorIndex:
    """The index for labels of up to ``largest`` vectors, fitted on at most ``SAMPLE_VECTORS`` drawn by a hash of their id."""
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("v").toPandas()["v"]
    x = np.zeros((len(sample), width))
    for i, v in enumerate(sample):
        x[i, : len(v)] = np.asarray(v) / np.abs(v).max()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return VectorIndex.fit(x, min(MOST_CELLS, -(-largest // VECTORS_A_CELL)))


def _found(distinct: DataFrame, index: VectorIndex, width: int, least: float, kind: str) -> DataFrame:
    """Links per vector and block searched, and edges that join what links join."""
    shared = distinct.sparkSession.sparkContext.broadcast(index)
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))

    def filed(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Each vector once under its cell, and as a query under every cell to probe."""
        for vec_id, label, copies, v in rows:
            raw = np.zeros(width, kind)
            raw[: len(v)] = v
            raw = raw.tobytes()
            x = _unit([raw], kind)
            group = label * 65536 + len(v) % 65536
            cells, codes, error = shared.value.encode(x)
            yield group, int(cells[0]), 0, 0, vec_id, copies, codes.tobytes(), float(error[0]), raw
            for cell in np.flatnonzero(shared.value.probes(x, reach)[0]).tolist():
                yield group, cell, 0, 1, vec_id, copies, None, None, raw

    rows = map_rows(distinct.select("vec_id", "label", "copies", "v"), filed, FILED, _FILED)
    # A cell is cut into blocks of vectors, and its queries go to every block.
    rows = rows.alias("r")
    sizes = rows.where("query = 0").groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks"))
    placed = rows.join(sizes, ["label", "cell"])
    own = F.array(F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    blocks = F.when(F.col("query") == 0, own).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = placed.withColumn("block", F.explode(blocks)).select(*_FILED.names)

    def search(key: tuple, members: Iterator[tuple]) -> Iterator[tuple]:
        filed, queries = [], []
        for row in members:
            if row[3] == 0:
                filed.append(row)
                continue
            queries.append(row)
            if len(queries) == 1000:
                yield from _compared(shared.value, key[1], filed, queries, reach, least, kind)
                queries = []
        if queries and filed:
            yield from _compared(shared.value, key[1], filed, queries, reach, least, kind)

    return map_groups(placed, ["label", "cell", "block"], ["query", "vec_id"], search, "vec_id long, n_links long, other long", _FOUND)


def _compared(index: VectorIndex, cell: int, filed: list[tuple], queries: list[tuple], reach: float, least: float, kind: str) -> Iterator[tuple]:
    """For each query its number of links in the block, and a spanning set of the links."""
    if not filed:
        return
    ids, copies = np.array([r[4] for r in filed]), np.array([r[5] for r in filed])
    codes = np.frombuffer(b"".join(r[6] for r in filed), np.uint8).reshape(len(filed), -1)
    errors, x = np.array([r[7] for r in filed]), _unit([r[8] for r in filed], kind)
    asked, q = np.array([r[4] for r in queries]), _unit([r[8] for r in queries], kind)
    near = index.distances(q, cell, codes) <= reach + errors + SLACK
    linked = np.zeros_like(near)
    for i in np.flatnonzero(near.any(1)):
        at = np.flatnonzero(near[i])
        linked[i, at] = (x[at] @ q[i] >= least) & (ids[at] != asked[i])
    counts = linked @ copies
    group = np.arange(len(filed))
    for i in np.flatnonzero(counts):
        at = np.flatnonzero(linked[i])
        joined, first = np.unique(group[at], return_index=True)
        group[np.isin(group, joined)] = joined[0]
        # One link into each group that the query joins is enough for the components.
        yield int(asked[i]), int(counts[i]), int(ids[at[first[0]]])
        for j in at[first[1:]]:
            yield int(asked[i]), 0, int(ids[j])


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
