"""Whitening of embeddings: their strongest directions, each scaled to unit deviation.

The directions come from Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X. Starting from a random direction v, products Xv and X'u alternate,
and what they leave over after taking out all earlier directions gives the
next one. Tasks hold X; each computes its rows' share of u = Xv and, with
those values still at hand, their share of X'u, so one pass over the vectors
serves both products and no column as long as the data is kept. The small
bidiagonal matrix that arises has the singular values of X; its own
decomposition, on the driver, yields components and deviations.

One start can't tell two components of equal deviation apart, so a new start,
at right angles to all components found, follows until it brings no stronger one.

Vectors are rounded down to steps of 1/256 first. Sums over them are then
exact, and copies count once in all statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from ledgerlift.llm.staging import Stage

COMPONENTS = 4
STEPS = 256
SEED = 17
# Share of the largest singular value that a component's remainder may have.
PRECISION = 1e-15
# Entries beyond this many steps don't count as numbers of an embedding.
MOST_STEPS = 1 << 31


@dataclass
class Whitening:
    """What describes the distinct vectors and turns a vector into its whitened components."""

    count: int
    sums: np.ndarray  # exact, one Python integer a dimension
    directions: np.ndarray  # one unit vector a row, strongest first
    variances: np.ndarray
    explained: np.ndarray  # shares of the whole variance
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def stepped(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``steps``: each usable vector in whole steps, rounded down.

    Null vectors and those with null, non-finite or huge entries are left out,
    as are vectors whose length isn't the most common one (the greater of equally common ones).
    """
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double") * STEPS) < MOST_STEPS - 1, F.lit(False)))
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS).cast("int"))
    rows = vectors.select("vec_id", F.when(usable, whole).alias("steps")).where("size(steps) > 0")
    common = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("steps") == common["size"]) if common else rows


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, share: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all tasks of what ``share`` makes of their vectors: a row of numbers, at most a few per dimension."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = share(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    parts = rows.mapInArrow(each, f"at int, value {kind}").groupBy("at").agg(F.sum("value"))
    return np.array([total for _, total in sorted(parts.collect())])


def _apart(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its share of ``others``, taken out twice for full precision."""
    if others:
        basis = np.array(others)
        for _ in range(2):
            vector = vector - basis.T @ (basis @ vector)
    return vector


def _bidiagonalise(
    product: Callable[[np.ndarray], np.ndarray], found: list[np.ndarray], wanted: int, size: int, random, weakest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Strongest singular values and right vectors at right angles to ``found``.

    It ends early once the strongest is clearly below ``weakest``, as none of them matters then.

    ``product`` gives X'Xp for a combination p of right vectors, for which u = Xp.
    Each u is kept as its p and as X'u, from which it's made orthogonal to all earlier ones.
    """
    right, made, back, alphas, betas = [], [], [], [], []
    v = _apart(random.standard_normal(size), found)
    v /= np.linalg.norm(v)
    while True:
        right.append(v)
        p = v - betas[-1] * made[-1] if made else v
        z = product(p)
        for _ in range(2 if made else 0):
            shares = np.array(back) @ p
            p, z = p - np.array(made).T @ shares, z - np.array(back).T @ shares
        alpha = np.sqrt(max(p @ z, 0.0))
        alphas.append(alpha)
        full = len(right) + len(found) == size
        if alpha > PRECISION * max(alphas):
            made.append(p / alpha)
            back.append(z / alpha)
            v = _apart(back[-1] - alpha * v, found + right)
        beta = np.linalg.norm(v) if alpha > PRECISION * max(alphas) else 0.0
        left, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        left_over = beta * np.abs(left[-1, :wanted])
        below = values[0] + 100 * left_over[0] < weakest
        if full or below or beta <= PRECISION * values[0] or (len(values) > wanted and left_over.max() <= PRECISION * values[0]):
            return values[:wanted], turned[:wanted] @ np.array(right)
        betas.append(beta)
        v /= beta


def fit_whitening(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector of ``steps`` once; None when there are none.

    Components without any variance are left out, so fewer may be found.
    """
    distinct = Stage(steps.sparkSession, "whitening").write(steps.select("steps").distinct())
    sums = _summed(distinct, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), "long")
    if not len(sums):
        return None
    *sums, count = sums.tolist()
    mean = np.array([s / count for s in sums])
    total = _summed(distinct, lambda x: np.array([((x - mean) ** 2).sum()]), "double")[0] / count

    def product(p: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred @ p) @ centred

        return _summed(distinct, share, "double") / count

    random, found, values = np.random.default_rng(SEED), [], []
    while total and len(found) < len(mean):
        weakest = sorted(values, reverse=True)[components - 1] if len(values) >= components else 0.0
        more, directions = _bidiagonalise(product, found, components, len(mean), random, weakest)
        found, values = found + list(directions), values + list(more)
        if more[0] <= max(weakest, PRECISION * max(values)):
            break
    order = np.argsort(-np.array(values), kind="stable")[:components]
    order = [i for i in order if values[i] > 1e-12 * max(values)]
    directions = np.array(found)[order].reshape(-1, len(mean))
    variances = np.array(values)[order] ** 2
    fitted = Whitening(count, np.array(sums, object), directions, variances, variances / (total or 1.0), 0.0)
    fitted.identity_error = _identity_error(distinct, fitted)
    return fitted


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Largest entry by which the covariance of whitened vectors differs from the identity."""
    size = len(fitted.variances)
    if not size:
        return 0.0
    mean, scaled = fitted.mean, fitted.directions.T / np.sqrt(fitted.variances)

    def share(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    sums = _summed(distinct, share, "double") / fitted.count
    covariance = sums[: size * size].reshape(size, size) - np.outer(sums[size * size :], sums[size * size :])
    return float(np.abs(covariance - np.eye(size)).max())


def apply_whitening(steps: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and the array ``whitened`` of every row, repeated ones included.

    ``deviation`` sums (count * steps - sums) squared over the dimensions, exactly.
    """
    mean, scaled = fitted.mean, fitted.directions.T / np.sqrt(fitted.variances)
    id_field = steps.schema["vec_id"]
    id_type = to_arrow_type(id_field.dataType)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            exact = ((x.astype(object) * fitted.count - fitted.sums) ** 2).sum(axis=1)
            white = (x - mean) @ scaled
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            columns = [batch.column(0).cast(id_type), pa.array(map(Decimal, exact), pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    schema = StructType([id_field, StructField("deviation", DecimalType(38, 0)), StructField("whitened", ArrayType(DoubleType()))])
    return steps.select("vec_id", "steps").mapInArrow(each, schema)


WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, with the figures of the fit.

    ``deviation`` is null where it takes more than 63 bits. An empty table gives no rows.
    """
    steps = stepped(vectors)
    fitted = fit_whitening(steps, components)
    if fitted is None:
        return steps.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, WHITENED.split(", "))])
    rows = apply_whitening(steps, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in fitted.explained])
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of all embeddings."""
    return whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))
