"""Keeping or removing lines by membership in a set of transaction ids.

The id sets used here (unbalanced transactions, say) are aggregates of the
journal. They are written once to the shared folder, which cuts their
lineage and gives an exact row count cheaply; a set of proven small size is
broadcast, so the line side is filtered in place without a shuffle. For a
large set a bitmap of hashed ids, whose size has a bound, is broadcast
instead. Lines whose bit is not set are certainly not in the set and stay in
place; only the others are shuffled, for the exact test.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.session import BROADCAST_ROW_LIMIT, bounded_broadcast, new_work_dir

KEY = "_member_key"
# Bits of the bitmap for each id, and the most 64-bit slots that hold them.
BITS_PER_ID = 16
MOST_SLOTS = 1 << 21


@dataclass
class IdSet:
    """Ids written once; ``slots`` is their bitmap, for a set too large to broadcast."""

    ids: DataFrame
    slots: DataFrame | None = None
    slot_count: int = 0

    def split(self, lines: DataFrame, key: str) -> tuple[DataFrame | None, DataFrame]:
        """Lines certainly outside the set (None for a small set), and those that may be in it."""
        if self.slots is None:
            return None, lines
        place = _place(F.col(key).cast(self.ids.schema[KEY].dataType), self.slot_count)
        marked = lines.withColumns(dict(zip(("_slot", "_bit"), place))).join(F.broadcast(self.slots), "_slot", "left")
        possible = F.coalesce(F.bit_get("_bits", F.col("_bit")) == 1, F.lit(False))
        return marked.where(~possible).select(*lines.columns), marked.where(possible).select(*lines.columns)


def _place(key, slot_count: int) -> tuple:
    """Slot and bit of an id."""
    hashed = F.xxhash64(key)
    return F.pmod(hashed, F.lit(slot_count)), F.shiftrightunsigned(hashed, 58).cast("int")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet in a new folder of the shared folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def id_set(ids: DataFrame, key: str, carry: Sequence[str] = (), limit_rows: int = BROADCAST_ROW_LIMIT) -> IdSet:
    """An id set ready for membership joins: written once, broadcast when proven small.

    Pass the result to ``exclude_ids``/``keep_ids``/``flag_ids`` with
    ``prepared=True`` to reuse it across several joins.
    """
    side = materialize(ids.select(F.col(key).alias(KEY), *carry), "ids")
    shared = bounded_broadcast(side, limit_rows)
    if shared is not side:
        return IdSet(shared)
    slot_count = min(MOST_SLOTS, 1 << (side.count() * BITS_PER_ID // 64).bit_length())
    slot, bit = _place(F.col(KEY), slot_count)
    bits = side.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return IdSet(side, materialize(bits, "id-bitmap"), slot_count)


def _id_side(ids: DataFrame | IdSet, key: str, carry: Sequence[str], prepared: bool = False) -> IdSet:
    return ids if prepared else id_set(ids, key, carry)


def _condition(lines: DataFrame, side: DataFrame, key: str, null_safe: bool):
    return lines[key].eqNullSafe(side[KEY]) if null_safe else lines[key] == side[KEY]


def exclude_ids(
    lines: DataFrame, ids: DataFrame | IdSet, key: str, null_safe: bool = True, prepared: bool = False
) -> DataFrame:
    """Rows of ``lines`` whose ``key`` is not among ``ids[key]``.

    With ``null_safe`` a NULL key is removed when the id set holds NULL.
    """
    side = _id_side(ids, key, [], prepared)
    outside, possible = side.split(lines, key)
    left = possible.join(side.ids, _condition(possible, side.ids, key, null_safe), "left_anti")
    return left if outside is None else outside.unionByName(left)


def keep_ids(
    lines: DataFrame,
    ids: DataFrame | IdSet,
    key: str,
    null_safe: bool = True,
    carry: Sequence[str] = (),
    prepared: bool = False,
) -> DataFrame:
    """Rows of ``lines`` whose ``key`` is among ``ids[key]``, with ``carry`` columns of the id set."""
    side = _id_side(ids, key, carry, prepared)
    _, possible = side.split(lines, key)
    cond = _condition(possible, side.ids, key, null_safe)
    if not carry:
        return possible.join(side.ids, cond, "left_semi")
    return possible.join(side.ids, cond, "inner").drop(KEY)


def flag_ids(
    lines: DataFrame, ids: DataFrame | IdSet, key: str, flag: str, null_safe: bool = True, prepared: bool = False
) -> DataFrame:
    """``lines`` plus a boolean column ``flag``: whether the row's key is in the id set."""
    side = _id_side(ids, key, [], prepared)
    outside, possible = side.split(lines, key)
    members = side.ids.withColumn("_member", F.lit(True))
    joined = possible.join(members, _condition(possible, members, key, null_safe), "left")
    flagged = joined.withColumn(flag, F.col("_member").isNotNull()).drop(KEY, "_member")
    return flagged if outside is None else outside.withColumn(flag, F.lit(False)).unionByName(flagged)


def small_side(df: DataFrame, label: str = "small") -> DataFrame:
    """An aggregate computed once: written to the shared folder, then broadcast if proven small."""
    return bounded_broadcast(materialize(df, label))
