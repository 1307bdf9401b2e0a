"""Exactly-once file sinks for ``foreachBatch`` and reading them back.

Structured Streaming replays a micro-batch after a failure with the same
epoch id. Each sink here writes a micro-batch to its own ``epoch=<id>``
folder with overwrite, so a replay replaces the folder and a row is never
written twice; together with the query checkpoint, a stop and restart at any
point loses and doubles nothing.

Keyed tables (totals per transaction, per account) are kept as an upsert log:
every micro-batch writes the new values of the keys it touched, and the
current table is the row from the latest epoch per key (merge on read),
so no micro-batch rewrites untouched keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.session import join_path

EPOCH = "epoch"


def epoch_path(path: str, epoch_id: int) -> str:
    return join_path(path, f"{EPOCH}={epoch_id}")


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its own epoch folder, replacing a replayed one."""
    df.write.mode("overwrite").parquet(epoch_path(path, epoch_id))


def epoch_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing (transformed) micro-batches to ``path``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch if transform is None else transform(batch), path, epoch_id)

    return write


def latest_by_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest epoch (the current state of an upsert log)."""
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    latest = log.groupBy(*keys).agg(F.max(F.struct(EPOCH, *values)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
