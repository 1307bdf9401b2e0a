"""A stored journal that corrections are merged into, batch by batch.

The table is split into parts by a hash of the line key. A batch adds its
winning corrections to the parts that they fall into, and readers apply them
to the part's lines. Once these parts hold many corrections beside their
lines, the batch rewrites them with all corrections applied. What a batch
writes goes into a version folder of its own:

    <path>/<batch>-of-<parts>-<token>/_part=<n>/...           lines
    <path>/<batch>-of-<parts>-<token>.changes/_part=<n>/...   corrections

A version counts once Spark has marked its write as complete, and a part's
rows are those of the latest version with its lines and of the corrections
after that. So readers never see half
a batch, and a batch that was stopped or delivered again changes nothing
twice. Replaced parts stay on disk.

A corrected line is stored with the correction that won. A deleted line stays
as a marker, so that an older correction arriving later can't bring it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ledgerlift.operators.corrections import KEY, MERGED_COLUMNS, VALUES, latest_winners, winners
from ledgerlift.operators.membership import materialize
from ledgerlift.schema import CORRECTIONS, JOURNAL
from ledgerlift.session import bounded_broadcast, join_path, list_dirs, path_exists

ROWS_PER_PART = 1_000_000
# Number of the version that holds the journal as first stored.
FIRST = -1
PART = "_part"
# Ends the name of a version that holds corrections only.
CHANGES = ".changes"
# Parts are rewritten when they have one correction beside so many lines.
LINES_PER_CHANGE = 10
STORED = StructType(
    [*(JOURNAL[c] for c in (*KEY, *VALUES)), CORRECTIONS["correction_id"], StructField("change_type", StringType()), StructField("changed_at", TimestampType())]
)


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of each batch that was written to its end."""
    complete = [name for name in list_dirs(spark, path) if path_exists(spark, join_path(path, name, "_SUCCESS"))]
    return {int(name.split("-of-")[0]): name for name in complete}


def _parts(versions: dict[int, str]) -> int:
    return int(versions[FIRST].split("-of-")[1].split("-")[0])


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(parts))


def _write(rows: DataFrame, path: str, batch: int, parts: int, kind: str = "") -> None:
    split = rows.select(*STORED.names, _part(parts).alias(PART)).repartition(PART)
    split.write.partitionBy(PART).parquet(join_path(path, f"{batch}-of-{parts}-{uuid.uuid4().hex[:12]}{kind}"))


def _stored(spark: SparkSession, path: str, versions: dict[int, str], only: set[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Stored lines of all parts, or of ``only`` some, and the corrections to apply to them."""
    lines: dict[str, str] = {}
    changes: dict[str, list[str]] = {}
    for batch in sorted(versions):
        folder = join_path(path, versions[batch])
        for name in list_dirs(spark, folder):
            if only is not None and int(name.removeprefix(f"{PART}=")) not in only:
                continue
            if folder.endswith(CHANGES):
                changes.setdefault(name, []).append(join_path(folder, name))
            else:
                lines[name] = join_path(folder, name)
                changes.pop(name, None)
    read = lambda folders: spark.read.schema(STORED).parquet(*folders) if folders else spark.createDataFrame([], STORED)
    return read(list(lines.values())), read([folder for part in changes.values() for folder in part])


def _merged(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Lines with the corrections applied, markers of deleted lines included."""
    won = latest_winners(lines.where("change_type IS NOT NULL").unionByName(changes))
    untouched = lines.where("change_type IS NULL").join(bounded_broadcast(changes.select(*KEY)), KEY, "left_anti")
    return untouched.select(*STORED.names).unionByName(won.select(*STORED.names))


def create_merged_table(journal: DataFrame, path: str, rows_per_part: int = ROWS_PER_PART) -> None:
    """Store the journal at ``path``, unless a complete copy is there already."""
    if FIRST not in _versions(journal.sparkSession, path):
        missing = [F.lit(None).cast(STORED[c].dataType).alias(c) for c in ("correction_id", "change_type", "changed_at")]
        _write(journal.select(*KEY, *VALUES, *missing), path, FIRST, journal.count() // rows_per_part + 1)


def merge_batch(corrections: DataFrame, path: str, batch: int) -> None:
    """Merge one batch of corrections into the table; a batch number merged before is skipped.

    Of all corrections of a line, in this batch and before it, the one with
    the latest ``changed_at``, then the larger ``correction_id``, counts.
    """
    spark = corrections.sparkSession
    versions = _versions(spark, path)
    if batch in versions:
        return
    parts = _parts(versions)
    new = materialize(winners(corrections).drop("corrections"), "batch-winners")
    touched = {row[0] for row in new.select(_part(parts)).distinct().collect()}
    if not touched:
        return
    lines, changes = _stored(spark, path, versions, touched)
    changes = changes.unionByName(new)
    if changes.count() * LINES_PER_CHANGE < lines.count():
        _write(new, path, batch, parts, CHANGES)
    else:
        _write(_merged(lines, changes), path, batch, parts)


def read_merged_table(spark: SparkSession, path: str) -> DataFrame:
    """The journal with every batch so far merged in."""
    rows = _merged(*_stored(spark, path, _versions(spark, path)))
    return rows.where("change_type IS NULL OR change_type <> 'delete'").select(*MERGED_COLUMNS)
