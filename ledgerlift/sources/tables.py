"""Stored ledger tables: load, load-if-absent, batch append, drop and SQL.

A stored table lives under ``<warehouse>/<name>``: every load writes a new
``version-<time>-<id>`` Parquet folder there and the session catalog entry
``<name>`` points at the newest completed version. Spark's file committer
writes ``_SUCCESS`` only when a write job commits, so a version without it is
an interrupted load and is ignored: no later run mistakes a partial table for
a complete one, and a failed reload leaves the previous version in use.
Replaced versions are kept, never deleted. Tables are registered by path, so
a new session finds them again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlift.session import bounded_broadcast, delete_path, join_path, list_dirs, path_exists, rename_path

SUCCESS = "_SUCCESS"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_location(warehouse: str, name: str) -> str:
    return join_path(warehouse, name)


VERSION_PREFIX = "version-"
# Ends the name of a bucketed version, before the number of buckets and their column.
BUCKETS = ".buckets-"


def current_version(spark: SparkSession, warehouse: str, name: str) -> str | None:
    """Path of the newest completed version of the table, or None."""
    base = table_location(warehouse, name)
    versions = [d for d in list_dirs(spark, base) if d.startswith(VERSION_PREFIX)]
    for version in sorted(versions, reverse=True):
        path = join_path(base, version)
        if path_exists(spark, join_path(path, SUCCESS)):
            return path
    return None


def is_complete(spark: SparkSession, warehouse: str, name: str) -> bool:
    """Whether a committed write of the table exists."""
    return current_version(spark, warehouse, name) is not None


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry if it exists (the files of a path table stay)."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")


def register(spark: SparkSession, warehouse: str, name: str) -> None:
    """Register the newest completed version under ``name`` in the session catalog."""
    drop_table(spark, name)
    location = current_version(spark, warehouse, name)
    columns = buckets = ""
    if BUCKETS in location:
        count, column = location.rsplit(BUCKETS, 1)[1].split("-", 1)
        fields = spark.read.parquet(location).schema.fields
        columns = "(" + ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in fields) + ")"
        buckets = f"CLUSTERED BY ({_ident(column)}) INTO {count} BUCKETS"
    path = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_ident(name)} {columns} USING parquet {buckets} LOCATION '{path}'")


def load_table(
    spark: SparkSession, df: DataFrame, warehouse: str, name: str, bucket_by: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Replace the stored table with ``df`` (columns and types as given) and return it read back.

    The catalog entry is dropped first; the rows go to a new version folder,
    which becomes current only once its write has committed.

    With ``bucket_by`` rows are shuffled once, now, into ``buckets`` (by
    default one for each shuffle partition) by that column. Totals per value
    of it then need no shuffle, as often as they are computed.
    """
    drop_table(spark, name)
    version = f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = join_path(table_location(warehouse, name), version)
    if bucket_by is None:
        df.write.mode("errorifexists").parquet(path)
    else:
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = df.repartition(count, bucket_by).write.bucketBy(count, bucket_by).format("parquet")
        dealt.option("path", f"{path}{BUCKETS}{count}-{bucket_by}").saveAsTable(_ident(name))
    register(spark, warehouse, name)
    return spark.table(name)


def fingerprint(df: DataFrame) -> str:
    """Tells whether two tables hold the same rows, repeated ones included, in whatever order."""
    columns = [F.col(_ident(c)) for c in df.columns]
    row = [*columns, *[c.isNull() for c in columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2)]
    return "-".join(map(str, df.agg(F.count(F.lit(1)), *sums).first()))


def source_changed(spark: SparkSession, df: DataFrame, warehouse: str, name: str) -> bool:
    """Whether ``df`` holds other rows than the stored table.

    The stored version's fingerprint is kept beside it, so it is computed once.
    """
    version = current_version(spark, warehouse, name)
    base, folder = version.rsplit("/", 1)
    kept = [join_path(base, d) for d in list_dirs(spark, base) if d.startswith(f"fingerprint-{folder}")]
    kept = [path for path in kept if path_exists(spark, join_path(path, SUCCESS))]
    if not kept:
        kept = [join_path(base, f"fingerprint-{folder}-{uuid.uuid4().hex[:8]}")]
        stored = fingerprint(spark.read.parquet(version))
        spark.createDataFrame([(stored,)], "value string").coalesce(1).write.text(kept[0])
    return spark.read.text(kept[0]).first().value != fingerprint(df)


def load_if_absent(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: str,
    replace: bool = False,
    reload_changed: bool = False,
) -> dict[str, bool]:
    """Load each table only when no completed copy is stored; returns which were loaded.

    Each table is checked on its own. A present table is left untouched, and
    is (re)registered in the catalog, even when its source changed, unless
    ``reload_changed`` asks to compare their rows.
    """
    loaded = {}
    for name, df in tables.items():
        stored = is_complete(spark, warehouse, name)
        if replace or not stored or (reload_changed and source_changed(spark, df, warehouse, name)):
            load_table(spark, df, warehouse, name)
            loaded[name] = True
        else:
            # The catalog may still name the same table of another warehouse.
            register(spark, warehouse, name)
            loaded[name] = False
    return loaded


def read_stored(spark: SparkSession, warehouse: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The newest completed version of a stored table."""
    location = current_version(spark, warehouse, name)
    if location is None:
        raise FileNotFoundError(f"no completed version of table {name} under {warehouse}")
    df = spark.read.parquet(location)
    return df.select(*columns) if columns else df


def append_batches(
    spark: SparkSession,
    df: DataFrame,
    warehouse: str,
    name: str,
    batch_column: str = "batch_id",
    columns: list[str] | None = None,
) -> list[int]:
    """Append every batch of ``df`` not yet stored, each batch whole or not at all.

    The table is partitioned by ``batch_column``; one directory per batch. New
    batches are written in one job to a staging folder inside the table
    (ignored by readers, as its name starts with ``_``), then each batch's
    directory is renamed into place, in ascending batch order. A rename is
    atomic, so a stop leaves every batch either fully present or absent, and a
    rerun skips the batches already present. Rows bind to the table's columns
    by position. Returns the batch ids appended by this call.
    """
    location = table_location(warehouse, name)
    present = {
        int(d.split("=", 1)[1])
        for d in list_dirs(spark, location)
        if d.startswith(f"{batch_column}=") and d.split("=", 1)[1].lstrip("-").isdigit()
    }
    if columns is not None:
        df = df.toDF(*columns)
    todo = df
    if present:
        stored = spark.createDataFrame([(b,) for b in sorted(present)], f"{batch_column} bigint")
        todo = df.join(bounded_broadcast(stored), batch_column, "left_anti").select(*df.columns)
    staging = join_path(location, f"_staging-{uuid.uuid4().hex[:12]}")
    todo.write.partitionBy(batch_column).mode("errorifexists").parquet(staging)
    staged = sorted(
        int(d.split("=", 1)[1]) for d in list_dirs(spark, staging) if d.startswith(f"{batch_column}=")
    )
    for batch in staged:
        target = join_path(location, f"{batch_column}={batch}")
        if not path_exists(spark, target):
            rename_path(spark, join_path(staging, f"{batch_column}={batch}"), target)
    delete_path(spark, staging)
    return staged


def read_batches(spark: SparkSession, warehouse: str, name: str, schema: StructType) -> DataFrame:
    """The appended table with its columns in table order and types."""
    location = table_location(warehouse, name)
    df = spark.read.option("basePath", location).parquet(join_path(location, "*=*"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def insert_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append ``df`` to the registered table ``name``, binding columns by position."""
    df.write.insertInto(name)


def sql_query(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run a user-written query over the stored tables (Spark SQL dialect)."""
    return spark.sql(query, args=args) if args else spark.sql(query)


def sql_statement(spark: SparkSession, statement: str, args: dict | None = None) -> None:
    """Run a statement that creates, fills or drops stored tables; errors propagate."""
    (spark.sql(statement, args=args) if args else spark.sql(statement)).collect()
