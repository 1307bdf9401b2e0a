"""Session-level helpers: the shared work folder and bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
# A chart of accounts or a list of unbalanced transactions is normally far
# below this; above it the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000
# The same side's largest size, so that few but very long rows are not broadcast either.
BROADCAST_BYTE_LIMIT = 64 << 20


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Only a local-mode
    session without that setting gets a fresh local folder, since a
    machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ledgerlift-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused sub-folder of the shared folder for one job's outputs."""
    return join_path(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path this job created itself."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically rename ``src`` to ``dst``; raises ``OSError`` when the file system refuses."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jsrc = jvm.org.apache.hadoop.fs.Path(src)
    fs = jsrc.getFileSystem(conf)
    if not fs.rename(jsrc, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if missing."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def bounded_broadcast(
    df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT, limit_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast only after proving that its rows and bytes are within the bounds.

    The check reads at most ``limit_rows + 1`` rows and takes their length as
    JSON for their size. Above a bound the frame is returned unmarked and
    Spark plans a shuffle join (with adaptive skew handling) instead.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
    n, held = df.limit(limit_rows + 1).agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(df) if n <= limit_rows and held <= limit_bytes else df


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    Only when ``source`` (a plain scan feeding ``df``; ``df`` itself when not
    given) has fewer partitions than that, a small input read as one file
    say, is ``df`` repartitioned; a large input already has more partitions
    and passes through unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    probe = df if source is None else source
    return df.repartition(cores) if probe.rdd.getNumPartitions() < cores else df
