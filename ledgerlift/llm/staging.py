"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlift.session import delete_path, new_work_dir


class Stage:
    """Tables that one run writes to the shared folder and may drop again."""

    def __init__(self, spark, label: str):
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self.count = 0
        self.paths: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read back from storage."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that ``write`` of this object made and nothing needs any more."""
        delete_path(self.spark, self.paths.pop(id(stored)))
