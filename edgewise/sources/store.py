"""Versioned tables and folders in the shared folder.

Each commit writes a new version folder, then appends a small pointer record
naming it; readers follow the newest pointer. Nothing is ever overwritten or
deleted, so a failed or interrupted write never leaves a half-written current
version, and earlier versions stay readable.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def pointers(self) -> str:
        return f"{self.path}/_pointers"

    def current_path(self) -> str | None:
        """The newest committed version folder, or None before the first commit."""
        try:
            rows = self.spark.read.text(self.pointers).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if not rows:
            return None
        return max(r[0] for r in rows).split(" ", 1)[1]

    def new_version_path(self) -> str:
        return f"{self.path}/v-{uuid.uuid4().hex}"

    def point_to(self, version: str) -> None:
        """Make ``version`` current by appending a pointer record (ordered by commit time)."""
        record = f"{time.time_ns():020d} {version}"
        (self.spark.createDataFrame([(record,)], "value string").coalesce(1)
         .write.mode("append").text(self.pointers))

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        current = self.current_path()
        if current is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(current)

    def commit(self, df: DataFrame, partition_by: list[str] | None = None,
               schema: T.StructType | None = None) -> DataFrame:
        """Write ``df`` as the new current version and return it read back."""
        version = self.new_version_path()
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        self.point_to(version)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(version)
