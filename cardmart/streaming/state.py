"""Per-batch versioned state for ``foreachBatch`` sinks.

Streaming jobs keep small derived tables (totals, winning edits) that every
micro-batch updates.  Batch N reads the state committed by the latest batch
before N and writes its own version; a commit record (batch id and folder)
is appended only after the version is fully written.  Replaying a batch
after a failure recomputes it from the same earlier state, so nothing is
counted twice, and a restart resumes from whatever was committed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchVersions:
    """A table whose versions are tied to micro-batch ids."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, initial: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.initial = initial

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch long, path string").option("sep", "\t").csv(
                f"{self.root}/_commits")
        except AnalysisException:
            return None

    def _path_before(self, batch_id: int | None) -> str | None:
        commits = self._commits()
        if commits is None:
            return None
        if batch_id is not None:
            commits = commits.where(F.col("batch") < batch_id)
        row = commits.orderBy(F.col("batch").desc(), F.col("path").desc()).first()
        return row["path"] if row else None

    def before(self, batch_id: int | None) -> DataFrame:
        """The state committed by the latest batch before ``batch_id`` (None: the latest)."""
        path = self._path_before(batch_id)
        if path is not None:
            return self.spark.read.schema(self.schema).parquet(path)
        if self.initial is not None:
            return self.initial
        return self.spark.createDataFrame([], self.schema)

    def latest(self) -> DataFrame:
        return self.before(None)

    def commit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write this batch's version, then record it; returns the written version."""
        path = f"{self.root}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(path)
        self.spark.createDataFrame([(batch_id, path)], "batch long, path string").coalesce(1).write.mode(
            "append").option("sep", "\t").csv(f"{self.root}/_commits")
        return self.spark.read.schema(self.schema).parquet(path)


class BatchLog:
    """An append-only log with one committed folder per micro-batch.

    A batch writes its rows to a fresh folder and then records it; a replay
    of the same batch writes another folder and records that one too, and
    readers take one recorded folder per batch.  Nothing is ever deleted or
    overwritten, so a crash at any point leaves the log consistent.
    """

    _COMMITS = "batch long, path string"

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        path = f"{self.root}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(path)
        self.spark.createDataFrame([(batch_id, path)], self._COMMITS).coalesce(1).write.mode(
            "append").option("sep", "\t").csv(f"{self.root}/_commits")

    def paths(self, before: int | None = None) -> list[str]:
        """One committed folder per batch, optionally only of batches before ``before``."""
        try:
            commits = self.spark.read.schema(self._COMMITS).option("sep", "\t").csv(f"{self.root}/_commits")
        except AnalysisException:
            return []
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        return [r[0] for r in commits.groupBy("batch").agg(F.max("path").alias("p")).select("p").collect()]

    def read(self, before: int | None = None) -> DataFrame:
        paths = self.paths(before)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
