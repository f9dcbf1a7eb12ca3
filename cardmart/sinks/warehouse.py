"""A warehouse of typed Parquet tables that are replaced atomically.

Every write goes to a fresh version folder under the table's folder.  Only
after the write has fully succeeded is the version committed: a one-line
record is appended under ``_commits`` and the catalog table is pointed at
the new folder.  A failed or interrupted write therefore leaves the previous
version in place (never an empty or half-written table), a rerun simply
writes another version, and a new session finds the latest committed version
from the commit records.  The staged version is also what a publish reads
from, so a table is never overwritten while it is being read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmart import schemas

TABLES: dict[str, StructType] = {
    "branch": schemas.BRANCH,
    "credit": schemas.CREDIT,
    "customer": schemas.CUSTOMER,
    "loan": schemas.LOAN,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns by name, in the table's declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Typed tables under ``root``, registered in the catalog as ``<database>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "cardmart"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # -------------------------------------------------------------- locations
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _commits(self, table: str) -> str:
        return f"{self.table_dir(table)}/_commits"

    def current_version(self, table: str) -> str | None:
        """Folder of the latest committed version, or None before the first commit."""
        try:
            row = self.spark.read.text(self._commits(table)).agg(F.max("value")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row[0] if row else None

    def _new_version(self, table: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.table_dir(table)}/v{stamp}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------------ DDL
    def ensure(self, tables: dict[str, StructType] | None = None) -> None:
        """Create the namespace and the typed tables if absent (an empty first version)."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        for table, schema in (tables or TABLES).items():
            location = self.current_version(table)
            if location is None:
                location = self._write_version(table, self.spark.createDataFrame([], schema))
            name = f"{self.database}.{table}"
            if not self.spark.catalog.tableExists(name):
                self.spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
            else:
                self._point(table, location)

    # ---------------------------------------------------------------- writes
    def _write_version(self, table: str, df: DataFrame) -> str:
        version = self._new_version(table)
        df.write.mode("errorifexists").parquet(version)
        self.spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
            self._commits(table))
        return version

    def _point(self, table: str, location: str) -> None:
        name = f"{self.database}.{table}"
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(name)

    def replace(self, table: str, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``table``, commit it and refresh its view."""
        schema = schema or TABLES[table]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        version = self._write_version(table, conform(df, schema))
        name = f"{self.database}.{table}"
        if self.spark.catalog.tableExists(name):
            self._point(table, version)
        else:
            self.spark.catalog.createTable(name, path=version, source="parquet", schema=schema)
        stored = self.spark.read.parquet(version)
        stored.createOrReplaceTempView(table)
        return stored

    def replace_partitioned(self, table: str, df: DataFrame, column: str, value,
                            schema: StructType | None = None) -> DataFrame:
        """Write ``df`` as a new version laid out in folders by ``value`` (a Column).

        The folder column ``column`` is derived from the rows, so readers that
        filter on it (see :meth:`read_partition`) list and read only the
        matching folders.  The table is exposed as a view, without the
        folder column; it is not put in the catalog.
        """
        schema = schema or TABLES[table]
        version = self._new_version(table)
        conform(df, schema).withColumn(column, value.cast("string")).write.partitionBy(column).parquet(version)
        self.spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
            self._commits(table))
        stored = self._read_partitioned(version, schema, column).drop(column)
        stored.createOrReplaceTempView(table)
        return stored

    def _read_partitioned(self, location: str, schema: StructType, column: str) -> DataFrame:
        from pyspark.sql.types import StringType, StructField

        full = StructType(schema.fields + [StructField(column, StringType())])
        return self.spark.read.schema(full).parquet(location)

    def read_partition(self, table: str, column: str, value: str, schema: StructType | None = None) -> DataFrame:
        """The rows of one folder of a partitioned table (pruned at listing time)."""
        location = self.current_version(table)
        if location is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        part = self._read_partitioned(location, schema or TABLES[table], column)
        return part.where(F.col(column) == F.lit(value)).drop(column)

    # ----------------------------------------------------------------- reads
    def read(self, table: str) -> DataFrame:
        """The latest committed version of a table."""
        location = self.current_version(table)
        if location is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        return self.spark.read.parquet(location)

    def register_views(self, tables: list[str] | None = None) -> None:
        """Expose tables to SQL by their short names (branch, credit, customer, loan)."""
        for table in tables or list(TABLES):
            self.read(table).createOrReplaceTempView(table)
