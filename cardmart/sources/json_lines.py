"""JSON-lines scans bound to a fixed schema.

One JSON object per line; the schema is given, never inferred.  A malformed
line fails the load (FAILFAST), and required fields are checked explicitly
because the JSON reader does not enforce ``nullable=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardmart.operators.load import require_non_null
from cardmart.schemas import required_fields

# ISO-8601 instants with microseconds and offset, as the landing files carry them.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_json_lines(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read JSON-lines files with ``schema``; any malformed line fails the job."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampFormat", JSON_TIMESTAMP).json(path))


def enforce_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the schema's columns in order with their types; NULL in a required field fails."""
    from pyspark.sql import functions as F

    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return require_non_null(typed, required_fields(schema), table)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a table as gzipped JSON-lines files (timestamps keep their offset).

    Every line repeats the column names, so plain files are many times as large as the table.
    """
    df.write.mode("errorifexists").option("timestampFormat", JSON_TIMESTAMP).json(path, compression="gzip")
