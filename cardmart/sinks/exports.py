"""CSV exports for reporting tools and JDBC table replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quoteAll": "true",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """One CSV folder: header, ';' separator, every field quoted, NULL as an empty field."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text (empty fields read as NULL).

    Line breaks, quotes, backslashes and outer spaces in values come back as they were.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)


def sink_jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str],
                        num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Replace a database table's rows, keeping its definition (TRUNCATE, not DROP).

    One connection per partition; ``num_partitions`` caps the number of
    concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties))
