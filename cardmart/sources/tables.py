"""Readers for the raw tables kept as one Parquet dataset per table.

A source folder holds ``bank_branches``, ``card_holders``, ``card_txns``,
``loan_apps`` and ``holder_edits``, each as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table as delivered, read from Parquet (filters and columns push down)."""
    return spark.read.parquet(table_path(source_dir, name))
