"""The typed tables built from a folder of raw tables.

``credit``, ``customers``, ``branches`` and ``loans`` run the loaders over the
raw Parquet tables, so a plan can run straight from delivered data.  In a
warehouse the same plans read the stored tables instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from cardmart.operators import load
from cardmart.sources.tables import read_raw


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw(spark, source_dir, name)


def credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """CT: one cleaned row per transaction."""
    return load.load_card_txns(read_raw(spark, source_dir, "card_txns"))


def credit_matching(spark: SparkSession, source_dir: str, delivered: Column, cards: DataFrame | None = None) -> DataFrame:
    """CT restricted to transactions with at least one delivery satisfying ``delivered``.

    For a report that keeps CT rows by a condition on the latest delivery,
    passing the same condition on raw columns gives a superset of the rows it
    needs (the latest delivery is one of the deliveries), so the report's own
    filter on the result is exact.  ``cards`` (CUST_CC_NO) restricts the
    deliveries further.  Only deliveries of matching ids are de-duplicated.
    """
    raw_txns = read_raw(spark, source_dir, "card_txns")
    matching = raw_txns.where(delivered)
    if cards is not None:
        matching = matching.join(cards, matching["CREDIT_CARD_NO"] == cards["CUST_CC_NO"], "left_semi")
    return load.load_card_txns(raw_txns.join(matching.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_semi"))


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """CH: one cleaned row per customer."""
    return load.load_card_holders(read_raw(spark, source_dir, "card_holders"))


def branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """BR: one cleaned row per branch."""
    return load.load_branches(read_raw(spark, source_dir, "bank_branches"))


def loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """LA: one row per loan application."""
    return load.load_loan_apps(read_raw(spark, source_dir, "loan_apps"))


def edits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "holder_edits")
