"""Joins of transactions with the tables they refer to.

No side is hinted: Spark broadcasts one when its size in bytes allows it, and
adaptive execution splits the partition of a very busy card otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_credit_customer(ct: DataFrame, ch: DataFrame) -> DataFrame:
    """Transactions with their card holders (inner join on the card number).

    Unowned and NULL cards drop out; a card with two holders gives one row
    per holder.  For totals per customer, reduce the transactions per card first.
    """
    holders = ch.withColumnRenamed("CREDIT_CARD_NO", "CUST_CC_NO")
    return ct.join(holders, "CUST_CC_NO", "inner")


def join_credit_branch(ct: DataFrame, br: DataFrame) -> DataFrame:
    """Transactions with their branch (inner join on BRANCH_CODE; unknown codes drop out)."""
    return ct.join(br.withColumnRenamed("LAST_UPDATED", "BRANCH_LAST_UPDATED"), "BRANCH_CODE", "inner")
