"""The console reports, as DataFrame plans with validated arguments.

Listings return every matching row, newest first (TIMEID, then
TRANSACTION_ID, both descending).  Totals return one row with
TRANSACTION_COUNT and TOTAL_VALUE, the total NULL when nothing is summed.
Arguments that break their rule raise ``ValueError`` before any Spark work.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.operators.aggregates import count_and_total
from cardmart.functions.columns import build_date_key
from cardmart.plans import inputs
from cardmart.session import save_table, shared_root

CREDIT_COLUMNS = schemas.column_names(schemas.CREDIT)
LINE_COLUMNS = ["TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TIMEID"]


def _digits(value: str, length: int, what: str) -> str:
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{%d}" % length, value):
        raise ValueError(f"{what} must be exactly {length} digits, got {value!r}")
    return value


def filter_month(df: DataFrame, yyyymm: str) -> DataFrame:
    """Rows whose TIMEID falls in a month (a prefix test, pushed down where possible)."""
    return df.where(F.col("TIMEID").startswith(_digits(yyyymm, 6, "month")))


def filter_date_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with start <= TIMEID <= end, compared as text; reversed bounds give no rows."""
    return df.where(F.col("TIMEID").between(_digits(start, 8, "start"), _digits(end, 8, "end")))


def newest_first(df: DataFrame) -> DataFrame:
    """Order by TIMEID then TRANSACTION_ID, newest first, NULLs last."""
    return df.orderBy(F.col("TIMEID").desc_nulls_last(), F.col("TRANSACTION_ID").desc_nulls_last())


def zip_holders(ch: DataFrame, zip5: str) -> DataFrame:
    """Cards of the customers living in a ZIP (one row per holder)."""
    return ch.where(F.col("CUST_ZIP") == F.lit(zip5)).select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"))


def txns_by_zip_month(ct: DataFrame, ch: DataFrame, zip5: str, yyyymm: str,
                      holders: DataFrame | None = None) -> DataFrame:
    """One month's transactions made with cards of customers living in a ZIP.

    Joined through the card, so a card with two holders in the ZIP lists
    each transaction twice; cards without a holder drop out.
    """
    _digits(zip5, 5, "zip")
    _digits(yyyymm, 6, "month")
    holders = holders if holders is not None else zip_holders(ch, zip5)
    return newest_first(filter_month(ct, yyyymm).join(holders, "CUST_CC_NO").select(*CREDIT_COLUMNS))


def newest_txns_by_zip(ct: DataFrame, ch: DataFrame, zip5: str, yyyymm: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`txns_by_zip_month` (a distributed top-n)."""
    return txns_by_zip_month(ct, ch, zip5, yyyymm).limit(n)


def normalize_type_argument(txn_type: str) -> str:
    """Strip, capitalize (first upper, rest lower) and require letters only."""
    t = (txn_type or "").strip()
    t = t[:1].upper() + t[1:].lower()
    if not t or not t.isalpha():
        raise ValueError(f"transaction type must be letters only, got {txn_type!r}")
    return t


def totals_by_type(ct: DataFrame, txn_type: str) -> DataFrame:
    """Count and total of the transactions whose stored type equals the argument."""
    t = normalize_type_argument(txn_type)
    return count_and_total(ct.where(F.col("TRANSACTION_TYPE") == F.lit(t)))


def normalize_state_argument(state: str) -> str:
    s = (state or "").strip().upper()
    if len(s) != 2 or not s.isalpha():
        raise ValueError(f"state must be two letters, got {state!r}")
    return s


def totals_by_branch_state(ct: DataFrame, br: DataFrame, state: str) -> DataFrame:
    """Count and total of transactions at the branches located in one state.

    Transactions are first reduced to one row per branch code (map-side
    combined, so busy branches do not skew the shuffle), then matched to the
    state's branches.
    """
    s = normalize_state_argument(state)
    per_branch = ct.groupBy("BRANCH_CODE").agg(
        F.count(F.lit(1)).alias("n"), F.sum("TRANSACTION_VALUE").alias("v"))
    in_state = br.where(F.col("BRANCH_STATE") == F.lit(s)).select("BRANCH_CODE")
    joined = per_branch.join(in_state, "BRANCH_CODE")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("TRANSACTION_COUNT"),
        F.sum("v").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))


def holder_lookup(ch: DataFrame, ssn: str) -> DataFrame:
    """The cleaned customer record for one nine-digit SSN (compared as a number)."""
    _digits(ssn, 9, "ssn")
    return ch.where(F.col("SSN") == F.lit(int(ssn)))


def monthly_card_statement(ct: DataFrame, card: str, yyyymm: str) -> DataFrame:
    """One card's transactions in a month, each line carrying the month's count and total."""
    _digits(card, 16, "card")
    _digits(yyyymm, 6, "month")
    lines = ct.where((F.col("CUST_CC_NO") == F.lit(card)) & F.col("TIMEID").startswith(yyyymm))
    # The lines feed both the totals and the listing: materialize them once.
    shared_root(ct.sparkSession)
    lines = lines.checkpoint(eager=True)
    # One card: the totals side is a single row, so broadcasting it is bounded.
    totals = lines.groupBy("CUST_CC_NO").agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        F.sum("TRANSACTION_VALUE").alias("TOTAL_VALUE"))
    out = lines.join(F.broadcast(totals), "CUST_CC_NO").select(
        *LINE_COLUMNS, "TRANSACTION_COUNT", F.col("TOTAL_VALUE").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))
    return newest_first(out)


def holder_txns_between(ct: DataFrame, ch: DataFrame, ssn: str, start: str, end: str) -> DataFrame:
    """A customer's transactions between two yyyymmdd dates (inclusive), found through the card."""
    _digits(ssn, 9, "ssn")
    _digits(start, 8, "start")
    _digits(end, 8, "end")
    # CH has one row per SSN, so this side holds at most one card.
    card = ch.where(F.col("SSN") == F.lit(int(ssn))).select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"))
    rows = filter_date_range(ct, start, end)
    return newest_first(rows.join(F.broadcast(card), "CUST_CC_NO").select(*LINE_COLUMNS))


# ------------------------------------------------------------ folder-level jobs
# Default arguments are example values; callers pass their own.

def _delivered_in_month(yyyymm: str) -> F.Column:
    return build_date_key("YEAR", "MONTH", "DAY").startswith(yyyymm)


def _zip_month_inputs(spark: SparkSession, source_dir: str, zip5: str, yyyymm: str):
    _digits(zip5, 5, "zip")
    _digits(yyyymm, 6, "month")
    ch = inputs.customers(spark, source_dir)
    # The holders restrict the deliveries and give the result's rows: find them once.
    holders = save_table(zip_holders(ch, zip5), "zip-holders")
    ct = inputs.credit_matching(spark, source_dir, _delivered_in_month(yyyymm), holders)
    return ct, ch, holders


def txns_by_zip_month_job(spark: SparkSession, source_dir: str, zip5: str = "34675",
                          yyyymm: str = "201712") -> DataFrame:
    ct, ch, holders = _zip_month_inputs(spark, source_dir, zip5, yyyymm)
    return txns_by_zip_month(ct, ch, zip5, yyyymm, holders)


def newest_txns_by_zip_job(spark: SparkSession, source_dir: str, zip5: str = "34675",
                           yyyymm: str = "201712", n: int = 20) -> DataFrame:
    ct, ch, holders = _zip_month_inputs(spark, source_dir, zip5, yyyymm)
    return txns_by_zip_month(ct, ch, zip5, yyyymm, holders).limit(n)


def totals_by_type_job(spark: SparkSession, source_dir: str, txn_type: str = "grocery") -> DataFrame:
    return totals_by_type(inputs.credit(spark, source_dir), txn_type)


def totals_by_branch_state_job(spark: SparkSession, source_dir: str, state: str = " ny ") -> DataFrame:
    return totals_by_branch_state(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir), state)


def holder_lookup_job(spark: SparkSession, source_dir: str, ssn: str = "100777001") -> DataFrame:
    return holder_lookup(inputs.customers(spark, source_dir), ssn)


def monthly_card_statement_job(spark: SparkSession, source_dir: str, card: str = "4990534748853624",
                               yyyymm: str = "201712") -> DataFrame:
    _digits(card, 16, "card")
    _digits(yyyymm, 6, "month")
    delivered = (F.col("CREDIT_CARD_NO") == F.lit(card)) & _delivered_in_month(yyyymm)
    return monthly_card_statement(inputs.credit_matching(spark, source_dir, delivered), card, yyyymm)


def holder_txns_between_job(spark: SparkSession, source_dir: str, ssn: str = "100777001",
                            start: str = "20171201", end: str = "20180131") -> DataFrame:
    _digits(ssn, 9, "ssn")
    _digits(start, 8, "start")
    _digits(end, 8, "end")
    ch = inputs.customers(spark, source_dir)
    # One customer holds one card: bring that single value to the driver.
    found = ch.where(F.col("SSN") == F.lit(int(ssn))).select("CREDIT_CARD_NO").first()
    card = found[0] if found else None
    delivered = (F.col("CREDIT_CARD_NO") == F.lit(card)) & build_date_key("YEAR", "MONTH", "DAY").between(start, end)
    return holder_txns_between(inputs.credit_matching(spark, source_dir, delivered), ch, ssn, start, end)
