"""Loaders that turn delivered records into the typed warehouse tables.

Each loader keeps one row per declared key and standardizes the columns.
Choosing the surviving row is one aggregation on the key whose partial step
runs before the shuffle, so repeated deliveries of one key (even a third of
all rows) collapse map-side; the cleaning is one projection after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions.columns import (
    build_date_key, fill_default_zip, format_local_phone, format_phone, full_street_address,
    lower_middle_name, pad_zip, parse_instant, title_case_name, to_money, wall_clock,
)


def latest_per_key(df: DataFrame, key: str, order: list[Column], *within: str) -> DataFrame:
    """Keep, for each value of ``key``, the greatest row by the ``order`` columns.

    ``within`` names columns that follow from the key; rows already dealt by them stay in place.

    ``order`` lists ascending column expressions, most significant first; a
    NULL counts as smaller than any value.  This is one aggregation: the
    maximum of a struct made of the order columns and the rest of the row.
    Partial aggregation keeps one row per key in every map task before the
    shuffle, so even a key whose copies make up a third of all rows costs
    one row per task, not one task holding them all.
    """
    rest = [c for c in df.columns if c not in (key, *within)]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    picked = df.groupBy(*within, key).agg(F.max(ranked).alias("_pick"))
    return picked.select(*[F.col(f"_pick.{c}").alias(c) if c in rest else F.col(c) for c in df.columns])


def require_non_null(df: DataFrame, fields: list[str], table: str) -> DataFrame:
    """Fail the job on a NULL in any of ``fields`` (the raw readers do not enforce it)."""
    guarded = {
        f: F.when(F.col(f).isNull(), F.raise_error(F.lit(f"{table}: NULL in required field {f}")))
        .otherwise(F.col(f))
        for f in fields
    }
    return df.withColumns(guarded)


def _latest_record_order(instant: Column, other_cols: list[str]) -> list[Column]:
    # Latest instant first (NULL is oldest), then the greatest remaining text.
    return [instant] + [F.col(c) for c in other_cols]


# ---------------------------------------------------------------- transactions

def clean_credit(raw: DataFrame, *keep: str) -> DataFrame:
    """Standardize transaction records row by row (no rows added or removed).

    The purchase date parts become TIMEID, the card column is renamed
    CUST_CC_NO and the amount becomes decimal(10,2).  Columns named in
    ``keep`` follow as they are.
    """
    return raw.select(
        F.col("TRANSACTION_ID").cast("long").alias("TRANSACTION_ID"),
        F.col("TRANSACTION_TYPE"),
        to_money("TRANSACTION_VALUE").alias("TRANSACTION_VALUE"),
        F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"),
        F.col("CUST_SSN").cast("long").alias("CUST_SSN"),
        F.col("BRANCH_CODE").cast("long").alias("BRANCH_CODE"),
        build_date_key("YEAR", "MONTH", "DAY").alias("TIMEID"),
        *keep,
    )


def latest_by_time(df: DataFrame, key: str, ts: str, *within: str) -> DataFrame:
    """Keep, for each ``key``, one row with the latest ``ts`` (rows tied on both are copies).

    One aggregation: map-side partial aggregation collapses a key's rows, copies
    included, before the single shuffle on the key.  Every column is picked by
    itself, so Spark neither reads nor shuffles those that a query leaves out.
    ``within`` is as for :func:`latest_per_key`.
    """
    picked = [F.max_by(c, ts).alias(c) for c in df.columns if c not in (key, *within)]
    return df.groupBy(*within, key).agg(*picked).select(*df.columns)


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """One raw row per TRANSACTION_ID: the one delivered last (latest RECEIVED_AT)."""
    return latest_by_time(raw, "TRANSACTION_ID", "RECEIVED_AT")


def load_card_txns(raw: DataFrame) -> DataFrame:
    """The typed transaction table (CT): latest delivery per transaction, cleaned."""
    return clean_credit(latest_deliveries(raw))


# ------------------------------------------------------------------- customers

_CUSTOMER_TIEBREAK = [c for c in schemas.column_names(schemas.RAW_CUSTOMER) if c != "SSN"]


def clean_customer(raw: DataFrame) -> DataFrame:
    """Standardize customer records row by row.

    Names title-cased (middle name lower-cased), ZIP zero-padded, the
    seven-digit phone given the unknown area code, the street address joined,
    and LAST_UPDATED reduced to its local wall-clock time.
    """
    return raw.select(
        F.col("SSN").cast("long").alias("SSN"),
        title_case_name("FIRST_NAME").alias("FIRST_NAME"),
        lower_middle_name("MIDDLE_NAME").alias("MIDDLE_NAME"),
        title_case_name("LAST_NAME").alias("LAST_NAME"),
        F.col("CREDIT_CARD_NO"),
        F.col("CUST_CITY"),
        F.col("CUST_STATE"),
        F.col("CUST_COUNTRY"),
        pad_zip("CUST_ZIP").alias("CUST_ZIP"),
        format_local_phone("CUST_PHONE").alias("CUST_PHONE"),
        F.col("CUST_EMAIL"),
        wall_clock("LAST_UPDATED").alias("LAST_UPDATED"),
        full_street_address("APT_NO", "STREET_NAME").alias("FULL_STREET_ADDRESS"),
    )


def latest_customer_records(raw: DataFrame, *within: str) -> DataFrame:
    """One raw row per SSN: latest LAST_UPDATED instant, ties to the greatest text."""
    return latest_per_key(raw, "SSN", _latest_record_order(parse_instant("LAST_UPDATED"), _CUSTOMER_TIEBREAK), *within)


def load_card_holders(raw: DataFrame) -> DataFrame:
    """The typed customer table (CH): one standardized row per SSN."""
    return clean_customer(latest_customer_records(raw))


# -------------------------------------------------------------------- branches

_BRANCH_TIEBREAK = [c for c in schemas.column_names(schemas.RAW_BRANCH) if c != "BRANCH_CODE"]


def clean_branch(raw: DataFrame) -> DataFrame:
    """Standardize branch records: phone formatted, ZIP defaulted and padded, local time."""
    return raw.select(
        F.col("BRANCH_CODE").cast("long").alias("BRANCH_CODE"),
        "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE",
        pad_zip(fill_default_zip("BRANCH_ZIP")).alias("BRANCH_ZIP"),
        format_phone("BRANCH_PHONE").alias("BRANCH_PHONE"),
        wall_clock("LAST_UPDATED").alias("LAST_UPDATED"),
    )


def load_branches(raw: DataFrame) -> DataFrame:
    """The typed branch table (BR): one standardized row per BRANCH_CODE."""
    latest = latest_per_key(raw, "BRANCH_CODE",
                            _latest_record_order(parse_instant("LAST_UPDATED"), _BRANCH_TIEBREAK))
    return clean_branch(latest)


# ----------------------------------------------------------------------- loans

def load_loan_apps(raw: DataFrame) -> DataFrame:
    """The loan table (LA): one row per application, values unchanged."""
    cols = schemas.column_names(schemas.RAW_LOAN)
    return raw.select(*cols).dropDuplicates(["Application_ID"])
