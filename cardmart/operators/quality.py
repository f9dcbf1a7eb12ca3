"""Data-quality rules: declared-key audits and per-row quarantine rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.columns import build_date_key, validate_digits, validate_letters, validate_state_code


def key_audit(df: DataFrame, table: str, key: str) -> DataFrame:
    """NULL or repeated values of a declared key: TABLE_NAME, KEY_VALUE, ROW_COUNT.

    One aggregation on the key with map-side combining; only offending keys
    leave the final stage.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    bad = counts.where(F.col(key).isNull() | (F.col("ROW_COUNT") > 1))
    return bad.select(F.lit(table).alias("TABLE_NAME"), F.col(key).cast("string").alias("KEY_VALUE"),
                      F.col("ROW_COUNT").cast("long").alias("ROW_COUNT"))


def audit_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union of :func:`key_audit` over several ``name -> (df, key)`` tables."""
    parts = [key_audit(df, name, key) for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def txn_quarantine_reason(raw: DataFrame) -> F.Column:
    """The first rule a delivered transaction row breaks, or NULL.

    date: the built TIMEID is NULL; card: not sixteen ASCII digits; type: not
    one or more letters; value: NULL amount.
    """
    return (F.when(build_date_key("YEAR", "MONTH", "DAY").isNull(), "date")
            .when(~validate_digits("CREDIT_CARD_NO", 16), "card")
            .when(~validate_letters("TRANSACTION_TYPE"), "type")
            .when(F.col("TRANSACTION_VALUE").isNull(), "value"))


def holder_quarantine_reasons(ch: DataFrame, raw_phone: str = "RAW_CUST_PHONE") -> F.Column:
    """Sorted names of every rule a cleaned customer breaks (empty when none).

    state: not two letters; zip: not five digits; phone: the raw phone is
    not seven ASCII digits; name: first or last name missing.
    """
    rules = [
        ("name", F.col("FIRST_NAME").isNull() | F.col("LAST_NAME").isNull()),
        ("phone", ~validate_digits(raw_phone, 7)),
        ("state", ~validate_state_code("CUST_STATE")),
        ("zip", ~validate_digits("CUST_ZIP", 5)),
    ]
    flags = [F.when(cond, F.lit(name)) for name, cond in sorted(rules)]
    return F.array_compact(F.array(*flags))
