"""Fixed schemas of the raw inputs and of the typed warehouse tables.

Raw schemas are what the loaders bind to incoming records; they are never
inferred.  ``REQUIRED`` lists the fields a load refuses to see null.
Warehouse schemas are the column order and types of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

RAW_BRANCH = T.StructType([
    T.StructField("BRANCH_CODE", L, False),
    T.StructField("BRANCH_NAME", S),
    T.StructField("BRANCH_STREET", S),
    T.StructField("BRANCH_CITY", S),
    T.StructField("BRANCH_STATE", S),
    T.StructField("BRANCH_ZIP", S),
    T.StructField("BRANCH_PHONE", S),
    T.StructField("LAST_UPDATED", S),
])

RAW_CREDIT = T.StructType([
    T.StructField("TRANSACTION_ID", L, False),
    T.StructField("TRANSACTION_TYPE", S),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
    T.StructField("DAY", S),
    T.StructField("MONTH", S),
    T.StructField("YEAR", S),
    T.StructField("CREDIT_CARD_NO", S),
    T.StructField("CUST_SSN", L, False),
    T.StructField("BRANCH_CODE", L, False),
    T.StructField("RECEIVED_AT", T.TimestampType(), False),
])

RAW_CUSTOMER = T.StructType([
    T.StructField("SSN", L, False),
    T.StructField("FIRST_NAME", S),
    T.StructField("MIDDLE_NAME", S),
    T.StructField("LAST_NAME", S),
    T.StructField("CREDIT_CARD_NO", S),
    T.StructField("STREET_NAME", S),
    T.StructField("APT_NO", S),
    T.StructField("CUST_CITY", S),
    T.StructField("CUST_STATE", S),
    T.StructField("CUST_COUNTRY", S),
    T.StructField("CUST_ZIP", S),
    T.StructField("CUST_PHONE", S),
    T.StructField("CUST_EMAIL", S),
    T.StructField("LAST_UPDATED", S),
])

RAW_LOAN = T.StructType([
    T.StructField("Application_ID", S, False),
    T.StructField("Gender", S),
    T.StructField("Married", S),
    T.StructField("Dependents", S),
    T.StructField("Education", S),
    T.StructField("Self_Employed", S),
    T.StructField("Credit_History", T.IntegerType()),
    T.StructField("Property_Area", S),
    T.StructField("Income", S),
    T.StructField("Application_Status", S),
])

RAW_EDITS = T.StructType([
    T.StructField("SEQ", L, False),
    T.StructField("SSN", S),
    T.StructField("FIELD", S),
    T.StructField("VALUE", S),
    T.StructField("VALUE2", S),
])

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

BRANCH = T.StructType([
    T.StructField("BRANCH_CODE", L, False),
    T.StructField("BRANCH_NAME", S),
    T.StructField("BRANCH_STREET", S),
    T.StructField("BRANCH_CITY", S),
    T.StructField("BRANCH_STATE", S),
    T.StructField("BRANCH_ZIP", S),
    T.StructField("BRANCH_PHONE", S),
    T.StructField("LAST_UPDATED", T.TimestampNTZType()),
])

CREDIT = T.StructType([
    T.StructField("TRANSACTION_ID", L, False),
    T.StructField("TRANSACTION_TYPE", S),
    T.StructField("TRANSACTION_VALUE", MONEY),
    T.StructField("CUST_CC_NO", S),
    T.StructField("CUST_SSN", L, False),
    T.StructField("BRANCH_CODE", L, False),
    T.StructField("TIMEID", S),
])

CUSTOMER = T.StructType([
    T.StructField("SSN", L, False),
    T.StructField("FIRST_NAME", S),
    T.StructField("MIDDLE_NAME", S),
    T.StructField("LAST_NAME", S),
    T.StructField("CREDIT_CARD_NO", S),
    T.StructField("CUST_CITY", S),
    T.StructField("CUST_STATE", S),
    T.StructField("CUST_COUNTRY", S),
    T.StructField("CUST_ZIP", S),
    T.StructField("CUST_PHONE", S),
    T.StructField("CUST_EMAIL", S),
    T.StructField("LAST_UPDATED", T.TimestampNTZType()),
    T.StructField("FULL_STREET_ADDRESS", S),
])

LOAN = RAW_LOAN

# Declared primary key of each raw table.
KEYS = {
    "bank_branches": "BRANCH_CODE",
    "card_txns": "TRANSACTION_ID",
    "card_holders": "SSN",
    "loan_apps": "Application_ID",
}

RAW_SCHEMAS = {
    "bank_branches": RAW_BRANCH,
    "card_txns": RAW_CREDIT,
    "card_holders": RAW_CUSTOMER,
    "loan_apps": RAW_LOAN,
    "holder_edits": RAW_EDITS,
}


def required_fields(schema: T.StructType) -> list[str]:
    """Fields a load must find non-null."""
    return [f.name for f in schema.fields if not f.nullable]


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
