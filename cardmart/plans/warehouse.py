"""Warehouse jobs: loads, full refresh, exports, publishing edits, merges, history.

Each job reads delivered records, checks the declared keys, builds the typed
table with the loaders and replaces the stored table atomically (see
:mod:`cardmart.sinks.warehouse`).  Reports then read the stored tables or the
views registered under the short table names.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions.columns import format_local_phone, full_street_address, keyed_token, pad_zip, parse_instant, token_keys
from cardmart.operators import load
from cardmart.operators.edits import apply_edits, rejected_edits
from cardmart.operators.quality import holder_quarantine_reasons, key_audit, txn_quarantine_reason
from cardmart.operators.aggregates import totals_by
from cardmart.plans import analytics, inputs, reports
from cardmart.session import new_work_dir
from cardmart.sinks.buckets import BucketedTable
from cardmart.sinks.exports import export_csv, read_csv_text
from cardmart.sinks.warehouse import Warehouse
from cardmart.sources.json_api import scan_json_api
from cardmart.sources.json_lines import enforce_schema, scan_json_lines

# table -> (raw table name, raw schema, loader)
LOADS = {
    "branch": ("bank_branches", schemas.RAW_BRANCH, load.load_branches),
    "credit": ("card_txns", schemas.RAW_CREDIT, load.load_card_txns),
    "customer": ("card_holders", schemas.RAW_CUSTOMER, load.load_card_holders),
    "loan": ("loan_apps", schemas.RAW_LOAN, load.load_loan_apps),
}


def load_into(wh: Warehouse, table: str, raw: DataFrame) -> DataFrame:
    """Check, load and store one table; returns the stored table read back.

    Required fields are enforced (a NULL key fails the job), repeated keys
    are written to a new folder under ``_audits/<raw name>`` before the
    table is replaced, and
    the view named after the table is refreshed.
    """
    raw_name, raw_schema, loader = LOADS[table]
    typed = enforce_schema(raw, raw_schema, raw_name)
    audit = key_audit(typed, raw_name, schemas.KEYS[raw_name])
    audit.write.parquet(f"{wh.root}/_audits/{raw_name}/{uuid.uuid4().hex}")
    return wh.replace(table, loader(typed))


def load_json_table(spark: SparkSession, table: str, json_path: str | list[str], warehouse_root: str) -> DataFrame:
    """Load JSON-lines files of one raw table into the warehouse table ``table``."""
    raw_name, raw_schema, _ = LOADS[table]
    wh = Warehouse(spark, warehouse_root)
    wh.ensure()
    return load_into(wh, table, scan_json_lines(spark, json_path, raw_schema))


def load_loans_from_api(spark: SparkSession, urls: list[str], warehouse_root: str) -> DataFrame:
    """Fetch the loan payload (every run; an HTTP error fails) and store it unchanged."""
    wh = Warehouse(spark, warehouse_root)
    wh.ensure()
    return load_into(wh, "loan", scan_json_api(spark, urls, schemas.RAW_LOAN))


def refresh_warehouse(spark: SparkSession, branch_json: str, credit_json: str, customer_json: str,
                      loan_urls: list[str], warehouse_root: str, monthly_layout: bool = False) -> DataFrame:
    """Full refresh of all four tables, then register the views branch, credit, customer, loan.

    Returns TABLE_NAME and ROW_COUNT of each stored table.  Safe to rerun
    after a stop: each table is replaced as a whole, so a rerun ends with
    the same four tables.  Customer edits applied since the last refresh
    are replaced by the delivered records.  With ``monthly_layout`` the
    transactions are also stored by purchase month for month reports.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.ensure()
    stored = {
        "branch": load_into(wh, "branch", scan_json_lines(spark, branch_json, schemas.RAW_BRANCH)),
        "credit": load_into(wh, "credit", scan_json_lines(spark, credit_json, schemas.RAW_CREDIT)),
        "customer": load_into(wh, "customer", scan_json_lines(spark, customer_json, schemas.RAW_CUSTOMER)),
        "loan": load_into(wh, "loan", scan_json_api(spark, loan_urls, schemas.RAW_LOAN)),
    }
    wh.register_views()
    if monthly_layout:
        publish_credit_by_month(wh, stored["credit"])
    counts = [df.agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(F.lit(t).alias("TABLE_NAME"), "ROW_COUNT")
              for t, df in stored.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ------------------------------------------------------------ monthly layout

MONTH_COLUMN = "TXN_MONTH"


def publish_credit_by_month(wh: Warehouse, ct: DataFrame) -> DataFrame:
    """Store the transaction table in one folder per purchase month (yyyymm).

    Month reports (statements, ZIP listings, month totals) then read one
    month's folder instead of the whole table; see :func:`credit_month`.
    """
    return wh.replace_partitioned("credit_by_month", ct, MONTH_COLUMN, F.substring("TIMEID", 1, 6),
                                  schemas.CREDIT)


def credit_month(wh: Warehouse, yyyymm: str) -> DataFrame:
    """The stored transactions of one purchase month, read from that month's folder only."""
    return wh.read_partition("credit_by_month", MONTH_COLUMN, yyyymm, schemas.CREDIT)


def month_end_reports(wh: Warehouse, yyyymm: str = "201812") -> DataFrame:
    """One month's totals by type, branch state, card and customer ZIP, from the stored tables.

    Reads the month's own folder of ``credit_by_month`` and the stored ``branch``
    and ``customer`` tables.  A transaction on a shared card counts once per holder
    in the ZIP report.
    """
    ct = reports.filter_month(credit_month(wh, yyyymm), yyyymm)
    totals = {
        "type": (analytics.all_type_totals(ct), "TRANSACTION_TYPE"),
        "branch_state": (analytics.all_state_totals(ct, wh.read("branch")), "BRANCH_STATE"),
        "card": (totals_by(ct.where(F.col("CUST_CC_NO").isNotNull()), "CUST_CC_NO"), "CUST_CC_NO"),
        "zip": (analytics.zip_month_totals(ct, wh.read("customer")), "CUST_ZIP"),
    }
    first, *others = [df.select(F.lit(name).alias("REPORT"), F.col(key).alias("GROUP_KEY"), "TRANSACTION_COUNT", "TOTAL_VALUE")
                      for name, (df, key) in totals.items()]
    for other in others:
        first = first.unionByName(other)
    return first


# ------------------------------------------------------------- masked extract

def masked_extract(ct: DataFrame, ch: DataFrame, out_dir: str, secret: bytes) -> DataFrame:
    """Write transactions and customers with tokens in place of card and customer numbers.

    The tables ``transactions`` and ``customers`` under ``out_dir`` still join on
    CARD_TOKEN and SSN_TOKEN.  The same secret gives the same tokens on every run.
    Returns the masked transactions.
    """
    keys = token_keys(ct.sparkSession, secret)
    ch.select(keyed_token("SSN", "ssn", keys).alias("SSN_TOKEN"), keyed_token("CREDIT_CARD_NO", "card", keys).alias("CARD_TOKEN"), "CUST_STATE", "CUST_ZIP").write.parquet(
        f"{out_dir}/customers", compression="zstd")
    ct.select("TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", keyed_token("CUST_CC_NO", "card", keys).alias("CARD_TOKEN"),
              keyed_token("CUST_SSN", "ssn", keys).alias("SSN_TOKEN"), "BRANCH_CODE", "TIMEID").write.parquet(
        f"{out_dir}/transactions", compression="zstd")
    return ct.sparkSession.read.parquet(f"{out_dir}/transactions")


def masked_extract_job(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """The masked extract of a folder; without a secret, a new one is drawn and forgotten."""
    return masked_extract(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir),
                          new_work_dir(spark, "masked"), secret or secrets.token_bytes(32))


# ---------------------------------------------------------------- CSV export

def export_clean_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each cleaned table to ``<out_dir>/<name>`` as CSV; return the branch export as text."""
    for name, df in tables.items():
        export_csv(df, f"{out_dir}/{name}")
    return read_csv_text(spark, f"{out_dir}/branch", schemas.column_names(schemas.BRANCH))


def export_clean_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {
        "branch": inputs.branches(spark, source_dir),
        "credit": inputs.credit(spark, source_dir),
        "customer": inputs.customers(spark, source_dir),
        "loan": inputs.loans(spark, source_dir),
    }
    return export_clean_csv(spark, tables, new_work_dir(spark, "export"))


# ----------------------------------------------------------- customer edits

def publish_holder_edits(wh: Warehouse, edits: DataFrame) -> DataFrame:
    """Apply an edit batch to the stored customer table and publish the result.

    The edited table is staged as a new version before the stored table is
    switched to it, the customer view is refreshed, and the rejected edits
    are written with their reasons.  Returns the stored table read back.
    """
    current = wh.read("customer")
    published = wh.replace("customer", apply_edits(current, edits))
    # After the publish, so that a run repeated because it failed reports no edit twice.
    rejected_edits(current, edits).write.mode("append").parquet(f"{wh.root}/_rejected_edits")
    return published


def publish_holder_edits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.replace("customer", inputs.customers(spark, source_dir))
    return publish_holder_edits(wh, inputs.edits(spark, source_dir))


# ------------------------------------------------------------------ merges

STORED_CREDIT = schemas.T.StructType([*schemas.CREDIT.fields, schemas.T.StructField("RECEIVED_AT", schemas.T.TimestampType())])


def credit_buckets(spark: SparkSession, root: str, buckets: int = 64) -> BucketedTable:
    """The typed transaction table for merges: each row keeps its RECEIVED_AT, which decides later ones."""
    return BucketedTable(spark, root, STORED_CREDIT, "TRANSACTION_ID", unseen=("RECEIVED_AT",), buckets=buckets)


def customer_buckets(spark: SparkSession, root: str, buckets: int = 64) -> BucketedTable:
    """The latest record of each customer as delivered, since the merge rule compares raw values."""
    return BucketedTable(spark, root, schemas.RAW_CUSTOMER, "SSN", buckets=buckets)


def merge_txns(table: BucketedTable, delivery: DataFrame) -> str:
    """Merge delivered raw transactions by TRANSACTION_ID, a later RECEIVED_AT replacing the stored row."""
    typed = load.clean_credit(delivery, "RECEIVED_AT")
    return table.merge(typed, lambda rows, *within: load.latest_by_time(rows, "TRANSACTION_ID", "RECEIVED_AT", *within))


def stored_txns(table: BucketedTable, version: str | None = None) -> DataFrame:
    """CT as stored in a version, by default the latest."""
    return table.read(version).select(*schemas.column_names(schemas.CREDIT))


def merge_holders(table: BucketedTable, delivery: DataFrame) -> str:
    """Merge delivered customer records by SSN; the loader's rule picks the one that stays."""
    return table.merge(delivery, load.latest_customer_records)


def stored_holders(table: BucketedTable, version: str | None = None) -> DataFrame:
    """CH over the records stored in a version, by default the latest."""
    return load.clean_customer(table.read(version))


def changed_since_version(raw: DataFrame, root: str, old: dt.datetime, new: dt.datetime) -> DataFrame:
    """What differs between the transaction tables as of two instants, both kept as versions under ``root``.

    A version holds the records received before its instant.  The later one is made by
    merging what arrived in between.
    """
    table = credit_buckets(raw.sparkSession, root)
    versions, since = {}, None
    for instant in sorted({old, new}):
        arrived = F.col("RECEIVED_AT") < F.lit(instant)
        versions[instant] = merge_txns(table, raw.where(arrived if since is None else arrived & (F.col("RECEIVED_AT") >= F.lit(since))))
        since = instant
    return table.changes(versions[old], versions[new])


def changed_since_version_job(spark: SparkSession, source_dir: str,
                              old: dt.datetime = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc),
                              new: dt.datetime = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return changed_since_version(inputs.raw(spark, source_dir, "card_txns"), new_work_dir(spark, "versions"), old, new)


# ----------------------------------------------------------------- history

HISTORY_VALUES = ["FULL_STREET_ADDRESS", "CUST_ZIP", "CUST_PHONE"]


def customer_versions(raw: DataFrame) -> DataFrame:
    """One raw record per (SSN, LAST_UPDATED instant), ties broken as the loader does."""
    dated = raw.where(parse_instant("LAST_UPDATED").isNotNull()).withColumn("_instant", parse_instant("LAST_UPDATED"))
    tiebreak = [c for c in schemas.column_names(schemas.RAW_CUSTOMER) if c != "SSN"]
    keyed = dated.withColumn("_version", F.struct("SSN", "_instant"))
    latest = load.latest_per_key(keyed.drop("SSN", "_instant"), "_version", [F.col(c) for c in tiebreak])
    return latest.select(F.col("_version.SSN").alias("SSN"), *tiebreak)


HISTORY = schemas.T.StructType([
    schemas.T.StructField("SSN", schemas.L, False),
    schemas.T.StructField("VALID_FROM", schemas.T.TimestampType(), False),
    schemas.T.StructField("VALID_TO", schemas.T.TimestampType()),
    schemas.T.StructField("IS_CURRENT", schemas.T.BooleanType()),
    schemas.T.StructField("FULL_STREET_ADDRESS", schemas.S),
    schemas.T.StructField("CUST_ZIP", schemas.S),
    schemas.T.StructField("CUST_PHONE", schemas.S),
])


def _version_rows(raw: DataFrame) -> DataFrame:
    v = customer_versions(raw)
    return v.select(
        F.col("SSN").cast("long").alias("SSN"),
        parse_instant("LAST_UPDATED").alias("VALID_FROM"),
        full_street_address("APT_NO", "STREET_NAME").alias("FULL_STREET_ADDRESS"),
        pad_zip("CUST_ZIP").alias("CUST_ZIP"),
        format_local_phone("CUST_PHONE").alias("CUST_PHONE"))


def _intervals(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("SSN").orderBy("VALID_FROM")
    nxt = F.lead("VALID_FROM").over(w)
    return versions.select("SSN", "VALID_FROM", nxt.alias("VALID_TO"), nxt.isNull().alias("IS_CURRENT"),
                           *HISTORY_VALUES)


def merge_history(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Add delivered customer records to a type-2 history.

    New versions (SSN and LAST_UPDATED instant not yet recorded) are inserted
    and each touched customer's intervals are recomputed, which closes the
    previously current version; customers without new versions keep their
    rows untouched.  Records without LAST_UPDATED are ignored.
    """
    new = _version_rows(delivery).join(history.select("SSN", "VALID_FROM"), ["SSN", "VALID_FROM"], "left_anti")
    touched = new.select("SSN").distinct()
    kept = history.join(touched, "SSN", "left_anti")
    reopened = history.join(touched, "SSN").select("SSN", "VALID_FROM", *HISTORY_VALUES)
    return kept.unionByName(_intervals(reopened.unionByName(new)))


def holder_history(raw: DataFrame) -> DataFrame:
    """Every version of each customer with its validity interval, from all records."""
    return _intervals(_version_rows(raw))


def holder_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history by merging all records into an empty history table, then store it."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.ensure({"customer_history": HISTORY})
    merged = merge_history(wh.read("customer_history"), inputs.raw(spark, source_dir, "card_holders"))
    return wh.replace("customer_history", merged, HISTORY)


# --------------------------------------------------------------- quarantine

def quarantine_txns(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered transactions into (clean rows, quarantined rows with REASON)."""
    tagged = raw.withColumn("REASON", txn_quarantine_reason(raw))
    return tagged.where(F.col("REASON").isNull()).drop("REASON"), tagged.where(F.col("REASON").isNotNull())


def quarantine_bad_txns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write quarantined transaction rows apart from the clean ones; return the quarantine."""
    out = new_work_dir(spark, "quarantine")
    clean, bad = quarantine_txns(inputs.raw(spark, source_dir, "card_txns"))
    bad.write.parquet(f"{out}/card_txns_quarantine")
    clean.write.parquet(f"{out}/card_txns_clean")
    return spark.read.parquet(f"{out}/card_txns_quarantine").select("TRANSACTION_ID", "RECEIVED_AT", "REASON")


def flag_holders(raw: DataFrame) -> DataFrame:
    """CH with REASONS, the sorted list of rules each customer breaks (raw phone kept)."""
    latest = load.latest_customer_records(raw)
    ch = load.clean_customer(latest).join(
        latest.select(F.col("SSN").cast("long").alias("SSN"), F.col("CUST_PHONE").alias("RAW_CUST_PHONE")), "SSN")
    return ch.withColumn("REASONS", holder_quarantine_reasons(ch)).drop("RAW_CUST_PHONE")


def quarantine_bad_holders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write flagged customers apart from the clean table; return SSN and REASONS."""
    out = new_work_dir(spark, "quarantine")
    flagged = flag_holders(inputs.raw(spark, source_dir, "card_holders"))
    flagged.where(F.size("REASONS") > 0).write.parquet(f"{out}/customer_flagged")
    flagged.where(F.size("REASONS") == 0).drop("REASONS").write.parquet(f"{out}/customer_clean")
    return spark.read.parquet(f"{out}/customer_flagged").select("SSN", "REASONS")
