"""Transaction analytics over the typed tables: totals, shares, rankings, profiles.

Joins to customers go through the card.  Transactions are first reduced to
one row per card (and month, type, ...) with map-side partial aggregation,
and only then joined to customers, so the hot corporate card becomes a
handful of rows before any shuffle on the card and shared cards count once
per holder.  Joins to branches likewise use one row per branch code.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions.columns import date_key_to_date, is_calendar_date, is_month, pct_half_up
from cardmart.operators.aggregates import (
    category_share, rank_desc, rank_desc_within, running_total_within, top_n, totals_by,
)
from cardmart.plans import inputs



def _month() -> F.Column:
    """The yyyymm month of TIMEID."""
    return F.substring("TIMEID", 1, 6)

# The eight transaction types, as stored when clean.
TXN_TYPES = ["Grocery", "Fuel", "Dining", "Travel", "Utilities", "Healthcare", "Education", "Entertainment"]


def _per_card(ct: DataFrame, *keys) -> DataFrame:
    """Count and total per card (and extra keys), before any join to customers."""
    return totals_by(ct.where(F.col("CUST_CC_NO").isNotNull()), "CUST_CC_NO", *keys)


def _holders(ch: DataFrame, *cols) -> DataFrame:
    return ch.where(F.col("CREDIT_CARD_NO").isNotNull()).select(
        F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"), *cols)


def _per_branch(ct: DataFrame) -> DataFrame:
    return totals_by(ct, "BRANCH_CODE")


# ---------------------------------------------------------------- per-key totals

def all_type_totals(ct: DataFrame) -> DataFrame:
    """Count and total for every stored transaction type (exact text; NULL its own group)."""
    return totals_by(ct, "TRANSACTION_TYPE")


def all_state_totals(ct: DataFrame, br: DataFrame) -> DataFrame:
    """Count and total for every branch state, over transactions at known branches."""
    joined = _per_branch(ct).join(br.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE")
    return joined.groupBy("BRANCH_STATE").agg(
        F.sum("TRANSACTION_COUNT").cast("long").alias("TRANSACTION_COUNT"),
        F.sum("TOTAL_VALUE").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))


def all_card_statements(ct: DataFrame) -> DataFrame:
    """Statement count and total for every card and month."""
    rows = ct.where(F.col("CUST_CC_NO").isNotNull() & F.col("TIMEID").isNotNull())
    return totals_by(rows, "CUST_CC_NO", _month().alias("STATEMENT_MONTH"))


def monthly_type_totals(ct: DataFrame) -> DataFrame:
    """Count and total per month (yyyymm) and exact transaction type."""
    return totals_by(ct.where(F.col("TIMEID").isNotNull()), _month().alias("MONTH"), "TRANSACTION_TYPE")


def type_month_over_month(ct: DataFrame) -> DataFrame:
    """Each type's monthly total beside the previous calendar month's total and the change."""
    mt = monthly_type_totals(ct).where(
        F.col("MONTH").rlike(r"^[0-9]{6}\z") & F.substring("MONTH", 5, 2).cast("int").between(1, 12))
    idx = F.substring("MONTH", 1, 4).cast("int") * 12 + F.substring("MONTH", 5, 2).cast("int") - 1
    cur = mt.select("MONTH", "TRANSACTION_TYPE", "TOTAL_VALUE", idx.alias("_idx"))
    prev = mt.select(F.col("TRANSACTION_TYPE").alias("_ptype"), F.col("TOTAL_VALUE").alias("PREV_TOTAL"),
                     (idx + 1).alias("_pidx"))
    joined = cur.join(prev, (cur["_idx"] == prev["_pidx"]) & cur["TRANSACTION_TYPE"].eqNullSafe(prev["_ptype"]),
                      "left")
    return joined.select(
        "MONTH", "TRANSACTION_TYPE", "TOTAL_VALUE", "PREV_TOTAL",
        (F.col("TOTAL_VALUE") - F.col("PREV_TOTAL")).cast("decimal(21,2)").alias("CHANGE"))


def card_activity_span(ct: DataFrame) -> DataFrame:
    """First and last transaction date and number of transactions of every card."""
    return ct.where(F.col("CUST_CC_NO").isNotNull()).groupBy("CUST_CC_NO").agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        F.min("TIMEID").alias("FIRST_TIMEID"),
        F.max("TIMEID").alias("LAST_TIMEID"))


def weekday_profile(ct: DataFrame) -> DataFrame:
    """Count, total and mean value per ISO weekday (1 = Monday) over real calendar dates."""
    rows = ct.where(is_calendar_date("TIMEID"))
    return rows.groupBy((F.weekday(date_key_to_date("TIMEID")) + 1).cast("int").alias("WEEKDAY")).agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        F.sum("TRANSACTION_VALUE").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"),
        F.avg(F.col("TRANSACTION_VALUE").cast("double")).alias("AVG_VALUE"))


def value_magnitude(value) -> F.Column:
    """The integer b with 10^b <= value < 10^(b+1), exact on decimal(10,2); NULL for <= 0."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(v >= F.lit(Decimal("1.00")), F.length(F.floor(v).cast("string")) - 1)
            .when(v >= F.lit(Decimal("0.10")), F.lit(-1))
            .when(v > F.lit(Decimal("0.00")), F.lit(-2))).cast("int")


def txn_value_histogram(ct: DataFrame) -> DataFrame:
    """Rows and total per exact type and order of magnitude of the value."""
    rows = ct.where(F.col("TRANSACTION_VALUE").isNotNull())
    return rows.groupBy("TRANSACTION_TYPE", value_magnitude("TRANSACTION_VALUE").alias("BUCKET")).agg(
        F.count(F.lit(1)).alias("N"),
        F.sum("TRANSACTION_VALUE").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))


def txn_type_shares(ct: DataFrame) -> DataFrame:
    """Percentage of transactions of each exact type (the type pie chart)."""
    return category_share(ct, "TRANSACTION_TYPE")


def top_months_by_volume(ct: DataFrame, n: int = 3) -> DataFrame:
    """The n months with the most transactions, ties to the earlier month."""
    per_month = totals_by(ct.where(F.col("TIMEID").isNotNull()), _month().alias("MONTH"))
    top = top_n(per_month, n, [F.col("TRANSACTION_COUNT").desc(), F.col("MONTH").asc()])
    return top.select("RANK", "MONTH", "TRANSACTION_COUNT", "TOTAL_VALUE")


# ------------------------------------------------------------------- branches

def top_branches_by_value(ct: DataFrame, br: DataFrame, n: int = 10) -> DataFrame:
    """The n known branches with the highest total value (the branch bar chart)."""
    known = _per_branch(ct).join(br.select("BRANCH_CODE"), "BRANCH_CODE").where(F.col("TOTAL_VALUE").isNotNull())
    top = top_n(known, n, [F.col("TOTAL_VALUE").desc(), F.col("BRANCH_CODE").asc()])
    return top.select("RANK", "BRANCH_CODE", "TRANSACTION_COUNT", "TOTAL_VALUE")


def top_branch_for_type(ct: DataFrame, br: DataFrame, txn_type: str = "Healthcare") -> DataFrame:
    """The known branch with the highest total value of one exact transaction type."""
    per_branch = _per_branch(ct.where(F.col("TRANSACTION_TYPE") == F.lit(txn_type)))
    known = per_branch.join(br.select("BRANCH_CODE", "BRANCH_CITY", "BRANCH_STATE"), "BRANCH_CODE")
    best = known.where(F.col("TOTAL_VALUE").isNotNull()).orderBy(
        F.col("TOTAL_VALUE").desc(), F.col("BRANCH_CODE").asc()).limit(1)
    return best.select("BRANCH_CODE", "BRANCH_CITY", "BRANCH_STATE", "TOTAL_VALUE")


def state_branch_rollup(ct: DataFrame, br: DataFrame) -> DataFrame:
    """Totals per branch, per branch state and overall, in one result (ROLLUP)."""
    joined = _per_branch(ct).join(br.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE")
    rolled = joined.rollup("BRANCH_STATE", "BRANCH_CODE").agg(
        F.grouping_id().alias("_g"),
        F.sum("TRANSACTION_COUNT").cast("long").alias("TRANSACTION_COUNT"),
        F.sum("TOTAL_VALUE").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))
    level = F.when(F.col("_g") == 0, "branch").when(F.col("_g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("LEVEL"), "BRANCH_STATE", "BRANCH_CODE", "TRANSACTION_COUNT", "TOTAL_VALUE")


def branch_type_shares(ct: DataFrame, br: DataFrame) -> DataFrame:
    """Rows per branch state and exact type, and their percentage of the state's rows."""
    per_branch = ct.groupBy("BRANCH_CODE", "TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("N"))
    per_state = per_branch.join(br.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE").groupBy(
        "BRANCH_STATE", "TRANSACTION_TYPE").agg(F.sum("N").alias("N"))
    whole = F.sum("N").over(Window.partitionBy("BRANCH_STATE"))
    return per_state.withColumn("PCT", pct_half_up(F.col("N"), whole))


# --------------------------------------------------------------------- card use

def card_cohort_retention(ct: DataFrame) -> DataFrame:
    """How many cards first used in a month were used again in each month after it."""
    months = (ct.where(F.col("CUST_CC_NO").isNotNull()).select("CUST_CC_NO", _month().alias("MONTH"))
              .where(is_month("MONTH")).distinct())
    cohort = F.min("MONTH").over(Window.partitionBy("CUST_CC_NO"))
    since = F.months_between(F.to_date("MONTH", "yyyyMM"), F.to_date("COHORT", "yyyyMM")).cast("int")
    active = months.withColumn("COHORT", cohort).groupBy("COHORT", since.alias("MONTHS_SINCE")).agg(
        F.count(F.lit(1)).alias("ACTIVE_CARDS"))
    # Every card is active in its first month.
    size = F.max("ACTIVE_CARDS").over(Window.partitionBy("COHORT"))
    return active.select("COHORT", "MONTHS_SINCE", size.alias("COHORT_CARDS"), "ACTIVE_CARDS",
                         pct_half_up(F.col("ACTIVE_CARDS"), size).alias("PCT_ACTIVE"))


def card_first_use_lag(ct: DataFrame, ch: DataFrame) -> DataFrame:
    """Days from each customer's last update to the first dated purchase on the customer's card."""
    first_use = ct.where(F.col("CUST_CC_NO").isNotNull()).groupBy(F.col("CUST_CC_NO").alias("CREDIT_CARD_NO")).agg(
        F.min(date_key_to_date("TIMEID")).alias("FIRST_USE"))
    return ch.select("SSN", "CREDIT_CARD_NO", "LAST_UPDATED").join(first_use, "CREDIT_CARD_NO", "left").select(
        "SSN", "CREDIT_CARD_NO", "FIRST_USE", F.datediff("FIRST_USE", F.to_date("LAST_UPDATED")).alias("LAG_DAYS"))


# ------------------------------------------------------------------ customers

def zip_month_totals(ct: DataFrame, ch: DataFrame) -> DataFrame:
    """Count and total per customer ZIP and month, every ZIP at once (through the card)."""
    per_card = _per_card(ct.where(F.col("TIMEID").isNotNull()), _month().alias("MONTH"))
    holders = _holders(ch.where(F.col("CUST_ZIP").isNotNull()), "CUST_ZIP")
    return per_card.join(holders, "CUST_CC_NO").groupBy("CUST_ZIP", "MONTH").agg(
        F.sum("TRANSACTION_COUNT").cast("long").alias("TRANSACTION_COUNT"),
        F.sum("TOTAL_VALUE").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))


def holder_monthly_spend(ct: DataFrame, ch: DataFrame) -> DataFrame:
    """Each customer's count and total per month, through the card."""
    per_card = _per_card(ct.where(F.col("TIMEID").isNotNull()), _month().alias("MONTH"))
    return per_card.join(_holders(ch, "SSN"), "CUST_CC_NO").select(
        "SSN", "MONTH", "TRANSACTION_COUNT", "TOTAL_VALUE")


def _holder_totals(ct: DataFrame, ch: DataFrame, *cols) -> DataFrame:
    per_card = _per_card(ct).where(F.col("TOTAL_VALUE").isNotNull())
    return per_card.join(_holders(ch, "SSN", *cols), "CUST_CC_NO")


def top_holders_by_spend(ct: DataFrame, ch: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest total value, ties to the lower SSN."""
    top = top_n(_holder_totals(ct, ch), n, [F.col("TOTAL_VALUE").desc(), F.col("SSN").asc()])
    return top.select("RANK", "SSN", "TOTAL_VALUE")


def holder_spend_rank_in_state(ct: DataFrame, ch: DataFrame) -> DataFrame:
    """Rank customers by total spend within their state of residence (1, 1, 3).

    A populous state is ranked across many tasks (see ``rank_desc_within``).
    """
    totals = _holder_totals(ct, ch, "CUST_STATE").select("SSN", "CUST_STATE", "TOTAL_VALUE")
    return rank_desc_within(totals, "CUST_STATE", "TOTAL_VALUE", "STATE_RANK")


def holder_type_pivot(ct: DataFrame, ch: DataFrame) -> DataFrame:
    """One row per customer with the total of each transaction type as a column."""
    bucket = F.when(F.col("TRANSACTION_TYPE").isin(*TXN_TYPES), F.upper("TRANSACTION_TYPE")).otherwise("OTHER")
    names = [t.upper() for t in TXN_TYPES] + ["OTHER"]
    per_card = (ct.where(F.col("CUST_CC_NO").isNotNull()).withColumn("_bucket", bucket)
                .groupBy("CUST_CC_NO").pivot("_bucket", names)
                .agg(F.sum("TRANSACTION_VALUE").cast(schemas.MONEY_SUM)))
    return per_card.join(_holders(ch, "SSN"), "CUST_CC_NO").select("SSN", *names)


def holders_by_state(ch: DataFrame) -> DataFrame:
    """Customers per stored state and the rank of each state by that count."""
    counts = ch.groupBy("CUST_STATE").agg(F.count(F.lit(1)).alias("N"))
    return rank_desc(counts, "N", "RANK")


# -------------------------------------------------------------- folder jobs

def all_type_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return all_type_totals(inputs.credit(spark, source_dir))


def all_state_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return all_state_totals(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir))


def all_card_statements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return all_card_statements(inputs.credit(spark, source_dir))


def monthly_type_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_type_totals(inputs.credit(spark, source_dir))


def type_month_over_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_month_over_month(inputs.credit(spark, source_dir))


def card_activity_span_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_activity_span(inputs.credit(spark, source_dir))


def weekday_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_profile(inputs.credit(spark, source_dir))


def txn_value_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return txn_value_histogram(inputs.credit(spark, source_dir))


def txn_type_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return txn_type_shares(inputs.credit(spark, source_dir))


def top_months_by_volume_job(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    return top_months_by_volume(inputs.credit(spark, source_dir), n)


def top_branches_by_value_job(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_branches_by_value(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir), n)


def top_branch_for_type_job(spark: SparkSession, source_dir: str, txn_type: str = "Healthcare") -> DataFrame:
    return top_branch_for_type(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir), txn_type)


def state_branch_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_branch_rollup(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir))


def zip_month_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_month_totals(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir))


def holder_monthly_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holder_monthly_spend(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir))


def top_holders_by_spend_job(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_holders_by_spend(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir), n)


def holder_spend_rank_in_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holder_spend_rank_in_state(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir))


def holder_type_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holder_type_pivot(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir))


def holders_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holders_by_state(inputs.customers(spark, source_dir))


# ------------------------------------------------------------ ordered windows

def card_latest_txns(ct: DataFrame, k: int = 5) -> DataFrame:
    """The k newest transactions of every card (TIMEID, then TRANSACTION_ID, descending).

    A row_number window with ``<= k``: Spark inserts a partial group limit
    before the shuffle, so each map task forwards at most k rows per card and
    the hot corporate card costs no more than any other.
    """
    w = Window.partitionBy("CUST_CC_NO").orderBy(
        F.col("TIMEID").desc_nulls_last(), F.col("TRANSACTION_ID").desc_nulls_last())
    ranked = ct.where(F.col("CUST_CC_NO").isNotNull()).withColumn("POSITION", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("POSITION") <= k).select(
        "CUST_CC_NO", "POSITION", "TRANSACTION_ID", "TIMEID", "TRANSACTION_VALUE")


def card_running_spend(ct: DataFrame) -> DataFrame:
    """Each card's cumulative value after every dated transaction (TIMEID, then id).

    A card of any size is spread over many tasks by range partitioning (see
    ``running_total_within``), so the corporate card is no bottleneck.  NULL
    values are skipped; the total stays NULL until a value is seen.
    """
    rows = ct.where(F.col("CUST_CC_NO").isNotNull() & F.col("TIMEID").isNotNull()).select(
        "CUST_CC_NO", "TRANSACTION_ID", "TIMEID", "TRANSACTION_VALUE")
    run = running_total_within(rows, ["CUST_CC_NO"], ["TIMEID", "TRANSACTION_ID"], "TRANSACTION_VALUE",
                               "RUNNING_TOTAL")
    return run.withColumn("RUNNING_TOTAL", F.col("RUNNING_TOTAL").cast(schemas.MONEY_SUM))


def holder_running_spend(ct: DataFrame, ch: DataFrame) -> DataFrame:
    """Each customer's cumulative spend after every transaction, through the card.

    A customer holds one card, so the customer's running total is the card's;
    holders of a shared card each get the card's rows.
    """
    return card_running_spend(ct).join(_holders(ch, "SSN"), "CUST_CC_NO").select(
        "SSN", "TRANSACTION_ID", "TIMEID", "TRANSACTION_VALUE", "RUNNING_TOTAL")


def card_latest_txns_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return card_latest_txns(inputs.credit(spark, source_dir), k)


def holder_running_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holder_running_spend(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir))


def branch_monthly_totals(ct: DataFrame, br: DataFrame) -> DataFrame:
    """Count and total per known branch and month, with the branch's state (branch trend report)."""
    per = totals_by(ct.where(F.col("TIMEID").isNotNull()), "BRANCH_CODE", _month().alias("MONTH"))
    return per.join(br.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE").select(
        "BRANCH_CODE", "BRANCH_STATE", "MONTH", "TRANSACTION_COUNT", "TOTAL_VALUE")


def card_running_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_running_spend(inputs.credit(spark, source_dir))


def branch_monthly_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_monthly_totals(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir))


def branch_type_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_type_shares(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir))


def card_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_cohort_retention(inputs.credit(spark, source_dir))


def card_first_use_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_first_use_lag(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir))
