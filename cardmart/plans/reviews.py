"""Follow-up reviews of card use: fraud signs, reversals, and months restated after their close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions.columns import build_date_key, is_month, to_money, upper_state_code
from cardmart.plans import inputs
from cardmart.plans.stats import txn_value_outliers

MICROS_PER_DAY = 86_400_000_000
SIGNS = ["BUSY_DAYS", "FAR_DAYS", "OUTLIERS", "REPEATED_CHARGES"]


def card_fraud_review(ct: DataFrame, br: DataFrame, limit: int = 5) -> DataFrame:
    """Cards with at least one warning sign, and how often each sign occurred.

    BUSY_DAYS are days with more than ``limit`` transactions, FAR_DAYS days with
    use at branches of two or more states, OUTLIERS transactions far from what is
    usual for their type, and REPEATED_CHARGES charges of the same amount at the
    same branch on the same day.  Transactions are first counted per card, day,
    branch and amount, so a busy card is small before anything is joined to it.
    """
    used = ct.where(F.col("CUST_CC_NO").isNotNull())
    charges = (used.where(F.col("TIMEID").isNotNull())
               .groupBy("CUST_CC_NO", "TIMEID", "BRANCH_CODE", "TRANSACTION_VALUE").agg(F.count(F.lit(1)).alias("N")))
    states = br.select("BRANCH_CODE", upper_state_code("BRANCH_STATE").alias("STATE"))
    repeated = F.when((F.col("TRANSACTION_VALUE") > 0) & (F.col("N") > 1), F.col("N")).otherwise(0)
    days = charges.join(states, "BRANCH_CODE", "left").groupBy("CUST_CC_NO", "TIMEID").agg(
        (F.sum("N") > limit).cast("long").alias("BUSY_DAYS"),
        (F.min("STATE") != F.max("STATE")).cast("long").alias("FAR_DAYS"),
        F.sum(repeated).alias("REPEATED_CHARGES"))
    outliers = txn_value_outliers(ct, keep=["CUST_CC_NO"]).where(F.col("CUST_CC_NO").isNotNull())
    signs = days.unionByName(outliers.groupBy("CUST_CC_NO").agg(F.count(F.lit(1)).alias("OUTLIERS")),
                             allowMissingColumns=True)
    per_card = signs.groupBy("CUST_CC_NO").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in SIGNS])
    return per_card.where(F.greatest(*SIGNS) > 0)


def match_reversals(ct: DataFrame) -> DataFrame:
    """Every reversal with the purchase it takes back (PURCHASE_ID, NULL if none is left).

    A reversal takes back the nearest earlier purchase of the same card and amount
    that is still open, as a closing bracket matches an opening one.  The number of
    open purchases gives each row its depth, and at one depth purchases and
    reversals alternate, so the row before a reversal at its depth is its purchase.
    Only purchases of amounts that the card also had reversed are looked at.
    """
    columns = ["TRANSACTION_ID", "CUST_CC_NO", "TIMEID", "TRANSACTION_VALUE"]
    placed = F.col("CUST_CC_NO").isNotNull() & F.col("TIMEID").isNotNull()
    rows = ct.select(*columns, F.abs("TRANSACTION_VALUE").alias("AMOUNT"))
    reversals = rows.where(F.col("TRANSACTION_VALUE") < 0)
    reversed_amounts = reversals.where(placed).select("CUST_CC_NO", "AMOUNT").distinct()
    purchases = rows.where((F.col("TRANSACTION_VALUE") > 0) & placed).join(
        reversed_amounts, ["CUST_CC_NO", "AMOUNT"], "left_semi").select(*rows.columns)

    in_order = Window.partitionBy("CUST_CC_NO", "AMOUNT").orderBy("TIMEID", "TRANSACTION_ID")
    is_purchase = F.col("TRANSACTION_VALUE") > 0
    opened = F.sum(F.when(is_purchase, 1).otherwise(-1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    depth = opened + F.when(is_purchase, 0).otherwise(1)
    at_depth = Window.partitionBy("CUST_CC_NO", "AMOUNT", "DEPTH").orderBy("TIMEID", "TRANSACTION_ID")
    matched = (purchases.unionByName(reversals.where(placed)).withColumn("DEPTH", depth)
               .withColumn("PURCHASE_ID", F.lag("TRANSACTION_ID").over(at_depth))
               .where(~is_purchase).select(*columns, "PURCHASE_ID"))
    return matched.unionByName(reversals.where(~placed).select(*columns, F.lit(None).cast("long").alias("PURCHASE_ID")))


def month_restatements(raw_txns: DataFrame, days: int = 5) -> DataFrame:
    """Each month's totals when it was closed, now, and the change.

    A month closes ``days`` days after 00:00 UTC on the first day of the next one.
    A delivery counts at its month's close if it had arrived by then and the
    transaction's next delivery had not; it counts now if none came after it.
    """
    month = F.substring(build_date_key("YEAR", "MONTH", "DAY"), 1, 6)
    deliveries = (raw_txns.groupBy("TRANSACTION_ID", F.unix_micros("RECEIVED_AT").alias("RECEIVED"))
                  .agg(F.first(F.struct(month.alias("MONTH"), to_money("TRANSACTION_VALUE").alias("VALUE"))).alias("d")))
    following = F.lead("RECEIVED").over(Window.partitionBy("TRANSACTION_ID").orderBy("RECEIVED"))
    dated = deliveries.select("d.*", "RECEIVED", following.alias("FOLLOWING")).where(is_month("MONTH"))
    first_day = F.make_date(F.substring("MONTH", 1, 4).cast("int"), F.substring("MONTH", 5, 2).cast("int"), F.lit(1))
    close = (F.unix_date(F.add_months(first_day, 1)) + days).cast("long") * MICROS_PER_DAY
    at_close = (F.col("RECEIVED") < close) & (F.col("FOLLOWING").isNull() | (F.col("FOLLOWING") >= close))
    now = F.col("FOLLOWING").isNull()

    def total(view: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(view, F.col("VALUE"))), F.lit(0)).cast(schemas.MONEY_SUM)

    totals = dated.where(at_close | now).groupBy("MONTH").agg(
        F.count(F.when(at_close, 1)).alias("CLOSE_COUNT"), total(at_close).alias("CLOSE_VALUE"),
        F.count(F.when(now, 1)).alias("FINAL_COUNT"), total(now).alias("FINAL_VALUE"))
    return totals.withColumn("CHANGE", (F.col("FINAL_VALUE") - F.col("CLOSE_VALUE")).cast("decimal(21,2)"))


def card_fraud_review_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_fraud_review(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir))


def match_reversals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_reversals(inputs.credit(spark, source_dir))


def month_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_restatements(inputs.raw(spark, source_dir, "card_txns"))
