"""Customer-edit plans: apply a batch, report rejected edits, audit the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.operators import edits as ops
from cardmart.plans import inputs


def apply_holder_edits(ch: DataFrame, edits: DataFrame) -> DataFrame:
    """The customer table with the batch applied; the last valid edit per field wins."""
    return ops.apply_edits(ch, edits)


def rejected_holder_edits(ch: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits not applied (invalid or naming no customer), with the first reason."""
    return ops.rejected_edits(ch, edits)


def holder_edit_changes(ch: DataFrame, edits: DataFrame) -> DataFrame:
    """Audit trail: each customer field the batch changes, with old and new values."""
    return ops.edit_changes(ch, edits)


def apply_holder_edits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return apply_holder_edits(inputs.customers(spark, source_dir), inputs.edits(spark, source_dir))


def rejected_holder_edits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_holder_edits(inputs.customers(spark, source_dir), inputs.edits(spark, source_dir))


def holder_edit_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holder_edit_changes(inputs.customers(spark, source_dir), inputs.edits(spark, source_dir))


def holder_link_groups(ch: DataFrame) -> DataFrame:
    """Households and duplicate identities: customers linked by a card or e-mail.

    Two customers are linked when they share a non-null card number or the
    same e-mail after trimming and lower-casing; groups are the connected
    components.  GROUP_ID is the smallest SSN in the group.
    """
    from pyspark.sql import functions as F

    from cardmart.functions.columns import strip_ws
    from cardmart.operators.links import min_label_components

    cards = ch.where(F.col("CREDIT_CARD_NO").isNotNull()).select(
        F.col("SSN").alias("node"), F.concat(F.lit("card:"), "CREDIT_CARD_NO").alias("key"))
    email = F.lower(strip_ws("CUST_EMAIL"))
    mails = ch.where(F.col("CUST_EMAIL").isNotNull()).select(
        F.col("SSN").alias("node"), F.concat(F.lit("mail:"), email).alias("key"))
    labels = min_label_components(cards.unionByName(mails), ch.select(F.col("SSN").alias("node")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("SSN"), F.col("label").alias("GROUP_ID"), "GROUP_SIZE")


def holder_link_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return holder_link_groups(inputs.customers(spark, source_dir))
