"""Statistical views of transactions: outliers, approximate summaries, sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.operators.stats import median_and_mad
from cardmart.plans import inputs
from cardmart.session import save_table, shared_root


def txn_value_outliers(ct: DataFrame, threshold: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """Transactions whose value is more than ``threshold`` MADs from their type's median.

    Median and MAD are exact lower medians per exact type; a type whose MAD
    is 0 flags every value that differs from the median.  ``keep`` names further
    columns to return.
    """
    rows = ct.where(F.col("TRANSACTION_TYPE").isNotNull() & F.col("TRANSACTION_VALUE").isNotNull()).select(
        "TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", *keep)
    # Stored first, so that Spark joins by its true size, a row per type, and leaves the transactions in place.
    stats = save_table(median_and_mad(rows, "TRANSACTION_TYPE", "TRANSACTION_VALUE"), "type-medians")
    joined = rows.join(stats, "TRANSACTION_TYPE")
    far = F.abs(F.col("TRANSACTION_VALUE") - F.col("MEDIAN")) > F.col("MAD") * threshold
    return joined.where(far).select(
        "TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
        F.col("MEDIAN").cast(schemas.MONEY).alias("TYPE_MEDIAN"),
        F.col("MAD").cast(schemas.MONEY).alias("TYPE_MAD"), *keep)


def approx_distinct_cards_by_branch(ct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cards per branch code (HyperLogLog++, relative error ``rsd``)."""
    return ct.groupBy("BRANCH_CODE").agg(
        F.approx_count_distinct("CUST_CC_NO", rsd).cast("long").alias("DISTINCT_CARDS"))


def approx_value_quantiles_by_type(ct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of value per exact type (rank error ~1/accuracy)."""
    rows = ct.where(F.col("TRANSACTION_VALUE").isNotNull())
    q = F.percentile_approx(F.col("TRANSACTION_VALUE").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("TRANSACTION_TYPE").agg(q.alias("_q"))
    return agg.select("TRANSACTION_TYPE", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"),
                      F.col("_q")[2].alias("P99"))


def approx_top_cards(ct: DataFrame, percent: int = 1) -> DataFrame:
    """Cards used in at least ``percent`` % of the rows with a card, with their counts.

    Counts per card are exact (map-side combined, so the hot card is one row
    per map task).  They are checkpointed once; the total N is their sum, a
    single number brought to the driver, so the transactions are read once.
    """
    shared_root(ct.sparkSession)
    counts = (ct.where(F.col("CUST_CC_NO").isNotNull()).groupBy("CUST_CC_NO")
              .agg(F.count(F.lit(1)).alias("EST_COUNT")).checkpoint())
    n = counts.agg(F.sum("EST_COUNT")).first()[0] or 0
    return counts.where(F.col("EST_COUNT") * 100 >= F.lit(percent * n))


def sample_txns_by_type(ct: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample with the same fraction within every type.

    Each row is kept when a seeded hash of its TRANSACTION_ID, read as a
    uniform number in [0, 1), falls below ``fraction``; the choice depends only
    on the row and the seed, never on partitioning or row order.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("TRANSACTION_ID")), 11).cast("double") / F.lit(2.0 ** 53)
    return ct.where(u < F.lit(fraction))


def txn_value_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return txn_value_outliers(inputs.credit(spark, source_dir))


def approx_distinct_cards_by_branch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_cards_by_branch(inputs.credit(spark, source_dir))


def approx_value_quantiles_by_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_value_quantiles_by_type(inputs.credit(spark, source_dir))


def approx_top_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_cards(inputs.credit(spark, source_dir))


def sample_txns_by_type_job(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                            seed: int = 20240101) -> DataFrame:
    return sample_txns_by_type(inputs.credit(spark, source_dir), fraction, seed)
