"""Aggregation building blocks: totals, shares, top-n and ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions.columns import pct_half_up
from cardmart.session import shared_root


def count_and_total(df: DataFrame, value: str = "TRANSACTION_VALUE") -> DataFrame:
    """One row: TRANSACTION_COUNT (rows) and TOTAL_VALUE (NULLs skipped; NULL if none)."""
    return df.agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        F.sum(value).cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))


def totals_by(df: DataFrame, *keys, value: str = "TRANSACTION_VALUE") -> DataFrame:
    """Count and total per group; partial aggregation runs before the shuffle."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        F.sum(value).cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))


def category_share(df: DataFrame, by: str) -> DataFrame:
    """Rows per value of ``by`` (NULL its own group) and their percentage of all rows.

    The window that totals the counts runs over the grouped result, one row
    per distinct value, never over the input rows.
    """
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("N"))
    total = F.sum("N").over(Window.partitionBy())
    return counts.select(by, "N", pct_half_up(F.col("N"), total).alias("PCT"))


def rate(df: DataFrame, hit: Column, count_name: str, hit_name: str, pct_name: str) -> DataFrame:
    """One row: the number of rows, how many satisfy ``hit``, and the percentage."""
    agg = df.agg(F.count(F.lit(1)).alias(count_name),
                 F.count(F.when(hit, 1)).alias(hit_name))
    return agg.select(count_name, hit_name, pct_half_up(F.col(hit_name), F.col(count_name)).alias(pct_name))


def top_n(df: DataFrame, n: int, order: list[Column], rank_name: str = "RANK") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1..n rank column.

    ``orderBy().limit()`` is a distributed top-n (each partition keeps its own
    n rows); the rank window then runs over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_desc(df: DataFrame, value: str, rank_name: str = "RANK", partition: list[str] | None = None) -> DataFrame:
    """Standard competition rank (1, 1, 3) by ``value`` descending."""
    w = Window.partitionBy(*(partition or [])).orderBy(F.col(value).desc())
    return df.withColumn(rank_name, F.rank().over(w).cast("int"))


def rank_desc_within(df: DataFrame, group: str, value: str, rank_name: str = "RANK",
                     partitions: int | None = None) -> DataFrame:
    """Competition rank (1, 1, 3) of ``value`` descending within ``group``, skew-safe.

    A plain window puts each group in one task, so a group holding a third
    of all rows would sort a third of the data alone.  Instead rows are
    range-partitioned on (group, value descending): a large group spreads
    over many partitions, while equal keys stay in one.  Each partition ranks
    its rows per group locally; the rows of the same group in earlier
    partitions, which all have larger values, are counted from a small
    per-partition summary and added as an offset.  The partitioned rows are
    checkpointed so both uses see the same partition ids.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last())
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    counts = ranged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_part").alias("_opart"), F.col(group).alias("_ogroup"),
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part", group).orderBy(F.col(value).desc())
    ranked = ranged.withColumn("_local", F.rank().over(local))
    joined = ranked.join(offsets, (ranked["_part"] == offsets["_opart"]) & ranked[group].eqNullSafe(offsets["_ogroup"]))
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).cast("int").alias(rank_name))


def running_total_within(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                         partitions: int | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per ``group``, rows ordered by ``order`` ascending.

    ``order`` must be unique within a group.  NULL values are skipped and the
    total stays NULL until a value is seen.  Rows are range-partitioned on
    (group, order), so a group of any size spreads over many tasks; each
    task sums its rows locally, and the sums of the same group's rows in
    earlier partitions (a small per-partition summary) are added.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + [F.col(o).asc_nulls_first() for o in order]
    ranged = df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    summary = ranged.groupBy("_part", *group).agg(F.sum(value).alias("_psum"), F.count(value).alias("_pn"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(F.col("_part").alias("_opart"), *[F.col(g).alias(f"_o_{g}") for g in group],
                             F.sum("_psum").over(earlier).alias("_osum"), F.sum("_pn").over(earlier).alias("_on"))
    upto = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", F.sum(value).over(upto).alias("_lsum"), F.count(value).over(upto).alias("_ln"))
    cond = local["_part"] == offsets["_opart"]
    for g in group:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = local.join(offsets, cond)
    seen = F.coalesce(F.col("_on"), F.lit(0)) + F.col("_ln") > 0
    total = F.when(seen, F.coalesce(F.col("_osum"), F.lit(0)) + F.coalesce(F.col("_lsum"), F.lit(0)))
    return joined.select(*df.columns, total.alias(out))
