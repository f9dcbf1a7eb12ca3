"""Order statistics that stay exact and distributed.

An exact median needs the values in order.  Rather than sorting each group's
rows in one task, values are first counted per (group, value): partial
aggregation collapses repeats before the shuffle, and the number of distinct
amounts in cents is bounded by the value range, not by the row count.  The
median position is then located in two passes (whole units, then the
distinct values inside one unit), so no window holds more than one row per
whole unit of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.session import shared_root


def lower_median(counts: DataFrame, group: str, value: str, weight: str = "n") -> DataFrame:
    """Per group, the value at position ceil(n/2) of its sorted values.

    ``counts`` holds one row per (group, value) with the multiplicity in
    ``weight``.  Returns (group, value).  Two passes keep every window
    small: the first finds the whole unit (``floor(value)``) holding the
    median position and how many values lie below it; the second orders
    only the distinct values inside that unit (at most 100 for cents).
    """
    unit = F.floor(F.col(value))
    per_unit = counts.groupBy(group, unit.alias("_unit")).agg(F.sum(weight).alias("_un"))
    upto = Window.partitionBy(group).orderBy("_unit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_unit.select(group, "_unit", "_un", F.sum("_un").over(upto).alias("_cum"),
                          F.sum("_un").over(Window.partitionBy(group)).alias("_n"))
    target = cum.where(F.col("_cum") * 2 >= F.col("_n")).groupBy(group).agg(
        F.min_by(F.struct(F.col("_unit"), (F.col("_cum") - F.col("_un")).alias("_below"), F.col("_n")),
                 F.col("_unit")).alias("_t"))
    target = target.select(group, "_t._unit", "_t._below", "_t._n")
    inside = counts.join(target, group).where(unit == F.col("_unit"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.select(group, value, (F.col("_below") + F.sum(weight).over(w)).alias("_cum"), "_n")
    return ranked.where(F.col("_cum") * 2 >= F.col("_n")).groupBy(group).agg(F.min(value).alias(value))


def median_and_mad(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: MEDIAN (lower median) and MAD (lower median of |value - MEDIAN|)."""
    shared_root(df.sparkSession)
    # One row per distinct (group, amount): small, and read by several steps,
    # so it is computed once and checkpointed.
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    med = lower_median(counts, group, value).withColumnRenamed(value, "MEDIAN")
    dev = counts.join(med, group, "left").select(
        group, F.abs(F.col(value) - F.col("MEDIAN")).alias("_dev"), "n")
    dev_counts = dev.groupBy(group, "_dev").agg(F.sum("n").alias("n")).checkpoint()
    mad = lower_median(dev_counts, group, "_dev").withColumnRenamed("_dev", "MAD")
    return med.join(mad, group)
