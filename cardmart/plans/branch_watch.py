"""Branches over time: outages, monthly forecasts, and distinct cards in any period."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions.columns import date_key_to_date, is_month
from cardmart.plans import inputs
from cardmart.session import new_work_dir

# 2 ** 13 registers: one estimate in three is more than 1.2% off, one in 20,000 more than 5%.
SKETCH_SIZE = 13
# How quickly level, slope and season follow the forecast's error.
LEVEL, SLOPE, SEASON = 0.2, 0.01, 0.1
LARGEST = 3


def branch_quiet_days(ct: DataFrame, br: DataFrame, first: str = "2016-01-01", last: str = "2019-12-31",
                      share: float = 0.25, min_usual: int = 4) -> DataFrame:
    """Days on which a branch had less than ``share`` of its usual number of transactions.

    USUAL_COUNT is the lower median over the branch's days of that weekday, from its
    first transaction to ``last``.  Days without any transaction count as zero, so an
    outage that goes on until ``last`` is found too.
    """
    end = F.to_date(F.lit(last))
    counts = (ct.select("BRANCH_CODE", date_key_to_date("TIMEID").alias("COUNTED")).groupBy("BRANCH_CODE", "COUNTED").agg(F.count("*").alias("N"))
              .join(br.select("BRANCH_CODE"), "BRANCH_CODE"))
    # A day with transactions stands for itself and for the days without any up to the next one.
    following = F.lead("COUNTED").over(Window.partitionBy("BRANCH_CODE").orderBy("COUNTED"))
    # The period is cut out after this: a filter before it would parse each transaction's date several times.
    spans = counts.withColumn("UNTIL", F.least(F.date_sub(following, 1), end)).where(F.col("COUNTED").between(F.to_date(F.lit(first)), end))
    days = spans.select("BRANCH_CODE", "COUNTED", "N", F.explode(F.sequence("COUNTED", "UNTIL")).alias("DAY")).select(
        "BRANCH_CODE", "DAY", F.when(F.col("DAY") == F.col("COUNTED"), F.col("N")).otherwise(0).alias("TRANSACTION_COUNT"),
        F.weekday("DAY").alias("WEEKDAY"))
    usual = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY TRANSACTION_COUNT) OVER (PARTITION BY BRANCH_CODE, WEEKDAY)")
    return (days.withColumn("USUAL_COUNT", usual.cast("long")).drop("WEEKDAY")
            .where((F.col("USUAL_COUNT") >= min_usual) & (F.col("TRANSACTION_COUNT") < share * F.col("USUAL_COUNT"))))


def month_number(month: Column) -> Column:
    """Months since year 0 of a yyyymm text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int") - 1


def lower_median(values: Column) -> Column:
    return F.element_at(F.array_sort(values), F.ceil(F.size(values) / 2).cast("int"))


def smoothed_forecasts(totals: Column) -> Column:
    """A forecast for each month after the first year, and for the one after the last.

    Level, slope and a figure for each calendar month start from the first year and are
    corrected by a part of each forecast's error: exponential smoothing with trend and
    season.  An error counts as at most ``LARGEST`` usual ones, so a single very large
    transaction does not spoil the months after it.  Every forecast is made before its
    month is looked at.
    """
    first_year = F.slice(totals, 1, 12)
    usual = lower_median(first_year)
    spread = F.greatest(lower_median(F.transform(first_year, lambda value: F.abs(value - usual))), F.abs(usual) / 20, F.lit(1.0))

    def bounded(error: Column, spread: Column) -> Column:
        return F.greatest(F.least(error, LARGEST * spread), -LARGEST * spread)

    # A first year that is not over says nothing about the season.
    season = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda month: F.when(
        F.size(totals) >= 12, bounded(F.try_element_at(totals, month) - usual, spread) / 2).otherwise(0.0))
    start = F.struct(usual.alias("level"), F.lit(0.0).alias("slope"), spread.alias("spread"), season.alias("season"),
                     F.array().cast("array<double>").alias("made"))

    def step(state: Column, value: Column) -> Column:
        forecast = state["level"] + state["slope"] + F.element_at(state["season"], 1)
        error = bounded(F.coalesce(value - forecast, F.lit(0.0)), state["spread"])
        season = F.array_append(F.slice(state["season"], 2, 11), F.element_at(state["season"], 1) + SEASON * error)
        return F.struct((state["level"] + state["slope"] + LEVEL * error).alias("level"),
                        (state["slope"] + SLOPE * error).alias("slope"),
                        (state["spread"] + LEVEL * (F.abs(error) - state["spread"])).alias("spread"), season.alias("season"),
                        F.array_append(state["made"], forecast).alias("made"))

    # The month after the last has no total yet.
    later = F.array_append(F.when(F.size(totals) > 12, F.slice(totals, 13, 100_000)).otherwise(F.array().cast("array<double>")),
                           F.lit(None).cast("double"))
    return F.aggregate(later, start, step, lambda state: state["made"])


def month_text(number: Column) -> Column:
    """The yyyymm text of a month number."""
    return F.format_string("%04d%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def branch_monthly_forecast(ct: DataFrame, br: DataFrame, first: str = "201601", last: str = "201912") -> DataFrame:
    """Each branch's monthly total beside its forecast, and the mean error of the forecasts before.

    One row per month after a branch's first twelve up to ``last``, and one for the month
    after, where ACTUAL is NULL.  Months without transactions have a total of 0.
    """
    month = F.substring("TIMEID", 1, 6)
    totals = (ct.select("BRANCH_CODE", "TRANSACTION_VALUE", month.alias("MONTH")).where(is_month("MONTH") & F.col("MONTH").between(first, last))
              .groupBy("BRANCH_CODE", "MONTH").agg(F.coalesce(F.sum("TRANSACTION_VALUE"), F.lit(0)).cast(schemas.MONEY_SUM).alias("TOTAL"))
              .join(br.select("BRANCH_CODE"), "BRANCH_CODE"))
    end = month_number(F.lit(last))
    series = totals.groupBy("BRANCH_CODE").agg(
        F.map_from_entries(F.collect_list(F.struct(month_number(F.col("MONTH")), "TOTAL"))).alias("KNOWN"),
        F.min(month_number(F.col("MONTH"))).alias("START"))
    by_month = F.transform(F.sequence("START", end), lambda m: F.coalesce(F.try_element_at("KNOWN", m), F.lit(0)).cast("double"))
    made = series.withColumn("MADE", smoothed_forecasts(by_month)).select(
        "BRANCH_CODE", "KNOWN", F.size("MADE").alias("SIZE"), F.posexplode("MADE").alias("AT", "FORECAST"))
    number = end + 2 - F.col("SIZE") + F.col("AT")
    actual = F.when(number <= end, F.coalesce(F.try_element_at("KNOWN", number), F.lit(0))).cast(schemas.MONEY_SUM)
    before = Window.partitionBy("BRANCH_CODE").orderBy("MONTH").rowsBetween(Window.unboundedPreceding, -1)
    return (made.select("BRANCH_CODE", month_text(number).alias("MONTH"), actual.alias("ACTUAL"), "FORECAST")
            .withColumn("PAST_ERROR", F.avg(F.abs(F.col("FORECAST") - F.col("ACTUAL").cast("double"))).over(before)))


def write_card_summaries(ct: DataFrame, path: str) -> None:
    """Store a sketch of the distinct cards for each branch and day, in order of the days."""
    daily = ct.where("TIMEID IS NOT NULL").groupBy("BRANCH_CODE", "TIMEID").agg(
        F.hll_sketch_agg("CUST_CC_NO", F.lit(SKETCH_SIZE)).alias("CARDS"))
    daily.repartitionByRange("TIMEID").sortWithinPartitions("TIMEID").write.parquet(path)


def distinct_cards_any_period(summaries: DataFrame, start: str = "20180101", end: str = "20180331") -> DataFrame:
    """About how many distinct cards each branch served from ``start`` to ``end`` (yyyymmdd, both included).

    Only the period's daily sketches are read and merged, so a card used on several
    days counts once.  Estimates are off by 1.2% in one case of three, whatever the
    length of the period, and small numbers are exact.
    """
    for bound in (start, end):
        if not re.fullmatch("[0-9]{8}", bound):
            raise ValueError(f"not eight digits: {bound!r}")
    return (summaries.where(F.col("TIMEID").between(start, end)).groupBy("BRANCH_CODE")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("CARDS")).alias("DISTINCT_CARDS")))


def branch_quiet_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_quiet_days(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir))


def branch_monthly_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_monthly_forecast(inputs.credit(spark, source_dir), inputs.branches(spark, source_dir))


def distinct_cards_any_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily summaries, then answer the period from them."""
    path = new_work_dir(spark, "card-summaries")
    write_card_summaries(inputs.credit(spark, source_dir), path)
    return distinct_cards_any_period(spark.read.parquet(path))
