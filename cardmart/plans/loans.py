"""Loan-application analytics: status shares, approval rates and the approval cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions.columns import pct_half_up
from cardmart.operators.aggregates import category_share, rate
from cardmart.plans import inputs


def loan_status_shares(la: DataFrame) -> DataFrame:
    """Percentage of applications per stored status (the status pie chart)."""
    return category_share(la, "Application_Status")


def self_employed_approval_rate(la: DataFrame) -> DataFrame:
    """Share of self-employed applicants whose loan was approved."""
    return rate(la.where(F.col("Self_Employed") == "Yes"), F.col("Application_Status") == "Y",
                "APPLICATIONS", "APPROVED", "PCT_APPROVED")


def married_male_rejection_rate(la: DataFrame) -> DataFrame:
    """Share of married male applicants whose loan was rejected."""
    rows = la.where((F.col("Married") == "Yes") & (F.col("Gender") == "Male"))
    return rate(rows, F.col("Application_Status") == "N", "APPLICATIONS", "REJECTED", "PCT_REJECTED")


def loan_approval_cube(la: DataFrame) -> DataFrame:
    """Approval counts and rates for every combination of area, income and credit history.

    A CUBE with all subtotals; LEVEL is the bit mask of the dimensions rolled
    up (4 area, 2 income, 1 credit history).
    """
    cube = la.cube("Property_Area", "Income", "Credit_History").agg(
        F.grouping_id().cast("int").alias("LEVEL"),
        F.count(F.lit(1)).alias("APPLICATIONS"),
        F.count(F.when(F.col("Application_Status") == "Y", 1)).alias("APPROVED"))
    return cube.select("Property_Area", "Income", "Credit_History", "LEVEL", "APPLICATIONS", "APPROVED",
                       pct_half_up(F.col("APPROVED"), F.col("APPLICATIONS")).alias("PCT_APPROVED"))


def loan_income_approval_rates(la: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate per income band and property area."""
    counts = la.groupBy("Income", "Property_Area").agg(
        F.count(F.lit(1)).alias("APPLICATIONS"), F.count(F.when(F.col("Application_Status") == "Y", 1)).alias("APPROVED"))
    return counts.withColumn("PCT_APPROVED", pct_half_up(F.col("APPROVED"), F.col("APPLICATIONS")))


REVIEWED_ATTRIBUTES = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]


def fair_lending_review(la: DataFrame) -> DataFrame:
    """Each applicant group's approvals beside those its credit history and income lead one to expect.

    An application's expected approval is the approval rate of all applications
    with its credit history and income.  Applications are first counted per
    combination of answers, of which there are a few thousand at most.
    """
    profiles = la.groupBy(*REVIEWED_ATTRIBUTES, "Credit_History", "Income").agg(
        F.count(F.lit(1)).alias("N"), F.count(F.when(F.col("Application_Status") == "Y", 1)).alias("Y"))
    alike = Window.partitionBy("Credit_History", "Income")
    expected = F.col("N") * F.sum("Y").over(alike) / F.sum("N").over(alike)
    groups = F.explode(F.array(*[F.struct(F.lit(a).alias("ATTRIBUTE"), F.col(a).alias("GROUP_VALUE"))
                                 for a in REVIEWED_ATTRIBUTES]))
    review = (profiles.withColumn("EXPECTED", expected).select("N", "Y", "EXPECTED", groups.alias("g"))
              .groupBy("g.ATTRIBUTE", "g.GROUP_VALUE")
              .agg(F.sum("N").alias("APPLICATIONS"), F.sum("Y").alias("APPROVED"),
                   F.sum("EXPECTED").alias("EXPECTED_APPROVED")))
    return review.withColumn("RATIO", F.when(F.col("EXPECTED_APPROVED") != 0,
                                             F.col("APPROVED") / F.col("EXPECTED_APPROVED")))


def loan_status_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_status_shares(inputs.loans(spark, source_dir))


def self_employed_approval_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return self_employed_approval_rate(inputs.loans(spark, source_dir))


def married_male_rejection_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return married_male_rejection_rate(inputs.loans(spark, source_dir))


def loan_approval_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_approval_cube(inputs.loans(spark, source_dir))


def loan_income_approval_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_income_approval_rates(inputs.loans(spark, source_dir))


def fair_lending_review_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fair_lending_review(inputs.loans(spark, source_dir))
