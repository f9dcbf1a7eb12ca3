"""One surviving record for each group of customer profiles of the same person.

Profiles are compared only where they share a birth date and a ZIP, phone or e-mail.
There, profiles of the same name are linked to the first of them, and different names are
brought together by what is left of the last name without one of its letters: two names at
most one typing error apart have such a remainder in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.columns import strip_ws
from cardmart.operators.links import connected_components
from cardmart.plans import inputs
from cardmart.session import new_work_dir, save_table

VALUES = ["FIRST_NAME", "LAST_NAME", "BIRTH_DATE", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL"]
CONTACTS = ["CUST_ZIP", "CUST_PHONE", "CUST_EMAIL"]


def compared(name: str) -> Column:
    """A value as it is compared: without outer white space and case, phones by digits only; NULL if nothing is left."""
    if name == "BIRTH_DATE":
        return F.col(name).cast("string")
    text = F.regexp_replace(name, "[^0-9]", "") if name == "CUST_PHONE" else F.lower(strip_ws(name))
    return F.nullif(text, F.lit(""))


def shortened(name: Column) -> Column:
    """A name, and the name without each of its letters in turn."""
    cut = F.transform(F.sequence(F.lit(1), F.char_length(name)),
                      lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), cut))


def duplicate_links(profiles: DataFrame) -> DataFrame:
    """Pairs of PROFILE_IDs whose connected components are the groups of duplicates."""
    known = profiles.select("PROFILE_ID", *[compared(c).alias(c) for c in VALUES]).dropna(subset=["FIRST_NAME", "LAST_NAME", "BIRTH_DATE"])
    meeting = (known.select("PROFILE_ID", "FIRST_NAME", "LAST_NAME", "BIRTH_DATE", F.explode(F.array(*[
        F.struct(F.lit(c).alias("KIND"), F.col(c).alias("VALUE")) for c in CONTACTS])).alias("CONTACT"))
        .where("CONTACT.VALUE IS NOT NULL"))
    place = ["BIRTH_DATE", "CONTACT"]
    namesakes = save_table(meeting.groupBy(*place, "FIRST_NAME", "LAST_NAME").agg(F.min("PROFILE_ID").alias("FIRST_ID")), "namesakes")
    same = meeting.join(namesakes, [*place, "FIRST_NAME", "LAST_NAME"]).where("PROFILE_ID != FIRST_ID").select("PROFILE_ID", "FIRST_ID")

    crowded = namesakes.groupBy(*place).agg(F.count("*").alias("N")).where("N > 1").drop("N")
    parts = (namesakes.join(crowded, place, "left_semi").withColumn("REMAINDER", F.explode(shortened(F.col("LAST_NAME"))))
             .select(*place, "REMAINDER", F.struct("FIRST_ID", "FIRST_NAME", "LAST_NAME").alias("WHO")))
    others = parts.withColumnRenamed("WHO", "OTHER")
    alike = [F.levenshtein(F.col(f"WHO.{c}"), F.col(f"OTHER.{c}"), 1) >= 0 for c in ("FIRST_NAME", "LAST_NAME")]
    close = (parts.join(others, [*place, "REMAINDER"]).where(F.col("WHO.FIRST_ID") < F.col("OTHER.FIRST_ID"))
             .where(alike[0] & alike[1]).select("WHO.FIRST_ID", "OTHER.FIRST_ID"))
    return same.union(close).distinct()


def merge_duplicates(profiles: DataFrame) -> DataFrame:
    """One row per group of two or more profiles of the same person, with the values kept and why.

    Profiles are duplicates if their birth dates are equal, their first and last names
    each at most one letter apart, and their ZIP, phone or e-mail the same.  Each value
    is taken as stored from the group's latest profile that has one.  CHOSEN_FROM names that
    profile, and REASONS says 'agreed' if all profiles have the same value, else 'latest'.
    """
    groups = connected_components(duplicate_links(profiles)).toDF("PROFILE_ID", "GROUP_ID")
    rows = profiles.join(groups, "PROFILE_ID")
    recency = F.struct("UPDATED_AT", "PROFILE_ID")
    filled = {c: compared(c).isNotNull() for c in VALUES}
    merged = rows.groupBy("GROUP_ID").agg(
        F.array_sort(F.collect_list("PROFILE_ID")).alias("PROFILE_IDS"),
        *[F.max_by(F.when(filled[c], F.struct(F.col(c).alias("VALUE"), "PROFILE_ID")), F.when(filled[c], recency)).alias(c) for c in VALUES],
        *[(F.min(compared(c)) == F.max(compared(c))).alias(f"{c}_AGREED") for c in VALUES])
    reasons = [F.when(F.col(c).isNotNull(), F.when(F.col(f"{c}_AGREED"), "agreed").otherwise("latest")) for c in VALUES]
    return merged.select("GROUP_ID", "PROFILE_IDS", *[F.col(f"{c}.VALUE").alias(c) for c in VALUES],
                         F.array(*[F.col(f"{c}.PROFILE_ID") for c in VALUES]).alias("CHOSEN_FROM"), F.array(*reasons).alias("REASONS"))


def merged_profiles(profiles: DataFrame, merged: DataFrame) -> DataFrame:
    """The profile table without duplicates: a row per group, under its smallest id, and every other profile as it is."""
    members = merged.select("GROUP_ID", F.explode("PROFILE_IDS").alias("PROFILE_ID"))
    latest = profiles.join(members, "PROFILE_ID").groupBy("GROUP_ID").agg(F.max("UPDATED_AT").alias("UPDATED_AT"))
    survivors = merged.join(latest, "GROUP_ID").select(F.col("GROUP_ID").alias("PROFILE_ID"), *VALUES, "UPDATED_AT")
    return survivors.unionByName(profiles.join(members, "PROFILE_ID", "left_anti").select(*survivors.columns))


def holder_duplicate_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the duplicates, store the profile table without them, and return the merged groups."""
    profiles = inputs.raw(spark, source_dir, "holder_profiles")
    merged = save_table(merge_duplicates(profiles), "merged-groups")
    merged_profiles(profiles, merged).write.parquet(new_work_dir(spark, "profiles"))
    return merged
