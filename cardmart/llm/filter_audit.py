"""What each text filter removes, by itself and in every order of application.

Five filters, named by letters, decide whether a document may stay:

A  fewer than 200 words
B  fewer than half as many distinct words as words
C  more than 3 in 100 characters are capitals A-Z
D  holds one of # $ % & * |
E  the whole text repeats one with a smaller doc_id

Filters overlap, so how much one removes depends on those before it.  The audit counts, for
every order and step, what the filter removes there, what earlier ones had removed already,
and what it costs in good documents.  Its Shapley value is what it removes on average.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.text_tries import with_repeats

FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
# Bytes that continue a UTF-8 character.
CONTINUATION = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> str:
    """The letters of the filters that reject a text by itself (all but the search for repeats)."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * capitals > 3 * len(text.translate(None, CONTINUATION)),
              "D": len(text.translate(None, MARKUP)) < len(text)}
    return "".join(letter for letter, fails in failed.items() if fails)


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, filter order and step, with document counts within the part.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (rejected, but removed
    before), ``unique_fails`` (no other filter rejects them), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so), and ``shapley`` (removed by this
    filter, summed over all orders).

    A NULL text counts as empty and a NULL part as the empty string; documents without
    a label, or with a NULL one, are neither good nor toxic.  Repeated rows count each.
    """
    rows = with_repeats(documents, part, failed_filters)
    failed = F.concat("description", F.when(F.col("repeated"), "E").otherwise(""))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = (rows.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed"))
              .join(known, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                   F.count_if(F.col("toxic") == 1).alias("bad")))

    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")))
    fails = F.expr("contains(failed, substring(filter_order, step, 1))")
    left_over = F.expr("translate(failed, left(filter_order, step), '')")
    removed_before = F.expr("translate(failed, left(filter_order, step - 1), '') != failed")
    removed = fails & ~removed_before

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    # Of the orders, each filter that rejects a document comes first among those in an equal share.
    share = F.expr(f"n * {len(list(permutations(FILTERS)))} div length(failed)")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(left_over == F.col("failed")).alias("kept"), total(removed).alias("removed"),
        total(fails & removed_before).alias("redundant"), total(fails & (F.length("failed") == 1)).alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "bad").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
