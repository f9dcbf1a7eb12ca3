"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mask and tokenize.

Each stage takes what the one before it kept and is stored before the next begins, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.llm.bpe import Tokenizer, encode_documents
from cardmart.llm.decontaminate import without_benchmark
from cardmart.llm.minhash_forest import one_of_each_group
from cardmart.llm.quality import accepted_documents
from cardmart.llm.surrogates import without_personal_data
from cardmart.session import save_table

MASKING_SECRET = b"replace this secret for every release"


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return accepted_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_personal_data(docs, MASKING_SECRET)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that pass every stage, with their tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
