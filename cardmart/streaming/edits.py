"""Apply customer edits continuously as staff enter them.

Edits land as files with the fixed edit schema and are read as a stream in
entry order.  The state is the winning edit per customer and field (the
valid edit with the highest SEQ); each batch folds its own winners into it,
so an edit never overrides a later valid one, whatever the batch sizes.
The customer table is republished after every batch, and rejected edits are
written with their reasons as they arrive.  Progress lives in the
checkpoint, so a restart resumes after the last applied batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart import schemas
from cardmart.operators.edits import apply_winners, rejected_edits, winning_edits
from cardmart.streaming.state import BatchLog, BatchVersions
from cardmart.streaming.txns import run_to_end

WINNERS = T.StructType([
    T.StructField("SSN", T.LongType()),
    T.StructField("FIELD", T.StringType()),
    T.StructField("NEW_VALUE", T.StringType()),
    T.StructField("LAST_SEQ", T.LongType()),
])


REJECTED = T.StructType([T.StructField("SEQ", T.LongType()), T.StructField("REASON", T.StringType())])


def read_edit_landing(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW_EDITS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def fold_winners(prior: DataFrame, batch_winners: DataFrame) -> DataFrame:
    """Keep, per customer and field, the edit with the highest SEQ."""
    both = prior.unionByName(batch_winners.select(*[f.name for f in WINNERS.fields]))
    return both.groupBy("SSN", "FIELD").agg(F.max_by("NEW_VALUE", "LAST_SEQ").alias("NEW_VALUE"),
                                           F.max("LAST_SEQ").alias("LAST_SEQ"))


def stream_holder_edits(spark: SparkSession, landing_dir: str, customers: DataFrame, work_dir: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the stored customer table current as edits arrive; returns it after catching up."""
    winners = BatchVersions(spark, f"{work_dir}/winners", WINNERS)
    table = BatchVersions(spark, f"{work_dir}/customer", schemas.CUSTOMER, initial=customers)
    rejected = BatchLog(spark, f"{work_dir}/rejected", REJECTED)

    def update(batch: DataFrame, batch_id: int) -> None:
        rejected.append(batch_id, rejected_edits(customers, batch))
        folded = winners.commit(batch_id, fold_winners(winners.before(batch_id), winning_edits(batch)))
        table.commit(batch_id, apply_winners(customers, folded))

    stream = read_edit_landing(spark, landing_dir, fmt, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(update), f"{work_dir}/_checkpoint")
    return table.latest()
