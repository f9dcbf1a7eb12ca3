"""Streaming jobs over the transaction landing folder.

Delivered transaction records land as files (Parquet or JSON lines) with the
fixed raw schema and are read with ``readStream`` in arrival order.  Every
job records its progress in a checkpoint folder, so a restart resumes with
the first unprocessed file, and every sink is idempotent per micro-batch.

A transaction counts once, with the values of its latest delivery.  Each
batch's latest deliveries are appended to a delivery log partitioned by
batch; to apply corrections, a batch looks up only its own transaction ids
in the earlier batches of the log, and turns each replaced delivery into a
retraction of the old row and an addition of the new one.  Totals are then
updated from those small per-group deltas, so the hot corporate card is one
delta row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart import schemas
from cardmart.functions.columns import build_date_key, date_key_to_date, to_money, utc_date
from cardmart.operators import load
from cardmart.operators.quality import txn_quarantine_reason
from cardmart.session import save_table
from cardmart.streaming.state import BatchLog, BatchVersions

RAW = schemas.RAW_CREDIT
RAW_COLUMNS = schemas.column_names(RAW)
QUARANTINE = T.StructType(RAW.fields + [T.StructField("REASON", T.StringType())])


def read_landing(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw transaction records (fixed schema)."""
    reader = spark.readStream.schema(RAW).format(fmt)
    if fmt == "json":
        from cardmart.sources.json_lines import JSON_TIMESTAMP
        reader = reader.option("timestampFormat", JSON_TIMESTAMP).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available in the landing folder, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ------------------------------------------------------------ delivery log

class DeliveryLog:
    """Latest delivery per transaction id, kept as an append-only per-batch log.

    Corrections and copies may arrive at any later time, so every earlier batch is searched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root, RAW)

    def previous(self, batch_id: int, latest: DataFrame) -> DataFrame:
        """For the ids in ``latest``, the latest delivery recorded by earlier batches.

        A micro-batch's ids are usually few, and Spark then broadcasts them, so
        the log is only scanned, not shuffled.
        """
        earlier = self.log.read(before=batch_id)
        return load.latest_deliveries(earlier.join(latest.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_semi"))

    def append(self, batch_id: int, latest: DataFrame) -> None:
        self.log.append(batch_id, latest)

    def current(self) -> DataFrame:
        """The latest delivery of every transaction over all committed batches."""
        return load.latest_deliveries(self.log.read())


def replaced_deliveries(batch: DataFrame, log: DeliveryLog, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(latest delivery per id in this batch, joined with the delivery it replaces).

    The second frame holds only ids whose delivery in this batch is later
    than anything recorded before, with the old row's columns prefixed
    ``old_`` (NULL for a first delivery).  Copies and older deliveries drop out.
    """
    latest = load.latest_deliveries(batch)
    previous = log.previous(batch_id, latest)
    old = previous.select(*[F.col(c).alias(f"old_{c}") for c in RAW_COLUMNS])
    joined = latest.join(old, latest["TRANSACTION_ID"] == old["old_TRANSACTION_ID"], "left")
    changed = joined.where(F.col("old_RECEIVED_AT").isNull() | (F.col("RECEIVED_AT") > F.col("old_RECEIVED_AT")))
    return latest, changed


def _clean_cols(prefix: str = "") -> dict[str, F.Column]:
    def c(name: str) -> F.Column:
        return F.col(f"{prefix}{name}")

    return {
        "TRANSACTION_TYPE": c("TRANSACTION_TYPE"),
        "TRANSACTION_VALUE": to_money(c("TRANSACTION_VALUE")),
        "CUST_CC_NO": c("CREDIT_CARD_NO"),
        "TIMEID": build_date_key(c("YEAR"), c("MONTH"), c("DAY")),
    }


def total_deltas(changed: DataFrame, keys: list[str]) -> DataFrame:
    """Per-group changes (rows, non-null values, value sum) caused by replaced deliveries."""
    new = _clean_cols()
    old = _clean_cols("old_")
    add = changed.select(*[new[k].alias(k) for k in keys], F.lit(1).alias("d_rows"),
                         F.when(new["TRANSACTION_VALUE"].isNotNull(), 1).otherwise(0).alias("d_vals"),
                         new["TRANSACTION_VALUE"].alias("d_sum"))
    sub = changed.where(F.col("old_RECEIVED_AT").isNotNull()).select(
        *[old[k].alias(k) for k in keys], F.lit(-1).alias("d_rows"),
        F.when(old["TRANSACTION_VALUE"].isNotNull(), -1).otherwise(0).alias("d_vals"),
        (-old["TRANSACTION_VALUE"]).alias("d_sum"))
    return add.unionByName(sub).groupBy(*keys).agg(
        F.sum("d_rows").alias("d_rows"), F.sum("d_vals").alias("d_vals"), F.sum("d_sum").alias("d_sum"))


def totals_schema(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys] + [
        T.StructField("TRANSACTION_COUNT", T.LongType()),
        T.StructField("N_VALUES", T.LongType()),
        T.StructField("VALUE_SUM", schemas.MONEY_SUM),
    ])


def apply_deltas(totals: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Add per-group deltas to stored totals (a grouped union, NULL keys included)."""
    prior = totals.select(*keys, F.col("TRANSACTION_COUNT").alias("d_rows"), F.col("N_VALUES").alias("d_vals"),
                          F.col("VALUE_SUM").alias("d_sum"))
    summed = prior.unionByName(deltas).groupBy(*keys).agg(
        F.sum("d_rows").cast("long").alias("TRANSACTION_COUNT"),
        F.sum("d_vals").cast("long").alias("N_VALUES"),
        F.coalesce(F.sum("d_sum"), F.lit(0)).cast(schemas.MONEY_SUM).alias("VALUE_SUM"))
    return summed.where(F.col("TRANSACTION_COUNT") > 0)


def totals_view(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Stored totals as reported: TOTAL_VALUE is NULL when no value was summed."""
    return totals.select(*keys, "TRANSACTION_COUNT",
                         F.when(F.col("N_VALUES") > 0, F.col("VALUE_SUM")).cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))


# ------------------------------------------------------------------- jobs

def stream_txn_ingest(spark: SparkSession, landing_dir: str, work_dir: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously merge arriving records into the typed transaction table.

    Each batch appends its latest deliveries to the log (the merge by
    TRANSACTION_ID happens on read: the latest delivery wins) and appends
    its quarantined rows, with their reasons, to the ``quarantine`` log.
    Returns the stored transaction table after the stream has caught up.
    """
    log = DeliveryLog(spark, f"{work_dir}/deliveries")
    quarantine = BatchLog(spark, f"{work_dir}/quarantine", QUARANTINE)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch_id, batch.withColumn("REASON", txn_quarantine_reason(batch)).where(
            F.col("REASON").isNotNull()))
        log.append(batch_id, load.latest_deliveries(batch))

    stream = read_landing(spark, landing_dir, fmt, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(merge_batch), f"{work_dir}/_checkpoint")
    return load.clean_credit(log.current())


def _totals_stream(spark: SparkSession, landing_dir: str, work_dir: str, keys: list[str], fmt: str,
                   max_files_per_trigger: int | None, on_update=None) -> DataFrame:
    log = DeliveryLog(spark, f"{work_dir}/deliveries")
    totals = BatchVersions(spark, f"{work_dir}/totals", totals_schema(keys))

    def update(batch: DataFrame, batch_id: int) -> None:
        latest, changed = replaced_deliveries(batch, log, batch_id)
        prior = totals.before(batch_id)
        updated = totals.commit(batch_id, apply_deltas(prior, total_deltas(changed, keys), keys))
        log.append(batch_id, latest)
        if on_update is not None:
            on_update(prior, updated, batch_id)

    stream = read_landing(spark, landing_dir, fmt, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(update), f"{work_dir}/_checkpoint")
    return totals.latest()


def stream_daily_type_totals(spark: SparkSession, landing_dir: str, work_dir: str, fmt: str = "parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily totals per transaction type, corrected as later deliveries arrive."""
    keys = ["TIMEID", "TRANSACTION_TYPE"]
    return totals_view(_totals_stream(spark, landing_dir, work_dir, keys, fmt, max_files_per_trigger), keys)


def stream_card_spend_totals(spark: SparkSession, landing_dir: str, work_dir: str, fmt: str = "parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each card's all-time count and total value, kept current batch by batch."""
    keys = ["CUST_CC_NO"]
    totals = _totals_stream(spark, landing_dir, work_dir, keys, fmt, max_files_per_trigger)
    return totals_view(totals.where(F.col("CUST_CC_NO").isNotNull()), keys)


def stream_card_daily_velocity(spark: SparkSession, landing_dir: str, work_dir: str, limit: int = 5,
                               fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Card-days with more than ``limit`` transactions.

    Flags are appended to the ``flags`` log by the batch in which a card-day
    first passes the limit; the returned table is the current set.
    """
    keys = ["CUST_CC_NO", "TIMEID"]
    flags = BatchLog(spark, f"{work_dir}/flags", T.StructType(
        [T.StructField(k, T.StringType()) for k in keys] + [T.StructField("TRANSACTION_COUNT", T.LongType())]))

    def emit(prior: DataFrame, updated: DataFrame, batch_id: int) -> None:
        over = updated.where((F.col("TRANSACTION_COUNT") > limit) & F.col("CUST_CC_NO").isNotNull()
                             & F.col("TIMEID").isNotNull())
        before = prior.where(F.col("TRANSACTION_COUNT") > limit).select(*keys)
        flags.append(batch_id, over.join(before, [over[k].eqNullSafe(before[k]) for k in keys], "left_anti"))

    totals = _totals_stream(spark, landing_dir, work_dir, keys, fmt, max_files_per_trigger, emit)
    return totals.where(F.col("CUST_CC_NO").isNotNull() & F.col("TIMEID").isNotNull()
                        & (F.col("TRANSACTION_COUNT") > limit)).select(*keys, "TRANSACTION_COUNT")


def days_late(raw: DataFrame) -> F.Column:
    """Days from the purchase date to the UTC arrival date; NULL unless a real date."""
    timeid = build_date_key("YEAR", "MONTH", "DAY")
    return F.datediff(utc_date("RECEIVED_AT"), date_key_to_date(timeid)).cast("int")


def late_records(raw: DataFrame, days: int = 30) -> DataFrame:
    """Deliveries whose purchase date is a real date more than ``days`` before arrival (UTC)."""
    dated = raw.select("TRANSACTION_ID", "RECEIVED_AT", build_date_key("YEAR", "MONTH", "DAY").alias("TIMEID"),
                       days_late(raw).alias("DAYS_LATE"))
    return dated.where(F.col("DAYS_LATE") > days)


LATE = T.StructType([
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("RECEIVED_AT", T.TimestampType()),
    T.StructField("TIMEID", T.StringType()),
    T.StructField("DAYS_LATE", T.IntegerType()),
])


def stream_late_txns(spark: SparkSession, landing_dir: str, work_dir: str, days: int = 30,
                     fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append late deliveries to their own table as they stream in.

    Each batch's late deliveries are added to a log, in whatever order they
    arrive.  Copies of a delivery share its RECEIVED_AT, and the returned table
    holds each (TRANSACTION_ID, RECEIVED_AT) once.
    """
    log = BatchLog(spark, f"{work_dir}/late_txns", LATE)
    keys = ["TRANSACTION_ID", "RECEIVED_AT"]

    def add(batch: DataFrame, batch_id: int) -> None:
        log.append(batch_id, late_records(batch, days).dropDuplicates(keys))

    stream = read_landing(spark, landing_dir, fmt, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(add), f"{work_dir}/_checkpoint")
    return log.read().dropDuplicates(keys).select("TRANSACTION_ID", "RECEIVED_AT", "TIMEID", "DAYS_LATE")


HOURLY = T.StructType([
    T.StructField("WINDOW_START", T.TimestampType()),
    T.StructField("ROWS", T.LongType()),
    T.StructField("DISTINCT_IDS", T.LongType()),
    T.StructField("LATE_ROWS", T.LongType()),
])
SEEN_IDS = T.StructType([
    T.StructField("WINDOW_START", T.TimestampType()),
    T.StructField("TRANSACTION_ID", T.LongType()),
])


def stream_hourly_arrivals(spark: SparkSession, landing_dir: str, work_dir: str, days_late_limit: int = 30,
                           fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered rows, distinct ids and late rows per UTC arrival hour.

    The ids seen in each hour are kept in a log to which every batch adds its
    new ones, so a copy landed long after its hour counts as a row but never
    as another id.
    """
    from cardmart.functions.columns import utc_hour_start

    hourly = BatchVersions(spark, f"{work_dir}/hourly", HOURLY)
    seen = BatchLog(spark, f"{work_dir}/seen_ids", SEEN_IDS)

    def update(batch: DataFrame, batch_id: int) -> None:
        late = F.when(days_late(batch) > days_late_limit, 1).otherwise(0)
        rows = batch.select(utc_hour_start("RECEIVED_AT").alias("WINDOW_START"), "TRANSACTION_ID", late.alias("_late"))
        pairs = rows.groupBy("WINDOW_START", "TRANSACTION_ID").agg(
            F.count(F.lit(1)).alias("_rows"), F.sum("_late").alias("_late"))
        fresh = save_table(pairs.select("WINDOW_START", "TRANSACTION_ID").join(
            seen.read(before=batch_id), ["WINDOW_START", "TRANSACTION_ID"], "left_anti"), "new-ids")
        deltas = pairs.groupBy("WINDOW_START").agg(F.sum("_rows").alias("ROWS"), F.sum("_late").alias("LATE_ROWS")).join(
            fresh.groupBy("WINDOW_START").agg(F.count(F.lit(1)).alias("DISTINCT_IDS")), "WINDOW_START", "left")
        deltas = deltas.select("WINDOW_START", "ROWS", F.coalesce("DISTINCT_IDS", F.lit(0)).alias("DISTINCT_IDS"),
                               "LATE_ROWS")
        merged = hourly.before(batch_id).unionByName(deltas).groupBy("WINDOW_START").agg(
            F.sum("ROWS").alias("ROWS"), F.sum("DISTINCT_IDS").alias("DISTINCT_IDS"),
            F.sum("LATE_ROWS").alias("LATE_ROWS"))
        hourly.commit(batch_id, merged)
        seen.append(batch_id, fresh)

    stream = read_landing(spark, landing_dir, fmt, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(update), f"{work_dir}/_checkpoint")
    return hourly.latest()
