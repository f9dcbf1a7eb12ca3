"""Streaming jobs against brute-force batch results, including a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.operators import load
from cardmart.operators.edits import apply_edits
from cardmart.streaming import edits as edit_streams
from cardmart.streaming import txns as streams
from tests.compare import assert_same_rows, spark_rows

UTC = dt.timezone.utc


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2018, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)


def txn(i, value, card, received, day="1", month="1", year="2018", kind="Grocery"):
    return (i, kind, value, day, month, year, card, 900000000 + i, 1, received)


# Deliveries in arrival order, cut into four landing files.  They include a
# correction arriving in a later file, an exact copy in a later file, a late
# record, a NULL card, bad date parts and a busy card.
HOT = "4000000000000001"
SLICES = [
    [txn(1, 10.0, HOT, ts(0)), txn(2, 5.0, HOT, ts(0)), txn(3, None, None, ts(0, 13)),
     txn(4, 7.0, "4000000000000002", ts(0, 14), day="30", month="2")],
    [txn(1, 12.5, HOT, ts(1)), txn(5, 1.0, HOT, ts(1)), txn(5, 1.0, HOT, ts(1)),
     txn(6, 2.0, "4000000000000002", ts(1), year="2O18")],
    [txn(2, 5.0, HOT, ts(0)), txn(7, 3.0, HOT, ts(90), day="1", month="1"), txn(8, -4.0, HOT, ts(2), kind="grocery ")],
    [txn(9, 6.0, HOT, ts(2)), txn(10, 6.0, HOT, ts(2)), txn(11, 6.0, HOT, ts(2)), txn(12, 6.0, HOT, ts(2))],
]


def land(spark, landing: str, slices) -> None:
    for rows in slices:
        spark.createDataFrame(rows, schemas.RAW_CREDIT).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def all_raw(spark):
    return spark.createDataFrame([r for s in SLICES for r in s], schemas.RAW_CREDIT)


def run_in_two_parts(spark, job, **kw):
    """Land half of the files, run, land the rest, run again on the same checkpoint."""
    root = tempfile.mkdtemp(prefix="cardmart-stream-")
    land(spark, f"{root}/landing", SLICES[:2])
    job(spark, f"{root}/landing", f"{root}/work", max_files_per_trigger=1, **kw)
    land(spark, f"{root}/landing", SLICES[2:])
    return job(spark, f"{root}/landing", f"{root}/work", max_files_per_trigger=1, **kw)


def test_ingest_equals_batch_load_after_restart(spark, all_raw):
    got = run_in_two_parts(spark, streams.stream_txn_ingest)
    assert_same_rows(spark_rows(got), spark_rows(load.load_card_txns(all_raw)))


def test_daily_type_totals_apply_corrections(spark, all_raw):
    got = run_in_two_parts(spark, streams.stream_daily_type_totals)
    ct = load.load_card_txns(all_raw)
    expected = ct.groupBy("TIMEID", "TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("n"), F.sum("TRANSACTION_VALUE").cast("decimal(20,2)").alias("v"))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_card_totals_and_velocity(spark, all_raw):
    ct = load.load_card_txns(all_raw)
    got = run_in_two_parts(spark, streams.stream_card_spend_totals)
    expected = ct.where("CUST_CC_NO IS NOT NULL").groupBy("CUST_CC_NO").agg(
        F.count(F.lit(1)), F.sum("TRANSACTION_VALUE").cast("decimal(20,2)"))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    flags = run_in_two_parts(spark, streams.stream_card_daily_velocity, limit=3)
    expected_flags = ct.where("CUST_CC_NO IS NOT NULL AND TIMEID IS NOT NULL").groupBy(
        "CUST_CC_NO", "TIMEID").count().where("count > 3")
    assert_same_rows(spark_rows(flags), spark_rows(expected_flags))
    assert len(spark_rows(flags)) == 1


def test_late_records_and_hourly_arrivals(spark, all_raw):
    late = run_in_two_parts(spark, streams.stream_late_txns)
    assert [(r["TRANSACTION_ID"], r["DAYS_LATE"]) for r in late.collect()] == [(7, 90)]
    hourly = {r["WINDOW_START"]: r for r in run_in_two_parts(spark, streams.stream_hourly_arrivals).collect()}
    first = hourly[dt.datetime(2018, 1, 2, 12)]
    assert (first["ROWS"], first["DISTINCT_IDS"], first["LATE_ROWS"]) == (4, 3, 0)
    assert sum(r["ROWS"] for r in hourly.values()) == all_raw.count()


def test_edit_stream_equals_batch(spark):
    cols = schemas.column_names(schemas.CUSTOMER)
    base = dict.fromkeys(cols)
    people = [tuple(dict(base, SSN=s, FIRST_NAME="Ann")[c] for c in cols) for s in (900000001, 900000002)]
    customers = spark.createDataFrame(people, schemas.CUSTOMER)
    # Edits as typed by staff; the values are made up for the test.
    rows = [(1, "900000001", "FIRST_NAME", "bo", None), (2, "900000001", "FIRST_NAME", "cy", None),
            (3, "900000001", "FIRST_NAME", "d4", None), (4, "900000002", "CUST_ZIP", "07501", None),
            (5, "900000009", "CUST_CITY", "reno", None), (6, "900000002", "CUST_ZIP", "1", None)]
    root = tempfile.mkdtemp(prefix="cardmart-edits-")
    for part in (rows[:2], rows[2:4], rows[4:]):
        spark.createDataFrame(part, schemas.RAW_EDITS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = edit_streams.stream_holder_edits(spark, f"{root}/landing", customers, f"{root}/work",
                                               max_files_per_trigger=1)
    expected = apply_edits(customers, spark.createDataFrame(rows, schemas.RAW_EDITS))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    rejected = edit_streams.BatchLog(spark, f"{root}/work/rejected", edit_streams.REJECTED).read().collect()
    assert sorted(map(tuple, rejected)) == [(3, "value"), (5, "unmatched"), (6, "value")]
