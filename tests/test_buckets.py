"""Merges into bucketed tables, and differences between their versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.operators import load
from cardmart.plans import inputs, warehouse
from cardmart.session import new_work_dir
from cardmart.sinks import buckets
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.test_expected_rows import UTC, delivery

NEW_YEAR = dt.datetime(2019, 1, 1, tzinfo=UTC)


def test_merges_equal_one_load_and_touch_few_buckets(spark):
    raw = inputs.raw(spark, data_dir("odd"), "card_txns")
    table = warehouse.credit_buckets(spark, new_work_dir(spark, "credit"))
    parts = [raw.where(F.pmod(F.hash("RECEIVED_AT"), F.lit(3)) == i) for i in range(3)]
    for part in (*parts, parts[1]):
        warehouse.merge_txns(table, part)
    assert_same_rows(spark_rows(warehouse.stored_txns(table)), spark_rows(load.load_card_txns(raw)))

    before = table.entries()
    one = raw.limit(1)
    warehouse.merge_txns(table, one)
    after = table.entries()
    assert sum(before[b]["path"] != after[b]["path"] for b in before) == 1
    assert all(before[b]["digest"] == after[b]["digest"] for b in before)


def test_differences_between_versions(spark):
    """Made-up deliveries: an addition, a correction, a copy sent again and an untouched row."""
    early, late = NEW_YEAR - dt.timedelta(days=9), NEW_YEAR + dt.timedelta(days=9)
    rows = [delivery(1, early), delivery(2, early, value=5.0), delivery(3, early), delivery(2, late, value=6.0, day="2"),
            delivery(3, late), delivery(4, late)]
    raw = spark.createDataFrame(rows, schemas.RAW_CREDIT)
    end = NEW_YEAR + dt.timedelta(days=30)

    def found(old, new):
        changes = warehouse.changed_since_version(raw, new_work_dir(spark, "versions"), old, new)
        assert changes.columns == ["TRANSACTION_ID", "CHANGE", "CHANGED_COLUMNS", *schemas.column_names(schemas.CREDIT)[1:]]
        return {(r["TRANSACTION_ID"], r["CHANGE"], tuple(r["CHANGED_COLUMNS"] or ()), float(r["TRANSACTION_VALUE"])) for r in changes.collect()}

    columns = ("TRANSACTION_VALUE", "TIMEID")
    assert found(NEW_YEAR, end) == {(2, "updated", columns, 6.0), (4, "inserted", (), 1.0)}
    assert found(end, NEW_YEAR) == {(2, "updated", columns, 5.0), (4, "deleted", (), 1.0)}
    assert found(end, end) == set()


def test_changes_turn_one_version_into_the_other(spark):
    raw = inputs.raw(spark, data_dir("odd"), "card_txns")
    old, new = NEW_YEAR, dt.datetime(2019, 9, 1, tzinfo=UTC)
    changes = warehouse.changed_since_version(raw, new_work_dir(spark, "versions"), old, new).cache()
    before, after = (load.load_card_txns(raw.where(F.col("RECEIVED_AT") < F.lit(at))) for at in (old, new))
    applied = (before.join(changes, "TRANSACTION_ID", "left_anti")
               .union(changes.where("CHANGE != 'deleted'").select(*before.columns)))
    assert_same_rows(spark_rows(applied), spark_rows(after))
    assert {r[0] for r in changes.select("CHANGE").distinct().collect()} == {"inserted", "updated"}


def test_rows_of_a_bucket_move_once_and_frequent_keys_are_reduced_first(spark, monkeypatch):
    """Made-up deliveries, one of them sent forty times."""
    rows = [delivery(i, NEW_YEAR) for i in range(20)] + [delivery(3, NEW_YEAR + dt.timedelta(i), value=float(i)) for i in range(1, 41)]
    raw = spark.createDataFrame(rows, schemas.RAW_CREDIT)
    dealt = load.latest_by_time(raw.repartition("BRANCH_CODE"), "TRANSACTION_ID", "RECEIVED_AT", "BRANCH_CODE")
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1

    monkeypatch.setattr(buckets, "OFTEN", 10)
    table = warehouse.credit_buckets(spark, new_work_dir(spark, "credit"))
    warehouse.merge_txns(table, raw)
    assert_same_rows(spark_rows(warehouse.stored_txns(table)), spark_rows(load.load_card_txns(raw)))


def test_only_rows_merged_between_versions_are_compared(spark):
    """Made-up deliveries: the last merge corrects one of many transactions and adds another."""
    table = warehouse.credit_buckets(spark, new_work_dir(spark, "credit"), buckets=1)
    later = NEW_YEAR + dt.timedelta(days=1)
    deliveries = ([delivery(i, NEW_YEAR) for i in range(500)], [delivery(7, later, value=3.0), delivery(8, later)],
                  [delivery(7, later + dt.timedelta(days=1), value=4.0), delivery(900, later)])
    versions = [warehouse.merge_txns(table, spark.createDataFrame(rows, schemas.RAW_CREDIT)) for rows in deliveries]

    def found(old, new):
        return {(r["TRANSACTION_ID"], r["CHANGE"], float(r["TRANSACTION_VALUE"])) for r in table.changes(old, new).collect()}

    assert found(versions[0], versions[1]) == {(7, "updated", 3.0)}
    assert found(versions[0], versions[2]) == {(7, "updated", 4.0), (900, "inserted", 1.0)}
    assert found(versions[2], versions[1]) == {(7, "updated", 3.0), (900, "deleted", 1.0)}
    merged = table.rows_of(list(table.entries(versions[2]).values())).groupBy(buckets.MERGED_AT).count()
    assert sorted(r["count"] for r in merged.collect()) == [1, 2, 498]
