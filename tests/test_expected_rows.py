"""Jobs on a few made-up rows with expected values written out by hand."""

from __future__ import annotations

import datetime as dt
import hmac
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions.columns import keyed_token, token_keys
from cardmart.operators.links import min_label_components
from cardmart.plans import analytics, inputs, reports, reviews, warehouse
from cardmart.session import new_work_dir
from cardmart.sinks.exports import export_csv, read_csv_text
from cardmart.sinks.warehouse import Warehouse
from cardmart.streaming import txns as streams
from tests.conftest import data_dir

UTC = dt.timezone.utc


def delivery(txn: int, received: dt.datetime, day: str = "1", month: str = "1", year: str = "2018", value: float = 1.0) -> tuple:
    values = {"TRANSACTION_ID": txn, "TRANSACTION_TYPE": "Fuel", "TRANSACTION_VALUE": value, "DAY": day, "MONTH": month,
              "YEAR": year, "CREDIT_CARD_NO": "4000000000000001", "CUST_SSN": 1, "BRANCH_CODE": 1, "RECEIVED_AT": received}
    return tuple(values[c] for c in schemas.column_names(schemas.RAW_CREDIT))


def land(spark, folder: str, *batches: list[tuple]) -> None:
    for rows in batches:
        spark.createDataFrame(rows, schemas.RAW_CREDIT).coalesce(1).write.mode("append").parquet(folder)


def test_type_totals_read_four_columns(spark):
    plan = reports.totals_by_type(inputs.credit(spark, data_dir("sf0.001")), "grocery")._jdf.queryExecution().executedPlan().toString()
    (schema,) = [line for line in plan.split("ReadSchema: struct<")[1:2]]
    columns = {field.split(":")[0] for field in schema.split(">")[0].split(",")}
    assert columns == {"TRANSACTION_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "RECEIVED_AT"}


def test_late_deliveries_in_any_order(spark):
    folder, work = new_work_dir(spark, "landing"), new_work_dir(spark, "work")
    at = dt.datetime(2018, 6, 10, 12, tzinfo=UTC)
    land(spark, folder, [delivery(1, at), delivery(1, at), delivery(9, dt.datetime(2018, 1, 3, tzinfo=UTC))],
         [delivery(2, at - dt.timedelta(days=20))], [delivery(1, at), delivery(3, at, month="6")])
    rows = streams.stream_late_txns(spark, folder, work, max_files_per_trigger=1).collect()
    assert {(r["TRANSACTION_ID"], r["DAYS_LATE"]) for r in rows} == {(1, 160), (2, 140)} and len(rows) == 2


def test_copies_landed_later_are_no_new_ids(spark):
    folder, work = new_work_dir(spark, "landing"), new_work_dir(spark, "work")
    at = dt.datetime(2018, 1, 2, 8, 15, tzinfo=UTC)
    land(spark, folder, [delivery(1, at), delivery(2, at)], [delivery(3, at + dt.timedelta(hours=9))], [delivery(1, at)])
    rows = streams.stream_hourly_arrivals(spark, folder, work, max_files_per_trigger=1).collect()
    assert sorted((r["ROWS"], r["DISTINCT_IDS"]) for r in rows) == [(1, 1), (3, 2)]


def test_long_chain_is_one_group(spark):
    chain = [(node, f"k{key}") for key in range(1000) for node in ((key * 617) % 1001, ((key + 1) * 617) % 1001)]
    edges = spark.createDataFrame(chain + [(5000, "own")], "node long, key string")
    labels = min_label_components(edges, edges.select("node"))
    assert {(r["label"], r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, 1001), (5000, 1)}


def test_csv_keeps_text_as_it_is(spark):
    rows = [("Grocery ", ' "quoted"; '), ("two\nlines", "back\\slash"), (None, 'ends with \\')]
    path = new_work_dir(spark, "csv")
    export_csv(spark.createDataFrame(rows, "a string, b string"), path)
    assert {tuple(r) for r in read_csv_text(spark, path, ["a", "b"]).collect()} == set(rows)


@pytest.mark.parametrize("state", ["½½", "N1", "N", "", None, "NYC"])
def test_state_argument(state):
    with pytest.raises(ValueError):
        reports.normalize_state_argument(state)


def test_totals_by_branch_state(spark):
    ct = spark.createDataFrame([(1, Decimal("2.50")), (1, None), (2, Decimal("9.00")), (3, Decimal("1.00"))],
                               "BRANCH_CODE long, TRANSACTION_VALUE decimal(10,2)")
    br = spark.createDataFrame([(1, "NY"), (2, "NJ"), (4, "NY")], "BRANCH_CODE long, BRANCH_STATE string")
    assert tuple(reports.totals_by_branch_state(ct, br, " ny ").first()) == (2, Decimal("2.50"))


def test_reversals_take_back_the_nearest_open_purchase(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice(["20180101", "20180102", "20180103", None]),
             Decimal(rng.choice([5, -5, 7, -7, 0]))) for i in range(300)] + [(900, "a", "20180102", None)]
    open_purchases, expected = {}, {}
    for txn, card, day, value in sorted(rows, key=lambda r: (r[2] or "", r[0])):
        stack = open_purchases.setdefault((card, abs(value or 0)), [])
        placed = card is not None and day is not None
        if value and value > 0 and placed:
            stack.append(txn)
        elif value and value < 0:
            expected[txn] = stack.pop() if placed and stack else None
    ct = spark.createDataFrame(rows, "TRANSACTION_ID long, CUST_CC_NO string, TIMEID string, TRANSACTION_VALUE decimal(10,2)")
    found = reviews.match_reversals(ct).collect()
    assert {r["TRANSACTION_ID"]: r["PURCHASE_ID"] for r in found} == expected and len(found) == len(expected)


def test_masked_numbers_still_join(spark):
    ct = spark.createDataFrame([(1, "Fuel", Decimal("1.00"), "123", 7, 1, "20180101"), (2, None, None, None, 8, 1, None)], schemas.CREDIT)
    ch = spark.createDataFrame([(7, "123", "NY", "07501"), (123, "7", None, None)],
                               "SSN long, CREDIT_CARD_NO string, CUST_STATE string, CUST_ZIP string")
    out = new_work_dir(spark, "masked")
    masked = {r["TRANSACTION_ID"]: r for r in warehouse.masked_extract(ct, ch, out, b"made up").collect()}
    holders = spark.read.parquet(f"{out}/customers")
    tokens = {r["CUST_ZIP"]: r for r in holders.collect()}
    token = hmac.new(b"made up", b"card\x00123", "sha256").hexdigest()
    assert all(path.endswith(".zstd.parquet") for path in spark.read.parquet(f"{out}/transactions").inputFiles())
    assert masked[1]["CARD_TOKEN"] == tokens["07501"]["CARD_TOKEN"] == token and masked[2]["CARD_TOKEN"] is None
    assert masked[1]["SSN_TOKEN"] == tokens["07501"]["SSN_TOKEN"] != tokens[None]["CARD_TOKEN"]
    assert holders.columns == ["SSN_TOKEN", "CARD_TOKEN", "CUST_STATE", "CUST_ZIP"]


def test_no_plan_holds_the_masking_key(spark):
    secret = b"made-up secret"
    masked = spark.range(5).select(keyed_token("id", "card", token_keys(spark, secret)).alias("token"))
    assert masked.where("token IS NOT NULL").count() == 5
    plan = masked._jdf.queryExecution().toString().lower()
    inner, outer = (bytes(byte ^ pad for byte in secret) for pad in (0x36, 0x5C))
    assert "sha2" in plan and not any(key.hex() in plan or key.decode("latin-1").lower() in plan for key in (secret, inner, outer))


def test_month_end_reports_read_stored_tables(spark):
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    folder = data_dir("sf0.001")
    ct, ch, br = inputs.credit(spark, folder), inputs.customers(spark, folder), inputs.branches(spark, folder)
    wh.replace("branch", br)
    wh.replace("customer", ch)
    warehouse.publish_credit_by_month(wh, ct)
    rows = [tuple(r) for r in warehouse.month_end_reports(wh, "201812").collect()]
    month = F.col("TIMEID").startswith("201812")
    expected = [("type", *r) for r in analytics.all_type_totals(ct.where(month)).collect()]
    expected += [("branch_state", *r) for r in analytics.all_state_totals(ct.where(month), br).collect()]
    expected += [("card", r[0], r[2], r[3]) for r in analytics.all_card_statements(ct).where("STATEMENT_MONTH = '201812'").collect()]
    expected += [("zip", r[0], r[2], r[3]) for r in analytics.zip_month_totals(ct, ch).where("MONTH = '201812'").collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    with pytest.raises(ValueError):
        warehouse.month_end_reports(wh, "2018-1")
