"""Sources and sinks: JSON-lines and payload scans, atomic table replacement, CSV export."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart import schemas
from cardmart.plans import warehouse
from cardmart.sinks.exports import export_csv, read_csv_text
from cardmart.sinks.warehouse import Warehouse
from cardmart.sources import json_api
from cardmart.sources.json_lines import enforce_schema, scan_json_lines


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cardmart-test-")


# Branch records as a loader would receive them; the values are made up for the test.
BRANCH_LINES = [
    {"BRANCH_CODE": 1, "BRANCH_NAME": "Example Bank", "BRANCH_STREET": "Main", "BRANCH_CITY": "Reno",
     "BRANCH_STATE": "NV", "BRANCH_ZIP": 7501, "BRANCH_PHONE": "9025550147",
     "LAST_UPDATED": "2018-07-09T08:15:30.000-04:00"},
    {"BRANCH_CODE": 1, "BRANCH_NAME": "Example Bank", "BRANCH_STREET": "Main", "BRANCH_CITY": "Reno",
     "BRANCH_STATE": "NV", "BRANCH_ZIP": None, "BRANCH_PHONE": "12345",
     "LAST_UPDATED": "2019-01-01T00:00:00.000+00:00"},
    {"BRANCH_CODE": 2, "BRANCH_NAME": None, "BRANCH_CITY": "Elko", "BRANCH_STATE": "nv",
     "BRANCH_ZIP": "07501-1234", "LAST_UPDATED": None, "EXTRA": "ignored"},
]


def write_lines(path: str, rows: list[dict]) -> None:
    with open(path, "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def test_branch_load_from_json_lines(spark):
    root = scratch()
    write_lines(f"{root}/branches.json", BRANCH_LINES)
    stored = warehouse.load_json_table(spark, "branch", f"{root}/branches.json", f"{root}/wh")
    got = {r["BRANCH_CODE"]: r for r in stored.collect()}
    assert got[1]["BRANCH_ZIP"] == "99999" and got[1]["BRANCH_PHONE"] == "(123)45-"
    assert got[1]["LAST_UPDATED"] == dt.datetime(2019, 1, 1, 0, 0, 0)
    assert got[2]["BRANCH_ZIP"] is None and got[2]["BRANCH_STATE"] == "nv"
    audit = spark.read.parquet(f"{root}/wh/_audits/bank_branches/*").collect()
    assert [(r["KEY_VALUE"], r["ROW_COUNT"]) for r in audit] == [("1", 2)]
    assert spark.table("branch").count() == 2


def test_null_key_and_malformed_line_fail_the_load(spark):
    root = scratch()
    write_lines(f"{root}/nulls.json", [dict(BRANCH_LINES[0], BRANCH_CODE=None)])
    with pytest.raises(Exception):
        enforce_schema(scan_json_lines(spark, f"{root}/nulls.json", schemas.RAW_BRANCH),
                       schemas.RAW_BRANCH, "bank_branches").collect()
    with open(f"{root}/bad.json", "w") as f:
        f.write('{"BRANCH_CODE": 1}\n{not json\n')
    with pytest.raises(Exception):
        scan_json_lines(spark, f"{root}/bad.json", schemas.RAW_BRANCH).collect()


def test_payload_source_reads_urls_and_fails_on_http_error(spark, monkeypatch):
    root = scratch()
    apps = [{"Application_ID": "LA000000001", "Gender": "Male", "Credit_History": 1, "Application_Status": "Y"},
            {"Application_ID": "LA000000002", "Married": "No", "Credit_History": None}]
    for name, part in [("p0", apps[:1]), ("p1,b", apps[1:])]:
        with open(f"{root}/{name}.json", "w") as f:
            json.dump(part, f)
    df = json_api.scan_json_api(spark, [f"file://{root}/p0.json", f"file://{root}/p1,b.json"], schemas.RAW_LOAN)
    got = sorted(df.collect())
    assert [r["Application_ID"] for r in got] == ["LA000000001", "LA000000002"]
    assert got[0]["Credit_History"] == 1 and got[1]["Married"] == "No"
    saved = sorted(json_api.scan_saved_payload(spark, [f"{root}/p0.json", f"{root}/p1,b.json"], schemas.RAW_LOAN).collect())
    assert saved == got

    class Failing:
        status = 503

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    monkeypatch.setattr(json_api.urllib.request, "urlopen", lambda url, timeout: Failing())
    reader = json_api.JsonApiReader(schemas.RAW_LOAN, {"path": "http://payload.invalid/loans"})
    with pytest.raises(OSError):
        list(reader.read(reader.partitions()[0]))


def test_replace_is_atomic_and_visible_to_new_sessions(spark):
    wh = Warehouse(spark, f"{scratch()}/wh", database="cardmart_test")
    schema = T.StructType([T.StructField("SSN", T.LongType()), T.StructField("FIRST_NAME", T.StringType())])
    first = spark.createDataFrame([(1, "a")], schema)
    wh.replace("people", first, schema)
    failing = first.withColumn("FIRST_NAME", F.raise_error(F.lit("write interrupted")))
    with pytest.raises(Exception):
        wh.replace("people", failing, schema)
    assert [tuple(r) for r in wh.read("people").collect()] == [(1, "a")]
    wh.replace("people", spark.createDataFrame([(2, "b")], schema), schema)
    other = Warehouse(spark.newSession(), wh.root, database="cardmart_test")
    assert [r["SSN"] for r in other.read("people").collect()] == [2]
    assert [r["SSN"] for r in spark.table("cardmart_test.people").collect()] == [2]


def test_csv_export_round_trip(spark):
    root = scratch()
    rows = [(1, "Bank; One", None, "", "NV", "07501", "(902)555-0147", dt.datetime(2018, 7, 9, 8, 15, 30))]
    df = spark.createDataFrame(rows, schemas.BRANCH)
    export_csv(df, f"{root}/branch")
    first_line = open([os.path.join(f"{root}/branch", p) for p in sorted(os.listdir(f"{root}/branch"))
                       if p.endswith(".csv")][0]).readline()
    assert first_line.startswith('"BRANCH_CODE";"BRANCH_NAME"')
    back = read_csv_text(spark, f"{root}/branch", schemas.column_names(schemas.BRANCH)).first()
    assert back["BRANCH_CODE"] == "1" and back["BRANCH_NAME"] == "Bank; One"
    assert back["BRANCH_STREET"] is None and back["BRANCH_CITY"] is None
    assert back["LAST_UPDATED"] == "2018-07-09 08:15:30"


def test_history_closes_previous_versions(spark):
    cols = schemas.column_names(schemas.RAW_CUSTOMER)
    base = dict.fromkeys(cols)

    def rec(ssn, street, ts):
        r = dict(base, SSN=ssn, STREET_NAME=street, APT_NO="1", CUST_ZIP="7501", CUST_PHONE="5550123", LAST_UPDATED=ts)
        return tuple(r[c] for c in cols)

    first = spark.createDataFrame([rec(1, "Old Road", "2017-01-01T00:00:00.000+00:00")], schemas.RAW_CUSTOMER)
    later = spark.createDataFrame([rec(1, "New Road", "2018-01-01T00:00:00.000+00:00"),
                                   rec(2, "Elm", None)], schemas.RAW_CUSTOMER)
    empty = spark.createDataFrame([], warehouse.HISTORY)
    h = warehouse.merge_history(warehouse.merge_history(empty, first), later)
    rows = sorted(h.collect(), key=lambda r: r["VALID_FROM"])
    assert [(r["FULL_STREET_ADDRESS"], r["IS_CURRENT"]) for r in rows] == [("1 Old Road", False), ("1 New Road", True)]
    assert rows[0]["VALID_TO"] == rows[1]["VALID_FROM"]
    again = warehouse.merge_history(h, later)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, h.collect()))


def test_monthly_layout_reads_one_folder(spark):
    import contextlib
    import io

    from cardmart.plans import reports

    rows = [(1, "Fuel", None, "4000000000000001", 9, 1, "20180301"),
            (2, "Fuel", None, "4000000000000001", 9, 1, "20180415"),
            (3, "Fuel", None, "4000000000000002", 9, 1, None)]
    ct = spark.createDataFrame(rows, schemas.CREDIT)
    wh = Warehouse(spark, f"{scratch()}/wh")
    stored = warehouse.publish_credit_by_month(wh, ct)
    assert sorted(r["TRANSACTION_ID"] for r in stored.collect()) == [1, 2, 3]
    march = warehouse.credit_month(wh, "201803")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        march.explain()
    assert "PartitionFilters: [isnotnull(TXN_MONTH" in out.getvalue()
    assert march.columns == schemas.column_names(schemas.CREDIT)
    lines = reports.monthly_card_statement(march, "4000000000000001", "201803").collect()
    assert [r["TRANSACTION_ID"] for r in lines] == [1]
