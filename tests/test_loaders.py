"""Loaders on hand-made deliveries: which record survives, and how it is cleaned."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardmart import schemas
from cardmart.operators import load
from cardmart.sources.json_lines import scan_json_lines, write_json_lines

UTC = dt.timezone.utc


def customer(ssn, first, updated, street="Elm", apt="1", zip5="7501", phone="5550123"):
    cols = schemas.column_names(schemas.RAW_CUSTOMER)
    # Made-up customer records for the test.
    row = dict.fromkeys(cols)
    row.update(SSN=ssn, FIRST_NAME=first, LAST_NAME="o'NEIL", MIDDLE_NAME="LEE", STREET_NAME=street,
               APT_NO=apt, CUST_ZIP=zip5, CUST_PHONE=phone, LAST_UPDATED=updated)
    return tuple(row[c] for c in cols)


def test_customer_latest_instant_wins_and_ties_take_greatest_text(spark):
    rows = [
        customer(1, "amy", "2018-01-01T10:00:00.000-05:00"),            # 15:00 UTC
        customer(1, "zoe", "2018-01-01T16:00:00.000+01:00"),            # 15:00 UTC, same instant
        customer(1, "bob", None),                                       # NULL is oldest
        customer(2, "cy", None),
        customer(2, "cy", None),                                        # an exact repeat
        customer(3, "dee", "2017-06-01T00:00:00.000+00:00", street="Old"),
        customer(3, "dee", "2018-06-01T00:00:00.000+00:00", street="New", zip5="12345-6789", apt=None),
    ]
    ch = {r["SSN"]: r for r in load.load_card_holders(spark.createDataFrame(rows, schemas.RAW_CUSTOMER)).collect()}
    assert len(ch) == 3
    assert ch[1]["FIRST_NAME"] == "Zoe" and ch[1]["LAST_UPDATED"] == dt.datetime(2018, 1, 1, 16, 0, 0)
    assert ch[1]["LAST_NAME"] == "O'neil" and ch[1]["MIDDLE_NAME"] == "lee"
    assert ch[1]["CUST_PHONE"] == "(000)555-0123" and ch[1]["CUST_ZIP"] == "07501"
    assert ch[2]["FIRST_NAME"] == "Cy" and ch[2]["LAST_UPDATED"] is None
    assert ch[3]["FULL_STREET_ADDRESS"] is None and ch[3]["CUST_ZIP"] is None


def test_transaction_latest_delivery_wins(spark):
    def txn(i, value, received, day="3"):
        return (i, "Grocery", value, day, "2", "2018", "4000000000000001", 9, 1, received)

    first = dt.datetime(2018, 2, 4, tzinfo=UTC)
    rows = [txn(1, 10.0, first), txn(1, 10.0, first), txn(1, 12.345, first + dt.timedelta(days=3), day="30"),
            txn(2, None, first), txn(3, 5.0, first, day=" 7")] + [txn(4, 1.0, first)] * 50
    ct = {r["TRANSACTION_ID"]: r for r in load.load_card_txns(spark.createDataFrame(rows, schemas.RAW_CREDIT)).collect()}
    assert len(ct) == 4
    assert ct[1]["TRANSACTION_VALUE"] == Decimal("12.35") and ct[1]["TIMEID"] == "20180230"
    assert ct[2]["TRANSACTION_VALUE"] is None
    assert ct[3]["TIMEID"] == "20180207"
    assert ct[4]["CUST_CC_NO"] == "4000000000000001"


def test_json_lines_are_written_compressed_and_read_back(spark, tmp_path):
    """Made-up branch codes and times."""
    rows = spark.createDataFrame([(i, dt.datetime(2019, 1, 1, tzinfo=UTC)) for i in range(50)], "ID long, AT timestamp")
    write_json_lines(rows, f"{tmp_path}/lines")
    back = scan_json_lines(spark, f"{tmp_path}/lines", rows.schema)
    assert all(path.endswith(".json.gz") for path in back.inputFiles())
    assert sorted(back.collect()) == sorted(rows.collect())
