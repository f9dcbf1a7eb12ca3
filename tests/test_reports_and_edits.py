"""Report arguments, ordering and edge cases; the edit batch and its properties."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.operators.edits import apply_edits, edit_changes, rejected_edits
from cardmart.plans import reports

CT_SCHEMA = "TRANSACTION_ID long, TRANSACTION_TYPE string, TRANSACTION_VALUE decimal(10,2), CUST_CC_NO string, " \
            "CUST_SSN long, BRANCH_CODE long, TIMEID string"


@pytest.fixture(scope="module")
def ct(spark):
    rows = [
        (1, "Grocery", Decimal("10.00"), "4000000000000001", 900000001, 1, "20180301"),
        (2, "Grocery", None, "4000000000000001", 900000001, 1, "20180302"),
        (3, "grocery", Decimal("5.00"), "4000000000000001", 900000001, 2, "20180302"),
        (4, "Fuel", Decimal("7.50"), "4000000000000002", 900000002, 3, None),
        (5, "Fuel", Decimal("1.25"), None, 900000003, 3, "20180315"),
        (6, "Grocery ", Decimal("2.00"), "4000000000000002", 900000002, 1, "20180302"),
    ]
    return spark.createDataFrame(rows, CT_SCHEMA)


@pytest.fixture(scope="module")
def ch(spark):
    cols = schemas.column_names(schemas.CUSTOMER)
    base = dict.fromkeys(cols)
    people = []
    for ssn, card, zip5 in [(900000001, "4000000000000001", "07501"), (900000002, "4000000000000002", "07501"),
                            (900000004, "4000000000000002", "07501"), (900000005, None, "07501")]:
        r = dict(base, SSN=ssn, CREDIT_CARD_NO=card, CUST_ZIP=zip5, FIRST_NAME="Ann", LAST_NAME="Lee",
                 CUST_CITY="Reno", CUST_STATE="NV", FULL_STREET_ADDRESS="1 Main St")
        people.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(people, schemas.CUSTOMER)


@pytest.mark.parametrize("call", [
    lambda ct, ch: reports.txns_by_zip_month(ct, ch, "7501", "201803"),
    lambda ct, ch: reports.txns_by_zip_month(ct, ch, "07501", "2018-03"),
    lambda ct, ch: reports.holder_lookup(ch, "12345678"),
    lambda ct, ch: reports.monthly_card_statement(ct, "400000000000000", "201803"),
    lambda ct, ch: reports.holder_txns_between(ct, ch, "900000001", "2018031", "20180331"),
    lambda ct, ch: reports.totals_by_type(ct, "Gro cery"),
    lambda ct, ch: reports.totals_by_type(ct, "  "),
    lambda ct, ch: reports.totals_by_branch_state(ct, ch, "N1"),
])
def test_bad_arguments_raise(ct, ch, call):
    with pytest.raises(ValueError):
        call(ct, ch)


def test_zip_listing_repeats_shared_cards_newest_first(spark, ct, ch):
    rows = reports.txns_by_zip_month(ct, ch, "07501", "201803").collect()
    ids = [r["TRANSACTION_ID"] for r in rows]
    # Card ...0002 has two holders in the ZIP, so its rows appear twice; the unowned card drops out.
    assert ids == [6, 6, 3, 2, 1]


def test_type_totals_match_exact_text_and_empty_type(ct):
    got = reports.totals_by_type(ct, "  gROCERY ").first()
    assert (got["TRANSACTION_COUNT"], got["TOTAL_VALUE"]) == (2, Decimal("10.00"))
    none = reports.totals_by_type(ct, "Travel").first()
    assert (none["TRANSACTION_COUNT"], none["TOTAL_VALUE"]) == (0, None)


def test_statement_lines_carry_month_totals(ct):
    rows = reports.monthly_card_statement(ct, "4000000000000001", "201803").collect()
    assert [r["TRANSACTION_ID"] for r in rows] == [3, 2, 1]
    assert {(r["TRANSACTION_COUNT"], r["TOTAL_VALUE"]) for r in rows} == {(3, Decimal("15.00"))}


def test_between_is_inclusive_and_reversed_bounds_are_empty(ct, ch):
    assert [r[0] for r in reports.holder_txns_between(ct, ch, "900000001", "20180301", "20180302").collect()] == [3, 2, 1]
    assert reports.holder_txns_between(ct, ch, "900000001", "20180331", "20180301").count() == 0
    assert reports.holder_lookup(ch, "900000009").count() == 0


# -------------------------------------------------------------------- edits

EDIT_SCHEMA = "SEQ long, SSN string, FIELD string, VALUE string, VALUE2 string"
# Edits as staff might type them; names and values are made up for the test.
BATCH = [
    (1, "900000001", "FIRST_NAME", "robin", None),
    (2, " 900000001\t", "FIRST_NAME", "jORDAN", None),
    (3, "900000001", "FIRST_NAME", "R2D2", None),
    (4, "900000001", "MIDDLE_NAME", "RAY", None),
    (5, "900000001", "LAST_NAME", "stone", None),
    (6, "900000002", "FULL_STREET_ADDRESS", "12", "Elm Road"),
    (7, "900000002", "CUST_CITY", "new york", None),
    (8, "900000002", "CUST_STATE", "nj", None),
    (9, "900000002", "CUST_ZIP", "99999", None),
    (10, "900000002", "CUST_COUNTRY", "UNITED STATES", None),
    (11, "900000004", "CUST_PHONE", "2125550123\n", None),
    (12, "900000004", "CUST_EMAIL", "Not An Email", None),
    (13, "900000004", "LAST_NAME", "o'neil", None),
    (14, "900000004", "CREDIT_CARD_NO", "1", None),
    (15, "999999999", "CUST_CITY", "reno", None),
    (16, "90000001", "CUST_CITY", "reno", None),
    (17, "900000002", "cust_city", "reno", None),
    (18, "900000002", "CUST_ZIP", "½2345", None),
    (19, "900000002", "CUST_CITY", None, None),
    (20, "900000002", "FULL_STREET_ADDRESS", "12B", "Elm Road"),
]


def test_edit_batch_outcomes(spark, ch):
    edits = spark.createDataFrame(BATCH, EDIT_SCHEMA)
    after = {r["SSN"]: r for r in apply_edits(ch, edits).collect()}
    a, b, c = after[900000001], after[900000002], after[900000004]
    assert (a["FIRST_NAME"], a["MIDDLE_NAME"], a["LAST_NAME"]) == ("Jordan", "ray", "Stone")
    assert (b["FULL_STREET_ADDRESS"], b["CUST_CITY"], b["CUST_STATE"], b["CUST_ZIP"], b["CUST_COUNTRY"]) == (
        "12 Elm Road", "New york", "NJ", "99999", "United states")
    assert (c["CUST_PHONE"], c["CUST_EMAIL"], c["LAST_NAME"], c["CREDIT_CARD_NO"]) == (
        "(212)555-0123", "Not An Email", "Lee", "4000000000000002")
    assert len(after) == ch.count()
    reasons = dict(rejected_edits(ch, edits).collect())
    assert reasons == {3: "value", 13: "value", 14: "field", 15: "unmatched", 16: "ssn", 17: "field",
                       18: "value", 19: "value", 20: "value"}
    changes = {(r["SSN"], r["FIELD"]): (r["OLD_VALUE"], r["NEW_VALUE"], r["LAST_SEQ"])
               for r in edit_changes(ch, edits).collect()}
    assert changes[(900000001, "FIRST_NAME")] == ("Ann", "Jordan", 2)
    assert (900000002, "CUST_ZIP") in changes


FIELDS = ["FIRST_NAME", "MIDDLE_NAME", "CUST_CITY", "CUST_STATE", "CUST_ZIP", "CUST_PHONE", "cust_city"]
VALUES = ["abc", "Zoë", "ny", "N1", "07501", "2125550123", " x ", "12", None]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["900000001", "900000002", "900000009", "bad"]),
                          st.sampled_from(FIELDS), st.sampled_from(VALUES)), min_size=1, max_size=8))
def test_batch_equals_one_at_a_time_and_is_idempotent(spark, ch, edits):
    rows = [(i + 1, s, f, v, None) for i, (s, f, v) in enumerate(edits)]
    batch = spark.createDataFrame(rows, EDIT_SCHEMA)
    once = apply_edits(ch, batch)
    twice = apply_edits(once, batch)
    stepwise = ch
    for row in rows:
        stepwise = apply_edits(stepwise, spark.createDataFrame([row], EDIT_SCHEMA))
    key = F.col("SSN")
    assert sorted(once.orderBy(key).collect()) == sorted(twice.orderBy(key).collect())
    assert sorted(once.orderBy(key).collect()) == sorted(stepwise.orderBy(key).collect())


def test_single_edit_and_joins(spark, ct, ch):
    from cardmart.operators.edits import update_customer
    from cardmart.operators.joins import join_credit_customer

    updated = update_customer(ch, " 900000002 ", "CUST_STATE", " ca ")
    assert updated.where("SSN = 900000002").first()["CUST_STATE"] == "CA"
    unchanged = update_customer(ch, "900000002", "CUST_STATE", "C4")
    assert unchanged.where("SSN = 900000002").first()["CUST_STATE"] == "NV"
    joined = join_credit_customer(ct, ch)
    # Card ...0002 has two holders: rows 4 and 6 each appear twice; row 5 has no card.
    assert sorted(r["TRANSACTION_ID"] for r in joined.collect()) == [1, 2, 3, 4, 4, 6, 6]


def test_branch_join_drops_unknown_codes(spark, ct):
    from cardmart import schemas
    from cardmart.operators.joins import join_credit_branch

    br = spark.createDataFrame([(1, "Example Bank", None, "Reno", "NV", "07501", None, None)], schemas.BRANCH)
    joined = join_credit_branch(ct, br)
    assert sorted(r["TRANSACTION_ID"] for r in joined.collect()) == [1, 2, 6]
    assert "BRANCH_STATE" in joined.columns
