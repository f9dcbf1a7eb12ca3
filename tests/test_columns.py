"""Column functions on hand-made values, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardmart.functions import columns as C


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_format_phone_is_positional(spark):
    assert one_col(spark, ["9025550147", "12345", "123456789012", None], C.format_phone) == [
        "(902)555-0147", "(123)45-", "(123)456-7890", None]


def test_local_phone_gets_unknown_area(spark):
    assert one_col(spark, ["5550123", None], C.format_local_phone) == ["(000)555-0123", None]


def test_zip_padding_and_default(spark):
    assert one_col(spark, ["7501", "07501", "123456", "12345-6789", "N/A", " 501 ", None], C.pad_zip) == [
        "07501", "07501", "123456", None, None, "00501", None]
    assert one_col(spark, [None, "123456", "7501"], lambda c: C.pad_zip(C.fill_default_zip(c))) == [
        "99999", "123456", "07501"]


def test_read_int_rejects_non_integers(spark):
    assert one_col(spark, [" 7", "03", "+7", "7.0", "2O18", "", "99999999999", None], C.read_int) == [
        7, 3, 7, None, None, None, None, None]


def test_date_key_keeps_impossible_dates(spark):
    df = spark.createDataFrame([("2018", "2", "3"), ("2018", "2", "30"), ("2018", None, "3"), ("2O18", "1", "1"),
                                (" 2019", "12 ", "01")], "y string, m string, d string")
    got = [r[0] for r in df.select(C.build_date_key("y", "m", "d")).collect()]
    assert got == ["20180203", "20180230", None, None, "20191201"]


def test_calendar_validity(spark):
    values = ["20180230", "20160229", "20170229", "00000101", "00010101", "20181301", "2018023", None]
    assert one_col(spark, values, C.is_calendar_date) == [False, True, False, False, True, False, False, None]
    assert one_col(spark, ["20160229", "20170229"], C.date_key_to_date) == [dt.date(2016, 2, 29), None]


def test_names(spark):
    assert one_col(spark, ["mcDONALD", "mary-jane", "new york", "zoë o'neil"], C.title_case_name) == [
        "Mcdonald", "Mary-jane", "New York", "Zoë O'neil"]
    assert one_col(spark, ["NEW YORK", "é", ""], C.capitalize) == ["New york", "É", ""]


def test_street_address_propagates_null(spark):
    df = spark.createDataFrame([("12", "Elm Road"), (None, "Elm Road")], "a string, s string")
    assert [r[0] for r in df.select(C.full_street_address("a", "s")).collect()] == ["12 Elm Road", None]


def test_validators(spark):
    assert one_col(spark, ["07501", "7501", "07501\n", None], lambda c: C.validate_digits(c, 5)) == [
        True, False, False, False]
    assert one_col(spark, ["Zoë", "Mary Ann", "o'neil", "R2D2", ""], C.validate_letters) == [
        True, False, False, False, False]
    assert one_col(spark, ["NY", "ny", "N1", "NYC"], C.validate_state_code) == [True, True, False, False]
    assert one_col(spark, ["\t ab \n", None], C.strip_ws) == ["ab", None]


def test_time_parsing_ignores_session_zone(spark):
    s = "2018-07-09T08:15:30.000-04:00"
    got = spark.createDataFrame([(s,), ("junk",)], "v string").select(
        C.wall_clock("v").alias("w"), F.unix_seconds(C.parse_instant("v")).alias("u")).collect()
    assert got[0]["w"] == dt.datetime(2018, 7, 9, 8, 15, 30)
    assert got[0]["u"] == int(dt.datetime(2018, 7, 9, 12, 15, 30, tzinfo=dt.timezone.utc).timestamp())
    assert got[1]["w"] is None and got[1]["u"] is None


@pytest.mark.parametrize("part,whole,expected", [(1, 3, "33.33"), (2, 3, "66.67"), (1, 8, "12.50"),
                                                 (1, 200000, "0.00"), (1, 0, None), (5, 5, "100.00")])
def test_pct_half_up_is_exact(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    got = df.select(C.pct_half_up(F.col("p"), F.col("w"))).first()[0]
    assert got == (Decimal(expected) if expected is not None else None)


def test_normalize_text_and_state_code(spark):
    assert one_col(spark, ["\t NEW YORK \n", None], lambda c: C.normalize_text(c, "capitalize")) == ["New york", None]
    assert one_col(spark, [" MiXed "], lambda c: C.normalize_text(c, "lower")) == ["mixed"]
    assert one_col(spark, [" MiXed "], C.normalize_text) == ["MiXed"]
    assert one_col(spark, [" nj\t"], C.upper_state_code) == ["NJ"]
