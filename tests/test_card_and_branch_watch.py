"""Card use and branches over time, on made-up rows with results written out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from cardmart.plans import branch_watch, card_use, duplicates, inputs
from cardmart.session import new_work_dir, save_table
from tests.conftest import data_dir

UTC = dt.timezone.utc
TXNS = "TRANSACTION_ID long, TRANSACTION_TYPE string, TRANSACTION_VALUE decimal(10,2), CUST_CC_NO string, BRANCH_CODE long, TIMEID string"


def txns(spark, *rows: tuple[str | None, str | None, int, str], value: str | None = "1.00"):
    """Made-up transactions (card, yyyymmdd, branch, type), each of the same value."""
    return spark.createDataFrame([(i, kind, value and Decimal(value), card, branch, day)
                                  for i, (card, day, branch, kind) in enumerate(rows)], TXNS)


def test_purchases_stay_with_the_old_zip(spark):
    ct = txns(spark, *[("a", day, 1, "Fuel") for day in ("20170101", "20180309", "20180310", "20180401", "20180230", None)],
              ("b", "20180101", 1, "Fuel"), ("x", "20180101", 1, "Fuel"))
    ch = spark.createDataFrame([(1, "a", "22222"), (2, "a", "33333"), (3, "b", None)], "SSN long, CREDIT_CARD_NO string, CUST_ZIP string")
    moves = [(1, dt.datetime(2018, 1, 1, tzinfo=UTC), "11111"), (1, dt.datetime(2018, 3, 10, 8, tzinfo=UTC), None),
             (1, dt.datetime(2018, 3, 10, 23, tzinfo=UTC), "22222")]
    history = spark.createDataFrame(moves, "SSN long, VALID_FROM timestamp, CUST_ZIP string")
    found = card_use.txns_by_zip_at_purchase(ct, ch, history).collect()
    assert {tuple(r) for r in found} == {("11111", 2, Decimal(2)), ("22222", 2, Decimal(2)), ("33333", 4, Decimal(4)), (None, 1, Decimal(1))}


def test_trips_end_at_home_or_after_a_gap(spark):
    """Branch 1 is at home in NY, 2 in NJ, 3 in CA, and 4 nowhere."""
    ct = txns(spark, ("a", "20180101", 2, "x"), ("a", "20180101", 1, "x"), ("a", "20180103", 3, "x"), ("a", "20180103", 3, "x"),
              ("a", "20180104", 1, "x"), ("a", "20180105", 2, "x"), ("a", "20180112", 2, "x"), ("a", "20180120", 3, "x"),
              ("a", "20180121", 4, "x"), ("b", "20180101", 2, "x"), value=None)
    ch = spark.createDataFrame([("a", " ny"), ("a", None), ("b", None)], "CREDIT_CARD_NO string, CUST_STATE string")
    br = spark.createDataFrame([(1, "NY "), (2, "nj"), (3, "CA"), (4, None)], "BRANCH_CODE long, BRANCH_STATE string")
    found = card_use.card_trips(ct, ch, br).orderBy("FIRST_DAY").collect()
    january = {n: dt.date(2018, 1, n) for n in range(1, 32)}
    assert [tuple(r) for r in found] == [("a", january[1], january[3], ["CA", "NJ"], 3, None), ("a", january[5], january[12], ["NJ"], 2, None),
                                         ("a", january[20], january[20], ["CA"], 1, None)]


def test_trips_move_days_to_their_card_once(spark):
    """Rows without a card, a real date or a known branch, and repeated ones, change no trip's days."""
    odd = [(None, "20180102", 1, "x"), ("a", "20180230", 1, "x"), ("a", None, 2, "x"), ("a", "20180102", 9, "x")]
    ct = txns(spark, *odd, ("a", "20180101", 2, "x"), ("a", "20180101", 2, "x"), ("a", "20180104", 2, "x"), *odd)
    ch = spark.createDataFrame([("a", "NY"), ("a", "ny"), (None, "NJ")], "CREDIT_CARD_NO string, CUST_STATE string")
    br = spark.createDataFrame([(1, "NY"), (2, "NJ")], "BRANCH_CODE long, BRANCH_STATE string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = card_use.card_trips(ct, ch, br)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [("a", dt.date(2018, 1, 1), dt.date(2018, 1, 4), ["NJ"], 3, Decimal(3))]
    finally:
        spark.conf.set(limit, usual)
    # Both sides of the branch join, the daily sums, and the days and home states of each card.
    assert plan.count("Exchange hashpartitioning") == 5


def shows(days: list[tuple[int, str]], types: tuple[str, ...], gap: int) -> bool:
    ends = {day for day, kind in days if kind == types[0]}
    for wanted in types[1:]:
        ends = {day for day, kind in days if kind == wanted and any(0 < day - end <= gap for end in ends)}
    return bool(ends)


def test_sequences_match_brute_force(spark):
    import random
    rng = random.Random(7)
    cards = {f"c{i}": [(rng.randint(1, 28) + 31 * rng.randint(0, 3), rng.choice("xyz")) for _ in range(9)] for i in range(12)}
    start = dt.date(2018, 1, 1)
    ct = txns(spark, *[(card, f"{start + dt.timedelta(day):%Y%m%d}", 1, kind) for card, days in cards.items() for day, kind in days],
              (None, "20180101", 1, "x"), ("d", "20180230", 1, "x"), ("e", "20180101", 1, None))
    found = {tuple(r["TYPES"]): r["CARDS"] for r in card_use.purchase_sequences(ct, gap=25, share=0.4).collect()}
    expected = {}
    for types in (t for size in (2, 3, 4, 5, 6) for t in product("xyz", repeat=size)):
        count = sum(shows(days, types, 25) for days in cards.values())
        if count >= 0.4 * len(cards):
            expected[types] = count
    assert found == expected and max(map(len, found)) >= 3


def test_stored_sequence_ends_carry_numbers_not_names(spark, monkeypatch):
    stored = {}

    def keep(df, name):
        stored[name] = dict(df.dtypes)
        return save_table(df, name)

    monkeypatch.setattr(card_use, "save_table", keep)
    ct = txns(spark, *[(card, day, 1, kind) for card in "ab" for day, kind in (("20180101", "x"), ("20180105", "y"))])
    assert [tuple(r) for r in card_use.purchase_sequences(ct).collect()] == [(["x", "y"], 2)]
    assert [name for name, kind in stored["sequence-ends"].items() if kind not in ("bigint", "int")] == ["CUST_CC_NO"]


def test_lengths_without_a_possible_sequence_are_not_searched(spark, monkeypatch):
    """After x then y nothing that begins with y is frequent, so no sequence of three can be."""
    stored = []

    def keep(df, name):
        stored.append(name)
        return save_table(df, name)

    monkeypatch.setattr(card_use, "save_table", keep)
    days = (("20180101", "x"), ("20180101", "x"), ("20180105", "y"), ("20180230", "y"), (None, "x"), ("20180106", None))
    ct = txns(spark, *[(card, day, 1, kind) for card in ("a", "b", None) for day, kind in days])
    assert [tuple(r) for r in card_use.purchase_sequences(ct).collect()] == [(["x", "y"], 2)]
    assert stored.count("sequence-ends") == 1
    assert card_use.purchase_sequences(ct.limit(0)).isEmpty()


def test_an_outage_that_goes_on_is_found(spark):
    """Ten transactions a day for four weeks, a quiet third Monday, then nothing."""
    days = [dt.date(2019, 1, 7) + dt.timedelta(i) for i in range(28)]
    rows = [(None, f"{day:%Y%m%d}", branch, "x") for day in days for branch in (1, 9) for _ in range(2 if day == days[14] else 10)]
    br = spark.createDataFrame([(1,), (2,)], "BRANCH_CODE long")
    found = branch_watch.branch_quiet_days(txns(spark, *rows), br, last="2019-02-05").orderBy("DAY").collect()
    assert [tuple(r) for r in found] == [(1, days[14], 2, 10), (1, dt.date(2019, 2, 4), 0, 10), (1, dt.date(2019, 2, 5), 0, 10)]


def test_quiet_days_count_transactions_once(spark):
    """Dates outside the period or the calendar, and rows without a branch, neither open a branch nor count."""
    days = [dt.date(2019, 1, 7) + dt.timedelta(i) for i in range(0, 28, 7)]
    rows = [("c", f"{day:%Y%m%d}", 1, "x") for day in days for _ in range(1 if day == days[2] else 8)]
    odd = [("c", "20181203", 1, "x"), ("c", "20190230", 1, "x"), ("c", None, 1, "x"), ("c", "20190401", 1, "x"), ("c", "20190107", None, "x")]
    br = spark.createDataFrame([(1,), (2,)], "BRANCH_CODE long")
    found = branch_watch.branch_quiet_days(txns(spark, *rows, *odd), br, first="2019-01-01", last="2019-02-04")
    assert sorted(tuple(r) for r in found.collect()) == [(1, days[2], 1, 8), (1, dt.date(2019, 2, 4), 0, 8)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 2


def test_forecasts_look_only_back(spark):
    months = [f"{2016 + i // 12}{i % 12 + 1:02d}" for i in range(30)]
    values = [100 + 40 * (i % 12 == 11) for i in range(30)]
    rows = [(i, "x", Decimal(value), "c", 1, f"{month}05") for i, (month, value) in enumerate(zip(months, values))]
    rows.append((99, "x", None, "c", 2, "20180301"))
    br = spark.createDataFrame([(1,), (2,)], "BRANCH_CODE long")

    def forecasts(rows):
        found = branch_watch.branch_monthly_forecast(spark.createDataFrame(rows, TXNS), br, last="201806").orderBy("BRANCH_CODE", "MONTH").collect()
        return {(r["BRANCH_CODE"], r["MONTH"]): r for r in found}

    found = forecasts(rows)
    assert [key for key in found] == [(1, month) for month in [*months[12:], "201807"]] + [(2, "201807")]
    assert found[1, "201807"]["ACTUAL"] is None and found[1, "201701"]["PAST_ERROR"] is None and found[2, "201807"]["FORECAST"] == 0
    assert found[1, "201702"]["PAST_ERROR"] == pytest.approx(abs(found[1, "201701"]["FORECAST"] - 100))
    changed = forecasts([row if row[-1][:6] < "201712" else (*row[:2], Decimal(9999), *row[3:]) for row in rows])
    assert all(changed[1, m]["FORECAST"] == found[1, m]["FORECAST"] for m in months[12:24])
    assert changed[1, "201802"]["FORECAST"] != found[1, "201802"]["FORECAST"]


def test_forecasts_beat_repeating_the_last_month(spark):
    found = branch_watch.branch_monthly_forecast_job(spark, data_dir("sf0.01")).where("ACTUAL IS NOT NULL").toPandas()
    found = found.sort_values(["BRANCH_CODE", "MONTH"])
    actual = found["ACTUAL"].astype(float)
    repeated = actual.groupby(found["BRANCH_CODE"]).shift()
    known = repeated.notna()
    assert (found["FORECAST"] - actual).abs()[known].sum() < 0.9 * (repeated - actual).abs()[known].sum()


def test_card_estimates_come_from_the_summaries(spark):
    ct = inputs.credit(spark, data_dir("sf0.01")).cache()
    path = new_work_dir(spark, "summaries")
    branch_watch.write_card_summaries(ct.union(ct.limit(1).select(*[F.lit(v).alias(c) for c, v in zip(
        ct.columns, (0, None, None, None, 0, 999_999, "20180230"))])), path)
    summaries = spark.read.parquet(path)
    for start, end in (("20180101", "20180331"), ("20160101", "20191231"), ("20180230", "20180230")):
        found = {r[0]: r[1] for r in branch_watch.distinct_cards_any_period(summaries, start, end).collect()}
        exact = {r[0]: r[1] for r in ct.where(F.col("TIMEID").between(start, end)).groupBy("BRANCH_CODE").agg(F.countDistinct("CUST_CC_NO")).collect()}
        if start <= "20180230" <= end:
            exact[999_999] = 0
        assert found.keys() == exact.keys() and all(abs(found[b] - exact[b]) <= 0.05 * exact[b] for b in exact)
    assert branch_watch.distinct_cards_any_period(summaries, "20190101", "20180101").isEmpty()
    with pytest.raises(ValueError):
        branch_watch.distinct_cards_any_period(summaries, "2018-01-01")


def test_merged_profiles(spark):
    """Made-up people: one with four profiles linked in a chain, twins, and one whose namesake shares no contact."""
    born, later = dt.date(1980, 5, 5), [dt.datetime(2018, 1, day, tzinfo=UTC) for day in range(1, 5)]
    rows = [(1, "Zoë ", "Tarn", born, "11111", "2125550100", None, later[0]), (2, "zoe", "TARN", born, None, "(212)555-0100", "", later[2]),
            (3, "Zoe", "Tarnn", born, None, None, "Z@mail.example", later[1]), (4, "Zoe", "tarn", born, "11111", None, " z@MAIL.example", None),
            (5, "Ann", "Bell", born, "22222", "1", None, later[0]), (6, "Amy", "Bell", born, "22222", "1", None, later[0]),
            (7, "Ann", "Bell", born, "33333", None, None, later[0]), (8, "Ann", "Bell", None, "22222", "1", None, later[0]), (9, None, None, born, "22222", "1", None, None)]
    profiles = spark.createDataFrame(rows, "PROFILE_ID long, FIRST_NAME string, LAST_NAME string, BIRTH_DATE date, CUST_ZIP string, "
                                           "CUST_PHONE string, CUST_EMAIL string, UPDATED_AT timestamp")
    merged = duplicates.merge_duplicates(profiles).cache()
    assert [tuple(r) for r in merged.collect()] == [
        (1, [1, 2, 3, 4], "zoe", "TARN", born, "11111", "(212)555-0100", "Z@mail.example", [2, 2, 2, 1, 2, 3],
         ["latest", "latest", "agreed", "agreed", "agreed", "agreed"])]
    kept = duplicates.merged_profiles(profiles, merged)
    assert sorted(r["PROFILE_ID"] for r in kept.collect()) == [1, 5, 6, 7, 8, 9]
    assert duplicates.merge_duplicates(profiles.limit(0)).isEmpty()
