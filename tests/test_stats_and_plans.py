"""Approximate and learned queries against exact references; physical-plan checks."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from cardmart.plans import analytics, inputs, reports, stats
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def ct(spark):
    return inputs.credit(spark, data_dir("sf0.01")).cache()


def test_distinct_card_estimates_within_tolerance(ct):
    est = {r[0]: r[1] for r in stats.approx_distinct_cards_by_branch(ct).collect()}
    exact = {r[0]: r[1] for r in ct.groupBy("BRANCH_CODE").agg(F.count_distinct("CUST_CC_NO")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(ct):
    got = {r[0]: r for r in stats.approx_value_quantiles_by_type(ct).collect()}
    values = {}
    for t, v in ct.where("TRANSACTION_VALUE IS NOT NULL").select("TRANSACTION_TYPE", "TRANSACTION_VALUE").collect():
        values.setdefault(t, []).append(float(v))
    for t, vs in values.items():
        n = len(vs)
        for q, col in [(0.5, "P50"), (0.9, "P90"), (0.99, "P99")]:
            v = got[t][col]
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n


def test_top_cards_threshold(ct):
    rows = ct.where("CUST_CC_NO IS NOT NULL")
    n = rows.count()
    counts = {r[0]: r[1] for r in rows.groupBy("CUST_CC_NO").count().collect()}
    got = {r[0]: r[1] for r in stats.approx_top_cards(ct).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= got.keys()
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_sample_is_reproducible_and_stratified(ct):
    f = 0.05
    a = stats.sample_txns_by_type(ct, f, seed=3)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in stats.sample_txns_by_type(ct, f, 3).collect())
    kept = dict(a.groupBy("TRANSACTION_TYPE").count().collect())
    for t, n in ct.groupBy("TRANSACTION_TYPE").count().collect():
        assert abs(kept.get(t, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


# --------------------------------------------------------------- plan checks

def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_lookup_filter_reaches_the_scan(spark):
    plan = plan_text(reports.holder_lookup_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(SSN), EqualTo(SSN,100777001)]" in plan


def test_newest_per_card_limits_before_the_shuffle(spark, ct):
    plan = plan_text(analytics.card_latest_txns(ct))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_customer_listing_broadcasts_the_single_card(spark):
    plan = plan_text(reports.holder_txns_between_job(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("job", [analytics.zip_month_totals_job, analytics.holder_running_spend_job,
                                 stats.txn_value_outliers_job, reports.txns_by_zip_month_job])
def test_no_python_in_the_plan(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rank_within_a_hot_group_matches_a_plain_window(spark):
    import random

    from pyspark.sql import Window

    from cardmart.operators.aggregates import rank_desc_within

    rnd = random.Random(1)
    # One group holds a third of the rows; ties and a NULL group included.
    rows = [("A" if i % 3 == 0 else rnd.choice(["B", "C", None]), float(rnd.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted(map(tuple, rank_desc_within(df, "g", "v", "r", partitions=7).collect()), key=str)
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    assert got == sorted(map(tuple, expected.collect()), key=str)


def test_running_total_of_a_hot_group_matches_a_plain_window(spark):
    import random
    from decimal import Decimal

    from pyspark.sql import Window

    from cardmart.operators.aggregates import running_total_within

    rnd = random.Random(2)
    # One card holds a third of the rows; NULL values included.
    rows = [("hot" if i % 3 == 0 else rnd.choice(["a", "b"]), i,
             None if i % 17 == 0 else Decimal(rnd.randint(-500, 5000)) / 100) for i in range(3000)]
    df = spark.createDataFrame(rows, "card string, id long, v decimal(10,2)")
    got = running_total_within(df, ["card"], ["id"], "v", "total", partitions=7)
    w = Window.partitionBy("card").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.withColumn("total", F.sum("v").over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
