"""Where and in which order cards are used: past home addresses, trips, and sequences of purchases.

Transactions are first reduced per card and day.  A card then has at most one row per
calendar day, however often it is used, so the busiest card is as easy to join and to put
in order as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions.columns import date_key_to_date, strip_ws, utc_date
from cardmart.plans import inputs
from cardmart.plans.warehouse import holder_history
from cardmart.session import save_table


def txns_by_zip_at_purchase(ct: DataFrame, ch: DataFrame, history: DataFrame) -> DataFrame:
    """Count and total per ZIP in which the customer lived on the day of purchase.

    Each transaction counts once per holder of its card, under the ZIP of the holder's
    last version (see ``holder_history``) that began by the end of that day in UTC.
    Purchases before a holder's first version count under the first one's ZIP, and
    those of a holder without versions under the customer table's.
    """
    days = (ct.select("CUST_CC_NO", "TRANSACTION_VALUE", date_key_to_date("TIMEID").alias("DAY"))
            .where("CUST_CC_NO IS NOT NULL AND DAY IS NOT NULL").groupBy("CUST_CC_NO", "DAY")
            .agg(F.count("*").alias("N"), F.sum("TRANSACTION_VALUE").alias("V")))
    versions = history.groupBy("SSN", utc_date("VALID_FROM").alias("SINCE")).agg(
        F.max_by(F.struct("CUST_ZIP"), "VALID_FROM").alias("LIVED"))
    in_order = Window.partitionBy("SSN").orderBy("SINCE")
    stays = versions.select("SSN", "LIVED", F.lead("SINCE").over(in_order).alias("UNTIL"),
                            F.when(F.row_number().over(in_order) > 1, F.col("SINCE")).alias("SINCE"))
    homes = ch.select("SSN", F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"), F.struct("CUST_ZIP").alias("NOW")).join(stays, "SSN", "left")
    lived_there = ((F.col("SINCE").isNull() | (F.col("DAY") >= F.col("SINCE")))
                   & (F.col("UNTIL").isNull() | (F.col("DAY") < F.col("UNTIL"))))
    placed = days.join(homes, "CUST_CC_NO").where(lived_there)
    return placed.groupBy(F.coalesce("LIVED", "NOW")["CUST_ZIP"].alias("CUST_ZIP")).agg(
        F.sum("N").alias("TRANSACTION_COUNT"), F.sum("V").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE"))


def card_trips(ct: DataFrame, ch: DataFrame, br: DataFrame, gap: int = 7) -> DataFrame:
    """Stretches of card use away from the home states of the card's holders.

    Days of use away belong to one trip if they are at most ``gap`` days apart and the
    card was not used at home on any day between them.  Cards whose holders have no
    known state, and transactions without a known state or date, are left out.
    """
    state = F.upper(strip_ws("STATE"))
    homes = (ch.select(F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"), F.col("CUST_STATE").alias("STATE"))
             .where("CUST_CC_NO IS NOT NULL AND STATE IS NOT NULL").groupBy("CUST_CC_NO").agg(F.collect_set(state).alias("HOMES")))
    places = br.select("BRANCH_CODE", F.col("BRANCH_STATE").alias("STATE")).where("STATE IS NOT NULL").select("BRANCH_CODE", state.alias("STATE"))
    used = (ct.select("CUST_CC_NO", "BRANCH_CODE", "TRANSACTION_VALUE", F.unix_date(date_key_to_date("TIMEID")).alias("DAY"))
            .where("CUST_CC_NO IS NOT NULL").join(places, "BRANCH_CODE").groupBy("CUST_CC_NO", "DAY", "STATE")
            .agg(F.count("*").alias("N"), F.sum("TRANSACTION_VALUE").alias("V")))
    # Dealt by card once, the rows stay in place for all that follows.
    placed = (used.repartition("CUST_CC_NO").join(homes, "CUST_CC_NO")
              .select("CUST_CC_NO", "DAY", "STATE", "N", "V", F.array_contains("HOMES", F.col("STATE")).alias("HOME")))

    in_order = Window.partitionBy("CUST_CC_NO").orderBy("DAY")
    earlier = in_order.rangeBetween(Window.unboundedPreceding, -1)
    # A filter on the date before this would parse each transaction's date several times.
    away = placed.select("*", F.max(F.when(F.col("HOME"), F.col("DAY"))).over(earlier).alias("LAST_HOME"),
                         F.max(F.when(~F.col("HOME"), F.col("DAY"))).over(earlier).alias("LAST_AWAY")).where("NOT HOME AND DAY IS NOT NULL")
    starts = F.col("LAST_AWAY").isNull() | (F.col("DAY") - F.col("LAST_AWAY") > gap) | (F.col("LAST_HOME") > F.col("LAST_AWAY"))
    trips = away.withColumn("START", F.max(F.when(starts, F.col("DAY"))).over(in_order)).groupBy("CUST_CC_NO", "START")
    return trips.agg(
        F.date_from_unix_date(F.min("DAY")).alias("FIRST_DAY"), F.date_from_unix_date(F.max("DAY")).alias("LAST_DAY"),
        F.array_sort(F.collect_set("STATE")).alias("STATES"), F.sum("N").alias("TRANSACTION_COUNT"),
        F.sum("V").cast(schemas.MONEY_SUM).alias("TOTAL_VALUE")).drop("START")


def purchase_sequences(ct: DataFrame, gap: int = 30, share: float = 0.05) -> DataFrame:
    """Sequences of two or more transaction types that many cards show, and on how many.

    A card shows a sequence if it has transactions of its types in order, each 1 to
    ``gap`` days after the one before.  Listed are sequences of at least two cards and
    ``share`` of all cards.  They are found length by length: only the days on which a
    frequent sequence ended on a card are carried on, and a sequence can only be frequent
    if it is without its last type and without its first.  However often a card is used,
    it has one row for each day and type or sequence.
    """
    days = (ct.where("CUST_CC_NO IS NOT NULL AND TRANSACTION_TYPE IS NOT NULL")
            .select("CUST_CC_NO", "TRANSACTION_TYPE", F.unix_date(date_key_to_date("TIMEID")).alias("DAY")).distinct())
    # Dates that do not exist are dropped after this: a filter before it would parse each transaction's date several times.
    days = save_table(days, "type-days").where("DAY IS NOT NULL")
    least = max(2, days.select("CUST_CC_NO").distinct().count() * share)
    # Rows carry a number for their type and sequence; the names are kept once.
    types = save_table(days.select("TRANSACTION_TYPE").distinct().withColumn("TYPE", F.monotonically_increasing_id()), "types")
    used = days.join(types, "TRANSACTION_TYPE").select("CUST_CC_NO", "DAY", "TYPE")
    known = types.select(F.col("TYPE").alias("SEQUENCE"), F.array("TRANSACTION_TYPE").alias("TYPES"))
    before = Window.partitionBy("CUST_CC_NO").orderBy("DAY").rangeBetween(-gap, -1)
    # A row is a type used on a day, the end of a sequence on a day, or, at first, both.
    steps = used.withColumn("SEQUENCE", F.col("TYPE"))
    found = candidates = None
    while True:
        longer = (steps.select("CUST_CC_NO", "DAY", "TYPE", F.collect_set("SEQUENCE").over(before).alias("ENDED")).where("TYPE IS NOT NULL")
                  .select("CUST_CC_NO", F.explode("ENDED").alias("SEQUENCE"), "TYPE", "DAY"))
        if candidates is not None:
            longer = longer.join(candidates, ["SEQUENCE", "TYPE"], "left_semi")
        longer = save_table(longer, "sequence-ends")
        shown = (longer.select("CUST_CC_NO", "SEQUENCE", "TYPE").distinct().groupBy("SEQUENCE", "TYPE").agg(F.count("*").alias("CARDS"))
                 .where(F.col("CARDS") >= least))
        frequent = save_table(shown.join(known, "SEQUENCE").join(types, "TYPE").select(
            "SEQUENCE", "TYPE", F.array_append("TYPES", F.col("TRANSACTION_TYPE")).alias("TYPES"), "CARDS",
            F.monotonically_increasing_id().alias("LONGER")), "sequences")
        listed = frequent.select("TYPES", "CARDS")
        found = listed if found is None else found.unionByName(listed)
        without_first = frequent.select(F.col("LONGER").alias("SEQUENCE"), F.expr("slice(TYPES, 2, size(TYPES) - 1)").alias("SHARED"))
        without_last = frequent.select("TYPE", F.expr("slice(TYPES, 1, size(TYPES) - 1)").alias("SHARED"))
        candidates = save_table(without_first.join(without_last, "SHARED").select("SEQUENCE", "TYPE"), "sequence-candidates")
        if candidates.isEmpty():
            return found
        ends = (longer.join(frequent.select("SEQUENCE", "TYPE", "LONGER"), ["SEQUENCE", "TYPE"])
                .select("CUST_CC_NO", "DAY", F.col("LONGER").alias("SEQUENCE")))
        steps = used.unionByName(ends, allowMissingColumns=True)
        known = frequent.select(F.col("LONGER").alias("SEQUENCE"), "TYPES")


def txns_by_zip_at_purchase_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return txns_by_zip_at_purchase(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir),
                                   holder_history(inputs.raw(spark, source_dir, "card_holders")))


def card_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_trips(inputs.credit(spark, source_dir), inputs.customers(spark, source_dir), inputs.branches(spark, source_dir))


def purchase_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_sequences(inputs.credit(spark, source_dir))
