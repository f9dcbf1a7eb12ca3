"""Batched customer edits: validation, last-valid-edit-wins, and application.

Staff type edits as rows (SEQ, SSN, FIELD, VALUE, VALUE2).  Each row is
validated on its own; among the valid edits of one customer and field the
highest SEQ wins; the winners are applied to the customer table with one
join, however many edits there are.  Applying a batch twice changes nothing
more, and applying edits one at a time in SEQ order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.columns import (
    capitalize, format_phone, strip_ws, validate_digits, validate_letters, validate_state_code,
)

# The ten customer fields an edit may change, in table order.
EDITABLE_FIELDS = [
    "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CUST_CITY", "CUST_STATE", "CUST_COUNTRY",
    "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "FULL_STREET_ADDRESS",
]


def _rule(field: str, v: Column, v2: Column) -> tuple[Column, Column]:
    """(is the value valid, the value to store) for one editable field."""
    if field in ("FIRST_NAME", "LAST_NAME"):
        return validate_letters(v), capitalize(v)
    if field == "MIDDLE_NAME":
        return validate_letters(v), F.lower(v)
    if field == "FULL_STREET_ADDRESS":
        return validate_digits(v) & v2.isNotNull(), F.concat(v, F.lit(" "), v2)
    if field in ("CUST_CITY", "CUST_COUNTRY"):
        return F.lit(True), capitalize(v)
    if field == "CUST_STATE":
        return validate_state_code(F.upper(v)), F.upper(v)
    if field == "CUST_ZIP":
        return validate_digits(v, 5), v
    if field == "CUST_PHONE":
        return validate_digits(v, 10), format_phone(v)
    if field == "CUST_EMAIL":
        return F.lit(True), v
    raise ValueError(field)


def validate_edits(edits: DataFrame) -> DataFrame:
    """Each edit with SSN_NUM (the customer number, or NULL), NEW_VALUE and ERROR.

    ERROR is the first broken rule: 'field' (not one of the ten editable
    names, exactly), 'ssn' (stripped SSN not nine digits), 'value' (the
    field's value rule; a NULL value always fails), or NULL when valid.
    """
    ssn = strip_ws("SSN")
    v = strip_ws("VALUE")
    v2 = F.col("VALUE2")
    field = F.col("FIELD")
    ok_value, new_value = None, None
    for f in EDITABLE_FIELDS:
        ok, new = _rule(f, v, v2)
        ok_value = (ok_value.when(field == f, ok) if ok_value is not None else F.when(field == f, ok))
        new_value = (new_value.when(field == f, new) if new_value is not None else F.when(field == f, new))
    ssn_ok = validate_digits(ssn, 9)
    error = (F.when(~F.coalesce(field.isin(*EDITABLE_FIELDS), F.lit(False)), "field")
             .when(~ssn_ok, "ssn")
             .when(v.isNull() | ~F.coalesce(ok_value, F.lit(False)), "value"))
    return edits.select(
        "SEQ", "FIELD",
        F.when(ssn_ok, ssn.cast("long")).alias("SSN_NUM"),
        new_value.alias("NEW_VALUE"),
        error.alias("ERROR"))


def winning_edits(edits: DataFrame) -> DataFrame:
    """Per customer number and field, the valid edit with the highest SEQ.

    Columns SSN, FIELD, NEW_VALUE, LAST_SEQ.  Partial aggregation collapses
    a customer's many edits before the shuffle.
    """
    valid = validate_edits(edits).where(F.col("ERROR").isNull())
    return valid.groupBy(F.col("SSN_NUM").alias("SSN"), "FIELD").agg(
        F.max_by("NEW_VALUE", "SEQ").alias("NEW_VALUE"), F.max("SEQ").alias("LAST_SEQ"))


def apply_winners(customers: DataFrame, winners: DataFrame) -> DataFrame:
    """Set each customer's fields from the winning edits (SSN, FIELD, NEW_VALUE)."""
    per_ssn = winners.groupBy("SSN").pivot("FIELD", EDITABLE_FIELDS).agg(F.first("NEW_VALUE"))
    renamed = per_ssn.select("SSN", *[F.col(f).alias(f"_new_{f}") for f in EDITABLE_FIELDS])
    joined = customers.join(renamed, "SSN", "left")
    return joined.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in EDITABLE_FIELDS else F.col(c)
        for c in customers.columns
    ])


def apply_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """The customer table after a batch of edits (unknown customers change nothing)."""
    return apply_winners(customers, winning_edits(edits))


def rejected_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit not applied, with REASON: field, ssn, value or unmatched.

    An edit that is valid but overridden by a later one is not rejected.
    """
    checked = validate_edits(edits)
    known = customers.select(F.col("SSN").alias("_known")).distinct()
    joined = checked.join(known, checked["SSN_NUM"] == known["_known"], "left")
    reason = F.coalesce(F.col("ERROR"), F.when(F.col("_known").isNull(), F.lit("unmatched")))
    return joined.select("SEQ", reason.alias("REASON")).where(F.col("REASON").isNotNull())


def edit_changes(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Each customer field whose value the batch changes: SSN, FIELD, OLD, NEW, LAST_SEQ."""
    winners = winning_edits(edits)
    current = customers.select("SSN", *EDITABLE_FIELDS)
    joined = winners.join(current, "SSN")
    old_value = F.lit(None).cast("string")
    for f in EDITABLE_FIELDS:
        old_value = F.when(F.col("FIELD") == f, F.col(f)).otherwise(old_value)
    out = joined.select("SSN", "FIELD", old_value.alias("OLD_VALUE"), F.col("NEW_VALUE"), "LAST_SEQ")
    return out.where(~F.col("OLD_VALUE").eqNullSafe(F.col("NEW_VALUE")))


def update_customer(customers: DataFrame, ssn: str, field: str, value: str | None,
                    value2: str | None = None) -> DataFrame:
    """Apply one typed edit (the single-customer form of :func:`apply_edits`).

    ``field`` is one of :data:`EDITABLE_FIELDS`; for FULL_STREET_ADDRESS,
    ``value`` is the house number and ``value2`` the street.  An invalid
    edit or an unknown SSN leaves the table unchanged.
    """
    spark = customers.sparkSession
    edit = spark.createDataFrame([(1, ssn, field, value, value2)],
                                 "SEQ long, SSN string, FIELD string, VALUE string, VALUE2 string")
    return apply_edits(customers, edit)
