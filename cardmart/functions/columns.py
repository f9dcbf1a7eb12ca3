"""Scalar column functions used by the loaders, edits and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Unless stated otherwise a NULL input gives a NULL output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

__all__ = [
    "strip_ws", "read_int", "format_phone", "format_local_phone", "fill_default_zip",
    "pad_zip", "build_date_key", "title_case_name", "lower_middle_name",
    "full_street_address", "capitalize", "upper_state_code", "normalize_text",
    "validate_digits", "validate_letters", "validate_state_code", "parse_instant",
    "wall_clock", "is_calendar_date", "date_key_to_date", "pct_half_up", "utc_date",
    "utc_hour_start", "to_money",
]

_WS_ENDS = r"(?U)^\s+|\s+\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove Unicode white space (spaces, tabs, newlines) at both ends."""
    return F.regexp_replace(_c(col), _WS_ENDS, "")


def read_int(col) -> Column:
    """Read text as a 32-bit integer, ignoring surrounding white space.

    Anything that is not an optionally signed run of ASCII digits ('7.0',
    '2O18', '') or that overflows gives NULL in every ANSI mode.  A plain
    ``try_cast`` does exactly that (it trims white space itself) and stays in
    generated code, unlike a regular expression.
    """
    return _c(col).try_cast("int")


def format_phone(col) -> Column:
    """Ten digits as (XXX)XXX-XXXX, purely by position (no length check)."""
    c = _c(col)
    return F.concat(F.lit("("), F.substring(c, 1, 3), F.lit(")"), F.substring(c, 4, 3),
                    F.lit("-"), F.substring(c, 7, 4))


def format_local_phone(col, area: str = "000") -> Column:
    """Seven digits as (area)XXX-XXXX; area 000 stands for an unknown code."""
    c = _c(col)
    return F.concat(F.lit(f"({area})"), F.substring(c, 1, 3), F.lit("-"), F.substring(c, 4, 4))


def fill_default_zip(col, default: str = "99999") -> Column:
    """A missing ZIP becomes the placeholder ``99999``."""
    return F.coalesce(_c(col), F.lit(default))


def pad_zip(col) -> Column:
    """Read a ZIP as an integer and zero-pad it to five digits.

    ZIPs sent as numbers lose their leading zeros ('7501' -> '07501').
    Longer values stay whole; text that is not an integer ('07501-1234',
    'N/A') gives NULL.
    """
    n = read_int(col)
    return F.when(n.isNotNull(), F.format_string("%05d", n))


def build_date_key(year, month, day) -> Column:
    """Join year, month and day into the text key yyyymmdd (TIMEID).

    Each part is read as an integer and zero-padded to 4, 2 and 2 digits.
    No calendar check: 30 February is kept.  NULL if any part is unreadable.
    """
    y, m, d = read_int(year), read_int(month), read_int(day)
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(),
                  F.format_string("%04d%02d%02d", y, m, d))


def title_case_name(col) -> Column:
    """Upper-case the first letter of each space-separated word, lower the rest."""
    return F.initcap(_c(col))


def lower_middle_name(col) -> Column:
    return F.lower(_c(col))


def full_street_address(apt, street) -> Column:
    """House or apartment number, one space, then the street (NULL if either is)."""
    return F.concat(_c(apt), F.lit(" "), _c(street))


def capitalize(col) -> Column:
    """First character upper case, all the others lower case."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def upper_state_code(col) -> Column:
    return F.upper(strip_ws(col))


def normalize_text(col, case: str | None = None) -> Column:
    """Strip white space, then capitalize, lower-case or keep the case."""
    s = strip_ws(col)
    if case == "capitalize":
        return capitalize(s)
    if case == "lower":
        return F.lower(s)
    if case == "upper":
        return F.upper(s)
    return s


def validate_digits(col, length: int | None = None) -> Column:
    """True when the text is ASCII digits only, of the given length if any."""
    rep = "+" if length is None else "{%d}" % length
    return F.coalesce(_c(col).rlike(r"^[0-9]" + rep + r"\z"), F.lit(False))


def validate_letters(col) -> Column:
    """True for one or more Unicode letters; spaces, hyphens and digits fail."""
    return F.coalesce(_c(col).rlike(r"^\p{L}+\z"), F.lit(False))


def validate_state_code(col) -> Column:
    """True for exactly two Unicode letters (no list of states is checked)."""
    return F.coalesce(_c(col).rlike(r"^\p{L}{2}\z"), F.lit(False))


def parse_instant(col) -> Column:
    """ISO-8601 text with an offset ('2018-04-18T16:51:47.000-04:00') as an instant."""
    return F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"))


def wall_clock(col) -> Column:
    """The local wall-clock time of ISO-8601 text, offset dropped, as timestamp_ntz.

    Independent of the session time zone.
    """
    c = _c(col)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")
    sec = F.regexp_extract(c, r"^.{17}([0-9]{2}(\.[0-9]{1,6})?)", 1).try_cast("decimal(8,6)")
    return F.when(ok, F.try_make_timestamp_ntz(
        F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"),
        F.substring(c, 9, 2).cast("int"), F.substring(c, 12, 2).cast("int"),
        F.substring(c, 15, 2).cast("int"), sec))


def is_calendar_date(col) -> Column:
    """True when yyyymmdd text is a real proleptic-Gregorian date (year 0000 is not).

    NULL text gives NULL.  The text is read once by a strict date parser
    (which rejects 30 February and month 13) and checked for eight digits.
    """
    c = _c(col)
    parsed = F.try_to_date(c, "yyyyMMdd")
    return F.when(c.isNotNull(), F.coalesce(c.rlike(r"^[0-9]{8}\z") & ~c.startswith("0000") & parsed.isNotNull(),
                                            F.lit(False)))


def is_month(col) -> Column:
    """True for six digits ending in 01 to 12 (yyyymm)."""
    return _c(col).rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")


def token_keys(spark: SparkSession, secret: bytes) -> tuple[Column, Column]:
    """The inner and outer key that :func:`keyed_token` takes, read from a one-row table when a query runs.

    As data they appear in no query plan, so logs and event files do not hold the secret.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pads = [bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    table = spark.createDataFrame([tuple(pads)], "inner binary, outer binary")
    return table.select("inner").scalar(), table.select("outer").scalar()


def keyed_token(col, kind: str, keys: tuple[Column, Column]) -> Column:
    """A value's HMAC-SHA256 in hexadecimal; NULL stays NULL.

    Equal values of one ``kind`` get equal tokens.  Nobody without the secret that
    the ``keys`` come from can find a value by trying all of them.
    """
    inner, outer = keys
    message = F.concat(inner, F.lit(kind.encode() + b"\0"), _c(col).cast("string").cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)


def date_key_to_date(col) -> Column:
    """The DATE of a yyyymmdd key, NULL when it is not a calendar date."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{8}\z") & ~c.startswith("0000"), F.try_to_date(c, "yyyyMMdd"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / F.lit(3600)) * F.lit(3600))


def to_money(col) -> Column:
    """An amount in dollars as decimal(10,2), rounded to cents."""
    return _c(col).try_cast("decimal(10,2)")


def pct_half_up(part, whole) -> Column:
    """100 * part / whole rounded half-up to two places, as decimal(5,2).

    Exact integer arithmetic on non-negative counts (no floating-point
    rounding); NULL when whole is 0.
    """
    p, w = _c(part).cast("long"), _c(whole).cast("long")
    num, den = p * 20000 + w, w * 2
    hundredths = F.call_function("div", num, den)
    return F.when(w != 0, (hundredths.cast("decimal(12,0)") / F.lit(100)).cast("decimal(5,2)"))
