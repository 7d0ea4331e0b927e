"""Parsing of raw feed text into numbers and dates.

Every function maps a string Column to a typed Column with native Spark
expressions only, so the work stays inside whole-stage code generation.  Bad
text becomes SQL NULL; NaN never leaves these functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import strip_text

# Texts that the raw loaders treat as a missing value, the standard CSV
# missing-value tokens (compared exactly: case-sensitive, not trimmed).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
]

# Optional sign, digits with at most one '.', at least one digit, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


MISSING_ARRAY_SQL = "array(" + ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in MISSING_TOKENS) + ")"


def null_missing(c: Column) -> Column:
    """A whole value equal to one of MISSING_TOKENS becomes null.

    The token list is one array literal, so building the expression costs a
    handful of JVM calls however many columns it is applied to."""
    return F.when(F.array_contains(F.expr(MISSING_ARRAY_SQL), c), F.lit(None)).otherwise(c)


def to_number(c: Column) -> Column:
    """Strict numeric parse: stripped text matching a plain decimal or exponent
    number becomes the nearest double; anything else, or a non-finite result,
    is null.  ``' 7 '`` is 7, ``'1e3'`` is 1000, ``'1,234.50'`` and ``'inf'`` are null."""
    s = strip_text(c.cast("string"))
    v = s.try_cast("double")
    return F.when(s.rlike(_NUMBER) & (F.abs(v) != F.lit(float("inf"))), v)


def to_long(c: Column) -> Column:
    """to_number truncated toward zero to bigint; null when missing or out of the bigint range."""
    return to_number(c).try_cast("long")


def to_int_or_zero(c: Column) -> Column:
    """to_number truncated toward zero to bigint; null, bad or out-of-range text is 0."""
    return F.coalesce(to_long(c), F.lit(0).cast("long"))


def to_number_lenient(c: Column) -> Column:
    """Lenient parse for ratings, approvals and percentiles: strip, drop every
    ',' and '%', strip again; empty or nan/n/a/none (any case) is null, the rest
    goes through to_number.  ``'81%'`` is 81 and ``'1,200'`` is 1200."""
    s = strip_text(F.translate(strip_text(c.cast("string")), ",%", ""))
    missing = (s == "") | F.lower(s).isin("nan", "n/a", "none")
    return F.when(~missing, to_number(s))


_DAY_FORMS = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    r"|[0-9]{8})$"
)


def to_day(c: Column) -> Column:
    """Parse daily date text to a DateType value.

    Accepted after stripping: ``YYYY-MM-DD``; ``YYYY-MM-DD HH:MM:SS`` (time
    dropped); ``M/D/YYYY`` with one or two digit month and day; ``YYYYMMDD``.
    Days that do not exist, and every other form, give null.  One shape check,
    then the three patterns in turn (a text fits at most one of them)."""
    s = strip_text(c.cast("string"))
    parsed = F.coalesce(
        F.try_to_date(s, "yyyy-MM-dd[ HH:mm:ss]"),
        F.try_to_date(s, "M/d/yyyy"),
        F.try_to_date(s, "yyyyMMdd"),
    )
    return F.when(s.rlike(_DAY_FORMS), parsed)


_UTC_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2})?)?$"


def to_utc_instant(c: Column) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.f][+HH:MM]]`` to an instant; no offset means UTC.

    The text is completed to carry an explicit offset, so the result does not
    depend on the session time zone."""
    s = strip_text(c.cast("string"))
    full = (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(s, F.lit(" 00:00:00+00:00")))
        .when(s.rlike(r"[+-][0-9]{2}:[0-9]{2}$"), s)
        .otherwise(F.concat(s, F.lit("+00:00")))
    )
    return F.when(s.rlike(_UTC_FORM), full.try_cast("timestamp"))


def to_utc_day(c: Column) -> Column:
    """The UTC calendar day of a document date-time, as its UTC midnight.

    ``'2020-03-02 22:00:00-05:00'`` gives 2020-03-03 00:00 UTC.  The value is that
    instant, whatever the session's time zone; ``utc_date`` gives its calendar date."""
    return F.timestamp_seconds(_utc_days(to_utc_instant(c)) * 86400)


def utc_date(ts: Column) -> Column:
    """The calendar date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(_utc_days(ts).cast("int"))


def _utc_days(ts: Column) -> Column:
    """Whole days from 1970-01-01 UTC to an instant."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400))
