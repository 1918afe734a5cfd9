"""Column expressions shared by ingest, cleaning and the marts.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The error of ``event_date`` begins so.
BAD_DATE = "event_timestamp is not a yyyy-MM-dd date"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# yyyy-MM-dd, a space or 'T', HH:mm:ss, optional 1-6 fraction digits, optional 'Z'.
_EVENT_TIME_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?Z?\z"
)
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def date_or_null(text: Column) -> Column:
    """The first ten characters of ``text`` as a yyyy-MM-dd date, NULL when invalid."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_DATE_TEXT), F.try_to_date(head, "yyyy-MM-dd"))


def event_date(text: Column) -> Column:
    """Calendar date of an event timestamp string, failing the job on a bad date.

    The marts count active days from the first ten characters of the event time as
    sent, never through a timestamp (which could move the day). NULL text gives NULL;
    any other text that is not a valid date raises, whatever the session's ANSI mode.
    """
    parsed = date_or_null(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(BAD_DATE + ": "), text)),
    ).otherwise(parsed)


def event_time_utc(text: Column) -> Column:
    """Parse an event timestamp string as a UTC instant, or NULL when it is not exact.

    Accepted: ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss``, optionally ``.`` and one
    to six fraction digits, optionally a final ``Z``. The text is rebuilt in ISO form
    with an explicit ``Z`` so the session time zone plays no part.
    """
    day = F.regexp_extract(text, _EVENT_TIME_TEXT, 1)
    clock = F.regexp_extract(text, _EVENT_TIME_TEXT, 2)
    frac = F.regexp_extract(text, _EVENT_TIME_TEXT, 3)
    iso = F.concat(day, F.lit("T"), clock, frac, F.lit("Z"))
    return F.when(text.rlike(_EVENT_TIME_TEXT), iso.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp cut to the full UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def load_month(ts: Column) -> Column:
    """Integer yyyymm of a load time in UTC: the raw tables' partition key."""
    day = utc_date(ts)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even, staying in doubles."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def percent(num: Column, den: Column) -> Column:
    """num * 100 / den as a double rounded to two places; NULL when den is 0."""
    ratio = F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
    return round_half_even(ratio, 2)


def approx_distinct(value: Column) -> Column:
    """About how many distinct texts there are: exact for few, else within some 1%.

    The sketch grows with what it holds, so it stays small where groups are many. It would
    pass over empty text, so hashes are counted.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14))


# Text forms read as booleans, compared after trimming outer spaces and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def bool_from_text(text: Column) -> Column:
    """true/false from its usual text or number forms; anything else is NULL."""
    word = F.lower(F.trim(text))
    return (
        F.when(word.isin(*TRUE_WORDS), F.lit(True))
        .when(word.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def plain_decimal(text: Column) -> Column:
    """The double value of a plain decimal number text, else NULL.

    Plain means an optional sign, digits, and optionally '.' and digits: no spaces,
    no exponent, no decimal comma, no 'n/a'.
    """
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def tag_normal_form(text: Column) -> Column:
    """Campaign tag without outer U+0020 spaces, lower-cased without locale rules."""
    return F.lower(F.trim(text))
