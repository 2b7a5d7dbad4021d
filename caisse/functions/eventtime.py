"""Parsing the event-time text of a sale.

Producers write the event time as ISO-8601 text, mostly without a zone. Two
readings are used, as the stored tables define them:

* the *written date*: the yyyy-mm-dd at the start of the text, with no zone
  shift (a sale written as 23:30 at -02:00 is still dated that day);
* the *instant*: the text as a UTC instant; a zone suffix is applied, text
  without a zone is taken as UTC, and a date alone is midnight.

Both are independent of the session time zone: zone-less text gets an explicit
``Z`` before parsing, and hours are derived from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$"


def written_date(text: Column | str) -> Column:
    """Date written at the start of the text; null when it does not start with a valid date."""
    t = _col(text)
    return F.when(t.rlike(_DATE_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def event_instant(text: Column | str) -> Column:
    """The text as a UTC instant (TimestampType), null when unparseable or without a valid date."""
    t = F.trim(_col(text))
    normalised = (
        F.when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(_ZONED), t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    # A time alone would otherwise be read as a time of the current day.
    return F.when(written_date(t).isNotNull(), F.try_to_timestamp(normalised))


def utc_hour(instant: Column | str) -> Column:
    """Hour of day (0-23) of an instant, in UTC."""
    return (F.pmod(F.unix_micros(_col(instant)), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def utc_hour_start(instant: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_date(instant: Column | str) -> Column:
    """The UTC date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant).cast("timestamp")) / F.lit(86_400_000_000)).cast("int"))


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(_col(date), "EEEE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
