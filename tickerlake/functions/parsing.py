"""Parsing and normalisation of raw quote text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event time as the producer writes it: date 'T' time, an optional
# fraction of up to six digits, and an offset (+hh:mm, -hh:mm or Z).
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Event times that a plain cast reads in the same way, and several times faster.
_PLAIN_TIME = r"^[12]\d{3}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]0\d:[0-5]\d)\z"


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 text with an offset into a UTC instant.

    Null, empty and unparseable text give null instead of an error, so one bad
    record never fails a job.  Digits of a fraction after the sixth are cut off.
    """
    col = F.col(text) if isinstance(text, str) else text
    long_fraction = col.rlike(r"\.\d{7}")
    micros = F.when(long_fraction, F.regexp_replace(col, r"(\.\d{6})\d+", "$1")).otherwise(col)
    parsed = F.try_to_timestamp(micros, F.lit(EVENT_TIME_PATTERN))
    return F.when(col.rlike(_PLAIN_TIME), col.try_cast("timestamp")).otherwise(parsed)


def normalize_ticker_col(text: Column | str) -> Column:
    """Ticker text with surrounding spaces removed, then upper-cased."""
    col = F.col(text) if isinstance(text, str) else text
    return F.upper(F.trim(col))


def title_case(text: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower the rest.

    Nothing is trimmed and only spaces split words, so ``oil&gas`` becomes
    ``Oil&gas``.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.initcap(col)
