"""Event time text to UTC instants and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: date, 'T', time, an optional fraction of 1 to 6
# digits, then 'Z' or an offset +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
# Datetime pattern that reads the same forms (a fraction of 1 to 6 digits).
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; null for any other text or an impossible date.

    Never fails the query: the form is checked first and the parse itself is
    the `try_` variant. Requires the session time zone to be UTC for display.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text, F.lit(_PARSE_FORMAT)))


def has_fraction(text: Column, parsed: Column) -> Column:
    """True when the text carries a fraction of a second; null when it did not parse."""
    return F.when(parsed.isNotNull(), text.contains("."))


def format_event_time(ts: Column) -> Column:
    """UTC instant to ISO-8601 text ending in +00:00; the fraction is left out when zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(), F.concat(
        whole, F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit("")),
        F.lit("+00:00")))
