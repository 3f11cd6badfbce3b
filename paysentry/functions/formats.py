"""Money, verdict and route text helpers, all built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdict codes written by the detector: -1 anomaly, 1 normal.
ANOMALY = -1
NORMAL = 1
# Dashboard verdict texts for flagged and other rows.
FLAGGED_TEXT = "Fraude"
NORMAL_TEXT = "Normal"
# Audit line tags for labelled and other payments.
FRAUD_TAG = "[FRAUD]"
NORMAL_TAG = "[NORMAL]"


def clean_amount(amount: Column) -> Column:
    """Amount with NaN treated as missing."""
    return F.when(~F.isnan(amount), amount)


def cents(amount: Column, precision: int = 20) -> Column:
    """Amount rounded half away from zero to cents as an exact decimal; null for null or NaN.

    `round` works on the decimal form of the double, so 2.675 gives 2.68.
    An amount with more digits than the decimal holds counts as missing: it
    can't be a payment, and one such row must not end a whole report.
    """
    return F.round(clean_amount(amount), 2).try_cast(f"decimal({precision},2)")


def exact_sum_cents(amount: Column, precision: int = 20) -> Column:
    """Exact sum at cents, skipping what `cents` gives no value for; 0 when nothing remains, null beyond the decimal's range."""
    return F.coalesce(F.sum(cents(amount, precision)), F.lit(0)).try_cast(f"decimal({precision},2)")


def verdict_label(prediction: Column) -> Column:
    """'Fraude' for -1, 'Normal' for anything else, null included."""
    return F.when(prediction == F.lit(ANOMALY), F.lit(FLAGGED_TEXT)).otherwise(F.lit(NORMAL_TEXT))


def grouped_amount(amount: Column) -> Column:
    """Amount with comma thousands separators and two decimals, rounded half away from zero."""
    return F.format_number(F.round(amount, 2), 2)


def padded_amount(amount: Column, width: int = 9) -> Column:
    """Grouped amount left-padded to `width`; longer texts are kept whole; 'n/a' when missing."""
    value = clean_amount(amount)
    text = F.when(value.isNull(), F.lit("n/a")).otherwise(grouped_amount(value))
    return F.format_string(f"%{width}s", text)


def normalize_route(pair: Column) -> Column:
    """Route text in the route list's spelling: trimmed, upper case, '/' separator.

    'eur-usd' and ' EUR/USD ' give 'EUR/USD'; six letters with no separator
    ('EURUSD') get a '/' after the third.
    """
    trimmed = F.upper(F.regexp_replace(pair, r"^\s+|\s+$", ""))
    slashed = F.regexp_replace(trimmed, "-", "/")
    return F.when(slashed.rlike("^[A-Z]{6}$"),
                  F.concat(F.substring(slashed, 1, 3), F.lit("/"), F.substring(slashed, 4, 3))
                  ).otherwise(slashed)


def md5_draw(key: Column, tag: str, salt: str = "") -> Column:
    """A reproducible 48-bit draw: the first 12 hex digits of md5(salt + tag + ':' + key)."""
    digest = F.md5(F.concat(F.lit(f"{salt}{tag}:"), key))
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")
