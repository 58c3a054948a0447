"""Scalar rules of the catalogue: dates, languages, price bands, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store date format, e.g. "5 Dec, 2019" (English month abbreviations).
STORE_DATE_FORMAT = "d MMM, yyyy"

# Price band labels, in band order, and the lower edges (euros) of the paid bands.
PRICE_BANDS = ["Free", "[0.01,4.99]", "[5.00,9.99]", "[10.00,14.99]", "[15.00,19.99]",
               "[20.00,29.99]", "[30.00,39.99]", ">40"]
PAID_BAND_EDGES = [5.0, 10.0, 15.0, 20.0, 30.0, 40.0]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_store_date(c) -> Column:
    """Date in the store's single format, null when it is not a real date."""
    return F.try_to_date(col_(c), STORE_DATE_FORMAT)


def epoch_seconds_to_date(c) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col_(c) / F.lit(86400)).cast("int"))


def split_languages(c) -> Column:
    """Language names from the store's HTML list.

    Text before the first ``<br>``, footnote markers removed, split on commas,
    trimmed, empties dropped.  A missing list gives an empty array.
    """
    head = F.substring_index(F.coalesce(col_(c), F.lit("")), "<br>", 1)
    head = F.replace(head, F.lit("<strong>*</strong>"), F.lit(""))
    parts = F.transform(F.split(head, ","), lambda s: F.trim(s))
    return F.filter(parts, lambda s: s != F.lit(""))


def price_band(c) -> Column:
    """Band label of a price in euros; negative, null or NaN gives null.

    Paid bands are closed on the left, so exactly 40 falls in ``>40``.
    """
    p = col_(c)
    expr = F.when(p.isNull() | F.isnan(p) | (p < 0), F.lit(None).cast("string")).when(p == 0, F.lit("Free"))
    for edge, label in zip(PAID_BAND_EDGES, PRICE_BANDS[1:-1]):
        expr = expr.when(p < edge, F.lit(label))
    return expr.otherwise(F.lit(PRICE_BANDS[-1]))


def band_order(c) -> Column:
    """1-based position of a band label in ``PRICE_BANDS``; 0 for unknown."""
    return F.array_position(F.array(*[F.lit(b) for b in PRICE_BANDS]), col_(c)).cast("int")


def ratio_half_up(num, den, decimals: int = 2) -> Column:
    """num / den rounded half up, computed on integers so ties are exact.

    For non-negative integer counts: ``(2*s*n + d) div (2*d) / s`` with
    ``s = 10**decimals``.  Binary doubles would round 1/40 or 3/40 the wrong way.
    """
    s = 10 ** decimals
    n = col_(num).cast("long")
    d = col_(den).cast("long")
    q = F.floor((F.lit(2 * s) * n + d) / (F.lit(2) * d))
    return q / F.lit(float(s))


def round_half_up(c, decimals: int = 0) -> Column:
    """Half-up rounding of a double (Spark's ``round`` is half up)."""
    return F.round(col_(c), decimals)
