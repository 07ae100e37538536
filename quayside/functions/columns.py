"""Reusable column expressions.

All are compositions of ``pyspark.sql.functions``, so they stay inside
whole-stage code generation and Catalyst can push predicates built from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four order statuses a cleaned order line may carry.
CLEAN_ORDER_STATUSES = ["shipped", "pending", "cancelled", "other"]
# The four clean shop order statuses.
CLEAN_SHOP_STATUSES = ["pending", "shipped", "delivered", "cancelled"]
# Development statuses a valid health-panel row may carry.
PANEL_STATUSES = ["Developed", "Developing"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_order_status(raw: str | Column) -> Column:
    """Normalise a raw order status to shipped, pending, cancelled or other.

    Prefixes are matched ignoring case but without trimming, first match wins:
    'shipp' gives shipped, 'pend' pending, 'canc' cancelled.  Everything else,
    NULL and empty text included, becomes 'other'.
    """
    c = col(raw)
    return (F.when(c.ilike("shipp%"), F.lit("shipped"))
            .when(c.ilike("pend%"), F.lit("pending"))
            .when(c.ilike("canc%"), F.lit("cancelled"))
            .otherwise(F.lit("other")))


def is_one_of(c: str | Column, values: Iterable[str]) -> Column:
    """True when the value is exactly one of ``values``; false (never NULL) for NULL."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def outside(c: str | Column, low, high) -> Column:
    """True when a non-NULL value lies outside the closed range [low, high]; NULL counts as inside."""
    c = col(c)
    return F.coalesce((c < F.lit(low)) | (c > F.lit(high)), F.lit(False))


def month_label(d: str | Column) -> Column:
    """Calendar month of a date as 'YYYY-MM' text."""
    return F.date_format(col(d), "yyyy-MM")


def cents(c: str | Column) -> Column:
    """A money amount as whole cents (BIGINT), for exact summation."""
    return F.round(col(c) * F.lit(100)).cast("long")


def sum_money(c: str | Column) -> Column:
    """Exact sum of a money column held to the cent; NULL when every value is NULL.

    Summing whole cents is exact and associative, so the result does not depend
    on partitioning or on the order partial sums are combined in.  Values with
    sub-cent digits would be rounded to the cent first: use ``F.sum`` for them.
    """
    return F.sum(cents(c)) / F.lit(100.0)


def sum_cents(c: str | Column) -> Column:
    """Sum of a BIGINT cents column as a money amount (DOUBLE)."""
    return F.sum(col(c)) / F.lit(100.0)


def snake_case(header: str) -> str:
    """Normalise a column header: trim, lower-case, runs of other characters to '_'.

    'HIV/AIDS' gives 'hiv_aids' and 'thinness  1-19 years' gives
    'thinness_1_19_years'.
    """
    name = re.sub(r"[^a-z0-9]+", "_", header.strip().lower())
    return name.strip("_")


def snake_case_mapping(headers: list[str]) -> list[tuple[int, str, str]]:
    """(position, raw header, clean name) for each header; raises on a collision."""
    mapping = [(i + 1, h, snake_case(h)) for i, h in enumerate(headers)]
    seen: dict[str, str] = {}
    for _, raw, clean in mapping:
        if clean in seen:
            raise ValueError(f"headers {seen[clean]!r} and {raw!r} both map to {clean!r}")
        seen[clean] = raw
    return mapping


#: Unicode's white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def email_key(c: str | Column) -> Column:
    """Matching key of an e-mail address: without white space around it, lower-cased; NULL when empty."""
    k = F.lower(F.btrim(col(c), F.lit(WHITE_SPACE)))
    return F.when(F.length(k) > 0, k)


def phone_key(c: str | Column) -> Column:
    """Matching key of a phone number: its digits, without a leading 1 on 11 digits.

    Fewer than seven digits give no key (NULL).
    """
    digits = F.regexp_replace(col(c), r"[^0-9]+", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"),
                      F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(national) >= 7, national)


def event_time(wall_clock_ntz: str | Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock value as an instant (TIMESTAMP), read as UTC, to whole seconds.

    Event-time watermarks need an instant.  Reading the wall clock as UTC
    keeps whole hours and days aligned to the wall clock whatever the
    session time zone is.
    """
    return F.timestamp_seconds(F.unix_timestamp(col(wall_clock_ntz)))


def wall_clock(instant: str | Column) -> Column:
    """Inverse of ``event_time``: the UTC wall clock of an instant as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(col(instant)))
