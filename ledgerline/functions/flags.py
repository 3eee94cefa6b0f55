"""Derived labels and flags used by the reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age_band(age) -> Column:
    """'Unknown' for NULL, else '00-17', '18-34', '35-49', '50-64' or '65+'."""
    a = _c(age)
    return (
        F.when(a.isNull(), "Unknown")
        .when(a <= 17, "00-17")
        .when(a <= 34, "18-34")
        .when(a <= 49, "35-49")
        .when(a <= 64, "50-64")
        .otherwise("65+")
    )


def status_flag(return_rate, inventory_days) -> Column:
    """First match wins: high returns, overstocked, low stock, else normal.

    Reads stored (rounded) values; a NULL value fails its test and falls through.
    """
    rate, days = _c(return_rate), _c(inventory_days)
    return (
        F.when(rate > F.lit(Decimal("0.1")), "High Returns")
        .when(days > 60, "Overstocked")
        .when(days < 7, "Low Stock")
        .otherwise("Normal")
    )


def approval_flags(amount, status) -> tuple[Column, Column]:
    """(is_approved, is_denied) as 0/1 integers.

    Approved: amount > 0 and status not DENIED. Denied: amount = 0 or status DENIED.
    They are not complements: a NULL or negative amount that is not denied gives (0, 0).
    """
    s = F.upper(F.coalesce(_c(status), F.lit("")))
    amt = _c(amount)
    denied_status = s == F.lit("DENIED")
    approved = F.when((amt > 0) & ~denied_status, 1).otherwise(0)
    denied = F.when((amt == 0) | denied_status, 1).otherwise(0)
    return approved, denied


def cents(price) -> Column:
    """A two-place decimal amount as whole cents (exact)."""
    return (_c(price) * 100).cast("decimal(20,0)")


def from_cents(col, precision: int = 22) -> Column:
    """Whole cents back to an exact two-place decimal."""
    return (_c(col).cast(f"decimal({precision},0)") * F.lit(Decimal("0.01"))).cast(
        f"decimal({precision},2)"
    )
