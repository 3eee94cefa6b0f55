"""Cleaning of raw text: blanks, dates, money and digit-only numbers.

Each helper takes a column name (or any Spark SQL expression as text) and returns one
Column built from a single SQL expression of built-in functions, so cleaning stays in
whole-stage code generation, never calls Python per row, and costs one call to plan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four accepted date layouts, tried in this order: ISO with time, ISO date,
# US (month first) with time, US date. Years have four digits; other fields one or two.
DATE_LAYOUTS = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)\z",
    r"^(\d{4})-(\d{1,2})-(\d{1,2})\z",
    r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):([0-5]?\d)\z",
    r"^(\d{1,2})/(\d{1,2})/(\d{4})\z",
)
# Field order of each layout as (year, month, day, hour, minute, second) group numbers;
# 0 means the field is absent (midnight).
_FIELDS = ((1, 2, 3, 4, 5, 6), (1, 2, 3, 0, 0, 0), (3, 1, 2, 4, 5, 6), (3, 1, 2, 0, 0, 0))


def _lit(pattern: str) -> str:
    """A regular expression as a Spark SQL string literal."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(col: str) -> str:
    return col if not col.isidentifier() else f"`{col}`"


def blank_to_null_sql(col: str) -> str:
    return f"nullif(trim({_name(col)}), '')"


def blank_to_null(col: str) -> Column:
    """Trim leading and trailing spaces (tabs stay); an empty result becomes NULL."""
    return F.expr(blank_to_null_sql(col))


def parse_datetime_sql(col: str) -> str:
    s = f"trim({_name(col)})"
    branches = []
    for pattern, fields in zip(DATE_LAYOUTS, _FIELDS):
        lit = _lit(pattern)
        parts = [
            f"CAST(regexp_extract({s}, {lit}, {g}) AS INT)" if g else "0" for g in fields
        ]
        branches.append(f"WHEN {s} RLIKE {lit} THEN try_make_timestamp_ntz({', '.join(parts)})")
    return "CASE " + " ".join(branches) + " END"


def parse_datetime(col: str) -> Column:
    """Parse mixed-layout date text into ``timestamp_ntz``; anything else is NULL.

    The text is trimmed of spaces first. Impossible dates (30 February, month 13,
    hour 25, second 60) give NULL rather than an error, so one bad row never fails a job.
    """
    return F.expr(parse_datetime_sql(col))


def clean_money_sql(col: str, precision: int = 18, scale: int = 2) -> str:
    kept = f"regexp_replace({_name(col)}, {_lit(r'[^0-9.\-]')}, '')"
    numeric = f"{kept} RLIKE {_lit(r'^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')}"
    value = f"try_cast(round(try_cast({kept} AS DECIMAL(38,18)), {scale}) AS DECIMAL({precision},{scale}))"
    return f"CASE WHEN {numeric} THEN {value} END"


def clean_money(col: str, precision: int = 18, scale: int = 2) -> Column:
    """Keep digits, '.' and '-'; read as a number rounded half up to ``scale`` places.

    Empty leftovers and non-numbers ('-', '1.2.3', '12-') give NULL. Stripping loses
    meaning on purpose: '(12.50)' is 12.50 and '$1,234.50' is 1234.50.
    """
    return F.expr(clean_money_sql(col, precision, scale))


LARGEST = 2**63 - 1


def digits_text(col: str) -> Column:
    """The whole number that the digits of a text form, as text of any length."""
    kept = f"regexp_replace({_name(col)}, '[^0-9]', '')"
    return F.expr(f"CASE WHEN {kept} <> '' THEN regexp_replace({kept}, '^0+(?=.)', '') END")


def clean_digits(col: str) -> Column:
    """Keep only the digits and read them as a whole number; no digits gives NULL.

    So '67 yrs' is 67, '-5' is 5 and '45.5' is 455. A number too long for a bigint gives
    the largest one, so that range checks still reject it.
    """
    kept = f"regexp_replace({_name(col)}, '[^0-9]', '')"
    return F.expr(f"CASE WHEN {kept} <> '' THEN coalesce(try_cast({kept} AS BIGINT), {LARGEST}) END")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(a, b) -> Column:
    """Exact integral division (Spark's ``div``): the quotient truncated toward zero."""
    return F.call_function("div", _c(a), _c(b))


def round_half_up_ratio(num, den, scale: int) -> Column:
    """Exactly round ``num / den`` half away from zero to ``scale`` places.

    ``num`` and ``den`` must be whole numbers (integer or scale-0 decimal Columns).
    Integer division keeps the result exact, with no intermediate rounding. NULL when
    ``den`` is 0 or either side is NULL. Numbers small enough for it are divided as bigint,
    which is much faster than the same division of decimals. The result, in units of its last
    place, must fit a bigint.
    """
    n = _c(num).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    factor = 10**scale

    def divided(n: Column, d: Column) -> Column:
        q = int_div(F.abs(n) * F.lit(2 * factor) + F.abs(d), F.abs(d) * F.lit(2))
        return F.when((n < 0) != (d < 0), -q).otherwise(q)

    largest = F.lit(2**61 // factor)
    small = n.between(-largest, largest) & d.between(-largest, largest)
    places = F.lit(Decimal(1).scaleb(-scale))
    quick = (divided(n.cast("long"), d.cast("long")) * places).cast(f"decimal(38,{scale})")
    exact = divided(n, d).cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")
    return F.when(d != 0, F.when(small, quick).otherwise(exact.cast(f"decimal(38,{scale})")))
