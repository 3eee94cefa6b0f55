import datetime as dt
from decimal import Decimal

from ledgerline.functions.cleaning import (
    blank_to_null,
    clean_digits,
    clean_money,
    parse_datetime,
    round_half_up_ratio,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_blank_to_null_trims_spaces_not_tabs(spark):
    assert one_col(spark, [" a ", "  ", "", "\ta", None], blank_to_null) == ["a", None, None, "\ta", None]


def test_parse_datetime_layouts(spark):
    values = [
        "2024-03-07 10:00:00", "2024-03-07", "03/07/2024", "3/7/2024", "03/07/2024 9:5:1",
        "2023-02-30", "13/01/2024", "3/7/24", "3/7/2024 9:05", "n/a", " 2024-05-02 ",
        "2024-03-07 24:00:00", "", "2024-12-31 23:59:60", "2024-03-07\n",
    ]
    midnight = dt.datetime(2024, 3, 7)
    assert one_col(spark, values, parse_datetime) == [
        dt.datetime(2024, 3, 7, 10), midnight, midnight, midnight, dt.datetime(2024, 3, 7, 9, 5, 1),
        None, None, None, None, None, dt.datetime(2024, 5, 2), None, None,
        None, None,
    ]


def test_clean_money(spark):
    values = ["$1,234.50", "-$5", "(12.50)", "1.005", "1.234,56", "N/A", "-", "1.2.3", "12-",
              " 12.00 ", "1,234.50 USD", None]
    assert one_col(spark, values, clean_money) == [
        Decimal("1234.50"), Decimal("-5.00"), Decimal("12.50"), Decimal("1.01"), Decimal("1.23"),
        None, None, None, None, Decimal("12.00"), Decimal("1234.50"), None,
    ]


def test_clean_digits(spark):
    assert one_col(spark, ["67 yrs", "-5", "200", "45.5", "unknown", " 71 ", "", "9" * 25], clean_digits) == [
        67, 5, 200, 455, None, 71, None, 2**63 - 1
    ]


def test_round_half_up_ratio_exact(spark):
    df = spark.createDataFrame([(7, 2), (5, 2), (-5, 2), (1, 3), (2, 3), (10, 0)], "a long, b long")
    got = [r[0] for r in df.select(round_half_up_ratio(df.a, df.b, 0)).collect()]
    assert got == [4, 3, -3, 0, 1, None]


def test_round_half_up_ratio_is_exact_for_numbers_of_any_size(spark):
    numbers = [0, 1, 5, 15, 10**14 + 1, 2**61 // 10**4, 2**61 // 10**4 + 1, 2**61, 2**63, 10**25 + 5]
    pairs = [(sign * n, d) for n in numbers for d in (1, 2, 30, 2**61, 10**20 + 1) for sign in (1, -1)
             if n * 10**4 // d < 2**63 - 1]
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = df.select("n", "d", round_half_up_ratio("n", "d", 4).alias("ratio")).collect()
    for n, d, ratio in got:
        rounded = (abs(int(n)) * 20000 + int(d)) // (2 * int(d))
        assert int(ratio.scaleb(4)) == (rounded if n >= 0 else -rounded)
