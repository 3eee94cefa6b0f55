"""Reference SQL (DuckDB dialect) stating what the market-price jobs return."""

from __future__ import annotations


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


ONE_BAR = f"""
one_bar AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST,
           close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
           low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM (SELECT ticker, date, {_nn('open')} AS open, {_nn('high')} AS high, {_nn('low')} AS low,
                 {_nn('close')} AS close, {_nn('adj_close')} AS adj_close, volume
          FROM price_bars))
  WHERE rn = 1)
"""

CLEAN = f"""
{ONE_BAR},
clean AS (
  SELECT ticker, date, open, high, low,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
         adj_close, coalesce(volume, 0) AS volume, close IS NULL AS close_filled
  FROM one_bar)
"""

CLEAN_PRICE_BARS_SQL = f"WITH {CLEAN} SELECT * FROM clean"

SERIES = f"""
{ONE_BAR},
series AS (
  SELECT ticker, date, close,
    CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(close) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma20,
    CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
         THEN avg(close) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma50,
    volume
  FROM one_bar)
"""

PRICE_VOLUME_SERIES_SQL = f"WITH {SERIES} SELECT * FROM series"

PREVIEW_BARS_SQL = """
SELECT DISTINCT ticker, date, open, high, low, close, adj_close, volume FROM price_bars
ORDER BY date, ticker, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
         adj_close NULLS FIRST, volume NULLS FIRST
LIMIT 5
"""

HISTORICAL_VOLATILITY_SQL = f"""
WITH {CLEAN},
r AS (SELECT ticker, date,
        CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END
          AS log_return
      FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, log_return,
  CASE WHEN count(log_return) OVER f = 20 THEN stddev_samp(log_return) OVER f * sqrt(252) END
    AS volatility
FROM r WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TREND_PERIODS_SQL = f"""
WITH {CLEAN},
steps AS (
  SELECT ticker, date, close, lag(close) OVER w AS prev_close,
         CASE WHEN close - lag(close) OVER w > 0 THEN 'up'
              WHEN close - lag(close) OVER w < 0 THEN 'down'
              WHEN close - lag(close) OVER w = 0 THEN 'flat' END AS direction
  FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY date)),
flagged AS (
  SELECT *, CASE WHEN direction IS NOT NULL AND (lag(direction) OVER w IS NULL
                 OR lag(direction) OVER w <> direction) THEN 1 ELSE 0 END AS starts
  FROM steps WINDOW w AS (PARTITION BY ticker ORDER BY date)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, any_value(direction) AS direction,
       CAST(count(*) AS INTEGER) AS days,
       arg_max(close, date) / NULLIF(arg_min(prev_close, date), 0) - 1 AS period_return
FROM numbered WHERE direction IS NOT NULL GROUP BY ticker, run
"""

SMA_CROSSOVERS_SQL = f"""
WITH {SERIES},
s AS (SELECT *, sign(sma20 - sma50) AS state FROM series),
p AS (SELECT *, lag(state) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM s)
SELECT ticker, date, CASE WHEN state > 0 THEN 'golden' ELSE 'death' END AS direction,
       close, sma20, sma50
FROM p WHERE state IS NOT NULL AND prev IS NOT NULL AND state <> 0 AND prev <> 0 AND state <> prev
"""

VOLUME_SPIKES_SQL = f"""
WITH {CLEAN},
a AS (SELECT ticker, date, volume,
        CASE WHEN count(volume) OVER f = 20 THEN avg(CAST(volume AS DOUBLE)) OVER f END
          AS avg_volume_20
      FROM clean
      WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT ticker, date, volume, avg_volume_20, volume / avg_volume_20 AS ratio
FROM a WHERE avg_volume_20 > 0 AND volume > 3 * avg_volume_20
"""

TICKER_DRAWDOWNS_SQL = f"""
WITH {CLEAN},
dd AS (
  SELECT ticker, date,
         close / NULLIF(max(close) OVER (PARTITION BY ticker ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS drawdown,
         max(close) OVER (PARTITION BY ticker ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM clean WHERE close IS NOT NULL),
ranked AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, drawdown, date,
         row_number() OVER (PARTITION BY ticker, year(date) ORDER BY drawdown, date) AS rn
  FROM dd WHERE peak > 0 AND drawdown IS NOT NULL)
SELECT ticker, year, drawdown AS max_drawdown, date AS trough_date FROM ranked WHERE rn = 1
"""
