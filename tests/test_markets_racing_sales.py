import datetime as dt
from conftest import write_tables
from ledgerline.plans import markets, racing

BARS = "ticker string, date date, open double, high double, low double, close double, adj_close double, volume long"


def bar(t, day, close, volume=100, open_=1.0):
    return (t, dt.date(2024, 1, 1) + dt.timedelta(days=day), open_, 1.0, 1.0, close, close, volume)


def test_full_frame_moving_average_with_nan(spark):
    closes = [1.0, 2.0, 3.0, float("nan"), 5.0, 6.0, 7.0]
    bars = spark.createDataFrame([bar("A", i, c) for i, c in enumerate(closes)], BARS)
    got = [r.sma3 for r in markets.price_volume_frame(bars, windows=(3,)).orderBy("date").collect()]
    assert got == [None, None, 2.0, None, None, None, 6.0]


def test_clean_bars_resolves_copies_and_carries_close(spark):
    rows = [bar("A", 0, 10.0), bar("A", 0, 10.0), bar("A", 1, float("nan"), volume=None),
            bar("A", 2, 12.0, volume=5), bar("A", 2, 13.0, volume=7), bar("B", 0, None)]
    got = {(r.ticker, r.date.day): (r.close, r.volume, r.close_filled)
           for r in markets.clean_bars(spark.createDataFrame(rows, BARS)).collect()}
    assert got == {("A", 1): (10.0, 100, False), ("A", 2): (10.0, 0, True), ("A", 3): (13.0, 7, False),
                   ("B", 1): (None, 100, True)}


def brute_force_runs(closes):
    runs, prev_dir, start = [], None, None
    for i in range(1, len(closes) + 1):
        d = None
        if i < len(closes) and closes[i] is not None and closes[i - 1] is not None:
            ch = closes[i] - closes[i - 1]
            d = "up" if ch > 0 else "down" if ch < 0 else "flat"
        if d != prev_dir or d is None:
            if prev_dir is not None:
                runs.append((start, i - 1, prev_dir, i - start, closes[i - 1] / closes[start - 1] - 1))
            start = i
        prev_dir = d
    return runs


def test_trend_periods_match_brute_force(spark, tmp_path):
    closes = [10.0, 11.0, 12.0, 12.0, 11.0, 10.0, 10.5, 10.5, 10.5, 11.0]
    d = write_tables(spark, tmp_path, {"price_bars": ([bar("A", i, c) for i, c in enumerate(closes)], BARS)})
    got = sorted((r.start_date.day - 1, r.end_date.day - 1, r.direction, r.days, round(r.period_return, 12))
                 for r in markets.trend_periods(spark, d).collect())
    want = sorted((s, e, dr, n, round(ret, 12)) for s, e, dr, n, ret in brute_force_runs(closes))
    assert got == want


def test_lap_times_keep_fractions_and_unknown_driver_is_empty(spark, tmp_path):
    laps = "series string, season int, round int, session string, driver string, lap_number int, lap_time_ms long, compound string, tyre_life int, pit_in boolean"
    rows = [("S", 2024, 1, "R", "AAA", 1, 91123, "SOFT", 1, False),
            ("S", 2024, 1, "R", "AAA", 2, None, "SOFT", 2, True)]
    d = write_tables(spark, tmp_path, {"race_laps": (rows, laps)})
    got = {r.lap_number: r.lap_time_s for r in racing.lap_times(spark, d).collect()}
    assert str(got[1]) == "91.123" and got[2] is None
    assert racing.lap_times(spark, d, drivers=["ZZZ"]).count() == 0


def brute_force_crossovers(closes):
    def sma(i, n):
        return sum(closes[i - n + 1:i + 1]) / n if i >= n - 1 else None

    out, prev = [], None
    for i in range(len(closes)):
        a, b = sma(i, 20), sma(i, 50)
        state = None if a is None or b is None else (a > b) - (a < b)
        if state and prev and state != prev:
            out.append((i, "golden" if state > 0 else "death"))
        prev = state
    return out


def test_sma_crossovers_match_brute_force(spark, tmp_path):
    closes = [200.0 - i for i in range(60)] + [141.0 + 3 * i for i in range(40)] + [260.0 - 4 * i for i in range(40)]
    d = write_tables(spark, tmp_path, {"price_bars": ([bar("A", i, c) for i, c in enumerate(closes)], BARS)})
    got = [((r.date - dt.date(2024, 1, 1)).days, r.direction)
           for r in markets.sma_crossovers(spark, d).orderBy("date").collect()]
    want = brute_force_crossovers(closes)
    assert got == want and {d for _, d in want} == {"golden", "death"}


def test_position_by_lap_places_only_fully_timed_drivers(spark, tmp_path):
    laps = "series string, season int, round int, session string, driver string, lap_number int, lap_time_ms long, compound string, tyre_life int, pit_in boolean"
    times = {"AAA": [90000, 91000, 90000], "BBB": [89000, None, 90000], "CCC": [91000, 90000, 90000]}
    rows = [("S", 2024, 1, "R", d, i + 1, t, "SOFT", 1, False) for d, ts in times.items() for i, t in enumerate(ts)]
    d = write_tables(spark, tmp_path, {"race_laps": (rows, laps)})
    got = {(r.driver, r.lap_number): r.position for r in racing.position_by_lap(spark, d).collect()}
    # lap 1: BBB 89.0, AAA 90.0, CCC 91.0; BBB's untimed lap 2 drops them from then on;
    # lap 2: AAA 181.0 and CCC 181.0 tie
    assert got == {("BBB", 1): 1, ("AAA", 1): 2, ("CCC", 1): 3, ("AAA", 2): 1, ("CCC", 2): 1,
                   ("AAA", 3): 1, ("CCC", 3): 1}
