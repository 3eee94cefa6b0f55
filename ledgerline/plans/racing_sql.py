"""Reference SQL (DuckDB dialect) stating what the race jobs return."""

from __future__ import annotations

RESULTS_R = "results_r AS (SELECT DISTINCT * FROM race_results WHERE session = 'R')"
LAPS_R = "laps_r AS (SELECT DISTINCT * FROM race_laps WHERE session = 'R')"
LAP_TIMES = """
lap_s AS (
  SELECT series, season, round, session, driver, lap_number,
         CAST(CAST(lap_time_ms AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(18,3))
           AS lap_time_s
  FROM (SELECT DISTINCT * FROM race_laps))
"""

RACE_SUMMARY_SQL = f"""
WITH {RESULTS_R}
SELECT series, season, round, driver, TRY_CAST(position AS INTEGER) AS position, points
FROM results_r
"""

LAP_TIMES_SQL = f"WITH {LAP_TIMES} SELECT * FROM lap_s"

LAP_CONSISTENCY_SQL = f"""
WITH {LAP_TIMES}
SELECT series, season, round, session, driver, count(*) AS laps, count(lap_time_s) AS timed_laps,
       min(CAST(lap_time_s AS DOUBLE)) AS best_lap_s, avg(CAST(lap_time_s AS DOUBLE)) AS mean_lap_s,
       stddev_samp(CAST(lap_time_s AS DOUBLE)) AS stdev_lap_s
FROM lap_s GROUP BY 1, 2, 3, 4, 5
"""

DRIVER_STANDINGS_SQL = f"""
WITH {RESULTS_R},
d AS (SELECT series, season, driver, count(DISTINCT round) AS races, sum(points) AS points,
             count_if(position = 1) AS wins, count_if(position BETWEEN 1 AND 3) AS podiums
      FROM results_r GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (PARTITION BY series, season
                                  ORDER BY points DESC, wins DESC, driver ASC) AS INTEGER) AS standing
FROM d
"""

COMPOUND_PACE_SQL = f"""
WITH {LAPS_R}
SELECT series, season, round, driver, compound, count(*) AS laps,
       avg(lap_time_ms / 1000.0) AS mean_lap_s, min(lap_time_ms / 1000.0) AS best_lap_s
FROM laps_r WHERE lap_time_ms IS NOT NULL AND NOT coalesce(pit_in, FALSE)
GROUP BY 1, 2, 3, 4, 5
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH {LAPS_R}
SELECT series, season, round, driver, count(*) AS laps, count_if(coalesce(pit_in, FALSE)) AS pit_stops,
       min(CASE WHEN pit_in THEN lap_number END) AS first_pit_lap
FROM laps_r GROUP BY 1, 2, 3, 4
"""

POSITION_CHANGES_SQL = f"""
WITH {RESULTS_R}
SELECT series, season, round, driver, TRY_CAST(grid_position AS INTEGER) AS grid_position,
       TRY_CAST(position AS INTEGER) AS position,
       TRY_CAST(grid_position AS INTEGER) - TRY_CAST(position AS INTEGER) AS positions_gained,
       classified_position
FROM results_r
"""

POSITION_BY_LAP_SQL = f"""
WITH {LAPS_R},
cum AS (
  SELECT series, season, round, driver, lap_number,
         CASE WHEN count(lap_time_ms) OVER w = count(*) OVER w THEN sum(lap_time_ms) OVER w END
           AS cum_ms
  FROM laps_r
  WINDOW w AS (PARTITION BY series, season, round, session, driver ORDER BY lap_number
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT series, season, round, driver, lap_number, cum_ms / 1000.0 AS cumulative_s,
       CAST(rank() OVER (PARTITION BY series, season, round, lap_number ORDER BY cum_ms) AS INTEGER)
         AS position
FROM cum WHERE cum_ms IS NOT NULL
"""

RACE_SESSION_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM race_results),
l AS (SELECT series, season, round, session, driver, count(*) AS laps,
             min(lap_time_ms) AS best_ms, arg_min(lap_number, (lap_time_ms, lap_number))
               FILTER (WHERE lap_time_ms IS NOT NULL) AS best_lap_number
      FROM (SELECT DISTINCT * FROM race_laps) GROUP BY ALL)
SELECT series, season, round, session, driver, team, TRY_CAST(position AS INTEGER) AS position,
       status, points, coalesce(laps, 0) AS laps,
       CAST(best_ms * 0.001 AS DECIMAL(18,3)) AS best_lap_s, best_lap_number,
       CAST((best_ms - min(best_ms) OVER (PARTITION BY series, season, round, session)) * 0.001
            AS DECIMAL(18,3)) AS gap_s
FROM r FULL JOIN l USING (series, season, round, session, driver)
"""
