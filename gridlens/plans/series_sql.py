"""Reference SQL of the dashboard series (DuckDB, over the input tables as views)."""

from __future__ import annotations

from gridlens.plans.reports_sql import ANNUAL_STATS_IT_SE, MONTHLY_MEANS_ALL

RESULTS_TO_POINTS = f"""
WITH annual AS ({ANNUAL_STATS_IT_SE}),
long AS (
  UNPIVOT (SELECT country, CAST(year AS DOUBLE) AS year, avg_carbon_intensity, min_carbon_intensity,
                  max_carbon_intensity, avg_cfe, min_cfe, max_cfe, year AS y FROM annual)
  ON year, avg_carbon_intensity, min_carbon_intensity, max_carbon_intensity, avg_cfe, min_cfe, max_cfe
  INTO NAME field VALUE value
)
SELECT 'annual' AS measurement, make_timestamp(y, 1, 1, 0, 0, 0) AS time,
       MAP {{'country': country}} AS tags, field, value
FROM long
"""

MONTHLY_POINTS_CTE = f"""
monthly AS ({MONTHLY_MEANS_ALL}),
points AS (
  SELECT 'monthly' AS measurement, make_timestamp(y, m, 1, 0, 0, 0) AS time, country, field, value
  FROM (
    UNPIVOT (SELECT country, year AS y, month AS m, carbon_intensity, cfe,
                    CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month FROM monthly)
    ON carbon_intensity, cfe, year, month INTO NAME field VALUE value
  )
  WHERE value IS NOT NULL
)
"""

FILTER_POINTS_RANGE = f"""
WITH {MONTHLY_POINTS_CTE}
SELECT measurement, time, MAP {{'country': country}} AS tags, field, value
FROM points
WHERE measurement = 'monthly'
  AND time >= TIMESTAMP '2022-01-01 00:00:00' AND time < TIMESTAMP '2024-01-01 00:00:00'
  AND field IN ('carbon_intensity', 'cfe')
  AND country IN ('Italy', 'Sweden')
"""

PIVOT_POINTS = f"""
WITH {MONTHLY_POINTS_CTE}
SELECT time, country,
       max(value) FILTER (WHERE field = 'carbon_intensity') AS carbon_intensity,
       max(value) FILTER (WHERE field = 'cfe') AS cfe,
       max(value) FILTER (WHERE field = 'year') AS year,
       max(value) FILTER (WHERE field = 'month') AS month
FROM points
GROUP BY time, country
ORDER BY country, time
"""
