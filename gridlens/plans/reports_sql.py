"""Reference SQL of the reports, for checking them against an independent engine.

Each constant is one DuckDB statement over the input tables registered as
views under their own names (``grid_hourly``, ``grid_zones``,
``grid_countries``). They restate what each report returns; the tests run
them and compare with the Spark results.
"""

from __future__ import annotations

# The readings table: valid raw rows, once per (time, country, both structs).
READINGS_CTE = r"""
parsed AS (
  SELECT
    CASE
      WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(Datetime__UTC_, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(Datetime__UTC_, '%Y-%m-%dT%H:%M:%SZ')
    END AS ts,
    Country,
    Carbon_intensity_gCO_eq_kWh__direct_ AS ci,
    Carbon_free_energy_percentage__CFE__ AS cf
  FROM grid_hourly
),
distinct_rows AS (
  SELECT DISTINCT ts, Country, ci, cf
  FROM parsed
  WHERE ts IS NOT NULL AND Country IS NOT NULL AND ci IS NOT NULL AND cf IS NOT NULL
),
readings AS (
  SELECT CAST(ts AS TIMESTAMP) AS ts,
         Country AS country,
         ci.member0 AS carbon_intensity,
         cf.member0 AS cfe,
         CAST(year(ts) AS INTEGER) AS year,
         CAST(month(ts) AS INTEGER) AS month,
         CAST(day(ts) AS INTEGER) AS day,
         CAST(hour(ts) AS INTEGER) AS hour
  FROM distinct_rows
)
"""

# Valid raw rows once per (zone, time, both structs).
ZONE_READINGS_CTE = r"""
zparsed AS (
  SELECT
    CASE
      WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(Datetime__UTC_, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(Datetime__UTC_, '%Y-%m-%dT%H:%M:%SZ')
    END AS ts,
    Zone_Id, Country,
    Carbon_intensity_gCO_eq_kWh__direct_ AS ci,
    Carbon_free_energy_percentage__CFE__ AS cf
  FROM grid_hourly
),
zone_readings AS (
  SELECT Zone_Id AS zone_id, ts, ci.member0 AS carbon_intensity, cf.member0 AS cfe,
         CAST(year(ts) AS INTEGER) AS year
  FROM (
    SELECT DISTINCT Zone_Id, ts, ci, cf FROM zparsed
    WHERE ts IS NOT NULL AND Country IS NOT NULL AND ci IS NOT NULL AND cf IS NOT NULL
  )
)
"""

ANNUAL_STATS_IT_SE = f"""
WITH {READINGS_CTE}
SELECT country, year,
       avg(carbon_intensity) AS avg_carbon_intensity,
       min(carbon_intensity) AS min_carbon_intensity,
       max(carbon_intensity) AS max_carbon_intensity,
       avg(cfe) AS avg_cfe, min(cfe) AS min_cfe, max(cfe) AS max_cfe
FROM readings
WHERE country IN ('Italy', 'Sweden')
GROUP BY country, year
ORDER BY country, year
"""

ANNUAL_STATS_ALL_COUNTRIES = f"""
WITH {READINGS_CTE}
SELECT country, year,
       avg(carbon_intensity) AS avg_carbon_intensity,
       min(carbon_intensity) AS min_carbon_intensity,
       max(carbon_intensity) AS max_carbon_intensity,
       avg(cfe) AS avg_cfe, min(cfe) AS min_cfe, max(cfe) AS max_cfe
FROM readings
GROUP BY country, year
ORDER BY country, year
"""

MONTHLY_MEANS_ALL = f"""
WITH {READINGS_CTE}
SELECT country, year, month, avg(carbon_intensity) AS carbon_intensity, avg(cfe) AS cfe
FROM readings
GROUP BY country, year, month
ORDER BY country, year, month
"""

HOURLY_PROFILE_ALL = f"""
WITH {READINGS_CTE}
SELECT country, hour, avg(carbon_intensity) AS carbon_intensity, avg(cfe) AS cfe
FROM readings
GROUP BY country, hour
ORDER BY country, hour
"""

COUNTRY_YEAR_HOUR_PROFILE = f"""
WITH {READINGS_CTE}
SELECT country, year, hour, avg(carbon_intensity) AS carbon_intensity, avg(cfe) AS cfe
FROM readings
GROUP BY country, year, hour
ORDER BY country, year, hour
"""

DAILY_COUNTRY_MEANS = f"""
WITH {READINGS_CTE}
SELECT country, year, month, day, count(*) AS readings,
       avg(carbon_intensity) AS carbon_intensity, avg(cfe) AS cfe
FROM readings
GROUP BY country, year, month, day
ORDER BY country, year, month, day
"""

# The 30 countries of the clustering report.
COHORT_LIST = """
  ('Austria'), ('Belgium'), ('France'), ('Finland'), ('Germany'), ('Great Britain'),
  ('Ireland'), ('Italy'), ('Norway'), ('Poland'), ('Czechia'), ('Slovenia'), ('Spain'),
  ('Sweden'), ('Switzerland'), ('USA'), ('United Arab Emirates'), ('China'),
  ('Mainland India'), ('Argentina'), ('Australia'), ('Brazil'), ('Algeria'), ('Egypt'),
  ('Japan'), ('Kenya'), ('Kuwait'), ('Mexico'), ('Qatar'), ('Seychelles')
"""

COHORT_MEANS_2024 = f"""
WITH {READINGS_CTE},
cohort(country) AS (VALUES {COHORT_LIST})
SELECT r.country, avg(r.carbon_intensity) AS mean_carbon_intensity
FROM readings r JOIN cohort c ON r.country = c.country
WHERE r.year = 2024
GROUP BY r.country
HAVING avg(r.carbon_intensity) IS NOT NULL
ORDER BY r.country
"""

COHORT_COVERAGE_CHECK = f"""
WITH {READINGS_CTE},
cohort(country) AS (VALUES {COHORT_LIST}),
counts AS (
  SELECT country, count(*) AS readings, count(carbon_intensity) AS non_null_values
  FROM readings WHERE year = 2024 GROUP BY country
)
SELECT c.country,
       coalesce(k.readings, 0) AS readings,
       coalesce(k.non_null_values, 0) AS non_null_values,
       coalesce(k.non_null_values, 0) > 0 AS usable
FROM cohort c LEFT JOIN counts k ON c.country = k.country
ORDER BY c.country
"""

CONTINENT_ANNUAL_STATS = f"""
WITH {READINGS_CTE}
SELECT g.continent, r.year, count(DISTINCT r.country) AS countries,
       avg(carbon_intensity) AS avg_carbon_intensity,
       min(carbon_intensity) AS min_carbon_intensity,
       max(carbon_intensity) AS max_carbon_intensity,
       avg(cfe) AS avg_cfe, min(cfe) AS min_cfe, max(cfe) AS max_cfe
FROM readings r JOIN grid_countries g ON r.country = g.country
GROUP BY g.continent, r.year
ORDER BY g.continent, r.year
"""

ZONE_ANNUAL_STATS = f"""
WITH {ZONE_READINGS_CTE}
SELECT z.zone_id, gz.country, z.year,
       avg(carbon_intensity) AS avg_carbon_intensity,
       min(carbon_intensity) AS min_carbon_intensity,
       max(carbon_intensity) AS max_carbon_intensity,
       avg(cfe) AS avg_cfe, min(cfe) AS min_cfe, max(cfe) AS max_cfe
FROM zone_readings z LEFT JOIN grid_zones gz ON z.zone_id = gz.zone_id
GROUP BY z.zone_id, gz.country, z.year
ORDER BY z.zone_id, z.year
"""

ZONE_BALANCED_MONTHLY_MEANS = f"""
WITH {ZONE_READINGS_CTE},
per_zone AS (
  SELECT zone_id, year, CAST(month(ts) AS INTEGER) AS month,
         avg(carbon_intensity) AS carbon_intensity, avg(cfe) AS cfe
  FROM zone_readings GROUP BY zone_id, year, month(ts)
)
SELECT z.country, p.year, p.month, count(*) AS zones,
       avg(p.carbon_intensity) AS carbon_intensity, avg(p.cfe) AS cfe
FROM per_zone p JOIN grid_zones z ON p.zone_id = z.zone_id
GROUP BY z.country, p.year, p.month
ORDER BY z.country, p.year, p.month
"""

STACK_METRICS_LONG = f"""
WITH {READINGS_CTE}
SELECT ts, country, year, month, day, hour, 'carbon-intensity' AS metric, carbon_intensity AS value FROM readings
UNION ALL
SELECT ts, country, year, month, day, hour, 'cfe' AS metric, cfe AS value FROM readings
"""

COUNTRY_QUANTILES_EXACT = f"""
WITH {READINGS_CTE}
SELECT country, year, count(carbon_intensity) AS n,
       min(carbon_intensity) AS min,
       quantile_cont(carbon_intensity, 0.25) AS p25,
       quantile_cont(carbon_intensity, 0.5) AS p50,
       quantile_cont(carbon_intensity, 0.75) AS p75,
       max(carbon_intensity) AS max
FROM readings
WHERE carbon_intensity IS NOT NULL
GROUP BY country, year
ORDER BY country, year
"""

_HOURLY_SUMMARY_BODY = """
profile AS (
  SELECT country, hour, avg(carbon_intensity) AS ci, avg(cfe) AS cf
  FROM readings {where}
  GROUP BY country, hour
),
long AS (
  SELECT country, 'carbon-intensity' AS metric, ci AS v FROM profile WHERE ci IS NOT NULL
  UNION ALL
  SELECT country, 'cfe' AS metric, cf AS v FROM profile WHERE cf IS NOT NULL
),
summary AS (
  SELECT country, metric, min(v) AS min,
         {q}(v, 0.25) AS p25, {q}(v, 0.5) AS p50, {q}(v, 0.75) AS p75,
         max(v) AS max
  FROM long GROUP BY country, metric
)
SELECT coalesce(g.country_code, s.country) AS country, s.metric, s.min, s.p25, s.p50, s.p75, s.max
FROM summary s LEFT JOIN grid_countries g ON s.country = g.country
ORDER BY 1, 2
"""

HOURLY_SUMMARY_IT_SE = f"WITH {READINGS_CTE}," + _HOURLY_SUMMARY_BODY.format(
    where="WHERE country IN ('Italy', 'Sweden')", q="quantile_disc"
)

HOURLY_SUMMARY_LINEAR = f"WITH {READINGS_CTE}," + _HOURLY_SUMMARY_BODY.format(
    where="WHERE country IN ('Italy', 'Sweden')", q="quantile_cont"
)

HOURLY_SUMMARY_ALL_COUNTRIES = f"WITH {READINGS_CTE}," + _HOURLY_SUMMARY_BODY.format(where="", q="quantile_disc")

_MONTHLY_EXTREMES_BODY = """
months AS (
  SELECT country, year, month, avg(carbon_intensity) AS carbon_intensity, avg(cfe) AS cfe
  FROM readings {where}
  GROUP BY country, year, month
),
lists AS (
  SELECT country, 'carbon-intensity' AS metric, 'high' AS direction, year, month, carbon_intensity, cfe,
         row_number() OVER (PARTITION BY country ORDER BY carbon_intensity DESC NULLS LAST, year, month) AS rank
  FROM months
  UNION ALL
  SELECT country, 'carbon-intensity', 'low', year, month, carbon_intensity, cfe,
         row_number() OVER (PARTITION BY country ORDER BY carbon_intensity ASC NULLS LAST, year, month)
  FROM months
  UNION ALL
  SELECT country, 'cfe', 'high', year, month, carbon_intensity, cfe,
         row_number() OVER (PARTITION BY country ORDER BY cfe DESC NULLS LAST, year, month)
  FROM months
  UNION ALL
  SELECT country, 'cfe', 'low', year, month, carbon_intensity, cfe,
         row_number() OVER (PARTITION BY country ORDER BY cfe ASC NULLS LAST, year, month)
  FROM months
)
SELECT country, metric, direction, CAST(rank AS INTEGER) AS rank, year, month, carbon_intensity, cfe
FROM lists WHERE rank <= 5
ORDER BY country, metric, direction, rank
"""

MONTHLY_EXTREMES_ITALY = f"WITH {READINGS_CTE}," + _MONTHLY_EXTREMES_BODY.format(where="WHERE country = 'Italy'")

MONTHLY_EXTREMES_ALL_COUNTRIES = f"WITH {READINGS_CTE}," + _MONTHLY_EXTREMES_BODY.format(where="")

TOP_K_HOURS = f"""
WITH {READINGS_CTE},
ranked AS (
  SELECT country, ts, carbon_intensity, cfe,
         row_number() OVER (PARTITION BY country
                            ORDER BY carbon_intensity DESC, ts ASC, cfe DESC NULLS LAST) AS rank
  FROM readings WHERE carbon_intensity IS NOT NULL
)
SELECT country, CAST(rank AS INTEGER) AS rank, ts, carbon_intensity, cfe
FROM ranked WHERE rank <= 10
ORDER BY country, rank
"""

YOY_MONTHLY_CHANGE = f"""
WITH {READINGS_CTE},
months AS (
  SELECT country, year, month, avg(carbon_intensity) AS carbon_intensity, avg(cfe) AS cfe
  FROM readings GROUP BY country, year, month
)
SELECT c.country, c.year, c.month,
       c.carbon_intensity - p.carbon_intensity AS intensity_change,
       c.cfe - p.cfe AS cfe_change,
       CASE WHEN p.carbon_intensity <> 0
            THEN (c.carbon_intensity - p.carbon_intensity) / p.carbon_intensity * 100 END AS intensity_change_pct
FROM months c JOIN months p
  ON c.country = p.country AND c.month = p.month AND c.year = p.year + 1
ORDER BY c.country, c.year, c.month
"""

PREPARE_READINGS = f"""
WITH {READINGS_CTE}
SELECT * FROM readings
"""

PREPARE_READINGS_STRICT = f"""
WITH {READINGS_CTE}
SELECT * FROM readings WHERE carbon_intensity IS NOT NULL AND cfe IS NOT NULL
"""

SOURCE_ROWS = """
SELECT Datetime__UTC_, Country, Carbon_intensity_gCO_eq_kWh__direct_, Carbon_free_energy_percentage__CFE__
FROM grid_hourly
"""

INTENSITY_CFE_CORRELATION = f"""
WITH {READINGS_CTE}
SELECT country, year, count(*) AS pairs,
       corr(carbon_intensity, cfe) AS correlation,
       covar_samp(carbon_intensity, cfe) AS covariance
FROM readings
WHERE carbon_intensity IS NOT NULL AND cfe IS NOT NULL
GROUP BY country, year
ORDER BY country, year
"""

CLEANEST_HOURS = f"""
WITH {READINGS_CTE},
profile AS (
  SELECT country, hour, avg(carbon_intensity) AS m FROM readings GROUP BY country, hour
),
ranked AS (
  SELECT country, hour, m,
         row_number() OVER (PARTITION BY country ORDER BY m ASC, hour ASC) AS lo,
         row_number() OVER (PARTITION BY country ORDER BY m DESC, hour ASC) AS hi
  FROM profile WHERE m IS NOT NULL
)
SELECT a.country, a.hour AS cleanest_hour, a.m AS cleanest_mean,
       b.hour AS dirtiest_hour, b.m AS dirtiest_mean, b.m - a.m AS spread
FROM ranked a JOIN ranked b ON a.country = b.country AND a.lo = 1 AND b.hi = 1
ORDER BY a.country
"""

ROLLING_YEAR_TREND = f"""
WITH {READINGS_CTE},
months AS (SELECT DISTINCT country, year, month FROM readings)
SELECT m.country, m.year, m.month, avg(r.carbon_intensity) AS carbon_intensity, avg(r.cfe) AS cfe,
       CAST(count(DISTINCT r.year * 12 + r.month) AS INTEGER) AS months
FROM months m JOIN readings r
  ON r.country = m.country AND r.year * 12 + r.month BETWEEN m.year * 12 + m.month - 11 AND m.year * 12 + m.month
GROUP BY m.country, m.year, m.month
ORDER BY m.country, m.year, m.month
"""

# Readings of every month, and those that only rows ingested from 2025 on brought.
MONTHLY_STORE_GAINS = f"""
WITH {READINGS_CTE},
early AS (
  SELECT DISTINCT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, ts, Country, ci, cf
  FROM (SELECT p.*, g.ingested_at FROM (SELECT row_number() OVER () AS n, * FROM parsed) p JOIN (SELECT row_number() OVER () AS n, ingested_at FROM grid_hourly) g USING (n))
  WHERE ts IS NOT NULL AND Country IS NOT NULL AND ci IS NOT NULL AND cf IS NOT NULL AND epoch_us(ingested_at) < epoch_us(TIMESTAMP '2025-01-01')
),
before AS (SELECT year, month, count(*) AS readings FROM early GROUP BY ALL)
SELECT r.year, r.month, count(*) AS readings, count(*) - coalesce(any_value(b.readings), 0) AS added,
       count(*) > coalesce(any_value(b.readings), 0) AS rewritten
FROM readings r LEFT JOIN before b USING (year, month)
GROUP BY r.year, r.month
ORDER BY r.year, r.month
"""

# Yearly means, and their change from the year before over the months that both years have.
YEAR_ON_YEAR = f"""
WITH {READINGS_CTE},
monthly AS (SELECT country, year, month, avg(carbon_intensity) AS ci, avg(cfe) AS cf FROM readings GROUP BY ALL),
changes AS (
  SELECT a.country, a.year, avg(a.ci - b.ci) AS intensity_change, avg(a.cf - b.cf) AS cfe_change
  FROM monthly a JOIN monthly b ON a.country = b.country AND a.month = b.month AND a.year = b.year + 1
  GROUP BY a.country, a.year
)
SELECT r.country, r.year, count(*) AS readings, CAST(count(DISTINCT month) AS INTEGER) AS months,
       avg(carbon_intensity) AS avg_carbon_intensity, avg(cfe) AS avg_cfe, any_value(intensity_change), any_value(cfe_change)
FROM readings r LEFT JOIN changes c ON r.country = c.country AND r.year = c.year
GROUP BY r.country, r.year
"""
