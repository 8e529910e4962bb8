"""Reference SQL of the data-quality reports (DuckDB, over the input tables as views)."""

from __future__ import annotations

from gridlens.plans.reports_sql import READINGS_CTE

# Raw rows with their parsed time and a validity flag.
VALID_RAW_CTE = r"""
vparsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(Datetime__UTC_, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(Datetime__UTC_, '%Y-%m-%dT%H:%M:%SZ')
    END AS pts
  FROM grid_hourly
),
valid AS (
  SELECT * FROM vparsed
  WHERE pts IS NOT NULL AND Country IS NOT NULL
    AND Carbon_intensity_gCO_eq_kWh__direct_ IS NOT NULL
    AND Carbon_free_energy_percentage__CFE__ IS NOT NULL
)
"""

DUPLICATE_READINGS_REPORT = f"""
WITH {VALID_RAW_CTE},
kept AS (
  SELECT DISTINCT Country, pts, Carbon_intensity_gCO_eq_kWh__direct_ AS ci, Carbon_free_energy_percentage__CFE__ AS cf
  FROM valid
),
raw_counts AS (SELECT Country, count(*) AS raw_rows FROM valid GROUP BY Country),
kept_counts AS (SELECT Country, count(*) AS kept_rows FROM kept GROUP BY Country),
conflicts AS (
  SELECT Country, count(*) AS conflicting_hours FROM (
    SELECT Country, pts, count(DISTINCT (coalesce(CAST(ci.member0 AS VARCHAR), '<null>') || '|' ||
                                         coalesce(CAST(cf.member0 AS VARCHAR), '<null>'))) AS pairs
    FROM kept GROUP BY Country, pts
  ) WHERE pairs > 1 GROUP BY Country
)
SELECT r.Country AS country, r.raw_rows, r.raw_rows - k.kept_rows AS repeats_removed,
       coalesce(c.conflicting_hours, 0) AS conflicting_hours
FROM raw_counts r JOIN kept_counts k USING (Country) LEFT JOIN conflicts c USING (Country)
ORDER BY country
"""

HOURLY_COVERAGE = f"""
WITH {VALID_RAW_CTE},
per_year AS (
  SELECT Zone_Id AS zone_id, CAST(year(pts) AS INTEGER) AS year, count(DISTINCT pts) AS hours_reported
  FROM valid GROUP BY 1, 2
)
SELECT zone_id, year, hours_reported,
       CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END AS INTEGER)
         AS hours_in_year,
       CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END - hours_reported
         AS missing_hours,
       hours_reported / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784.0 ELSE 8760.0 END
         AS coverage
FROM per_year
ORDER BY zone_id, year
"""

ZONE_GAP_SPANS = f"""
WITH {VALID_RAW_CTE},
hours AS (SELECT DISTINCT Zone_Id AS zone_id, CAST(pts AS TIMESTAMP) AS ts FROM valid),
steps AS (SELECT zone_id, ts, lag(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS prev FROM hours)
SELECT zone_id, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', prev, ts) - 1 AS missing_hours
FROM steps
WHERE date_diff('hour', prev, ts) > 1
ORDER BY zone_id, gap_start
"""

COUNTRY_NAME_MISMATCH = """
SELECT h.Zone_Id AS zone_id, h.Country AS country, z.country AS zone_country, count(*) AS rows
FROM grid_hourly h LEFT JOIN grid_zones z ON h.Zone_Id = z.zone_id
WHERE z.zone_id IS NULL OR h.Country IS DISTINCT FROM z.country
GROUP BY h.Zone_Id, h.Country, z.country
ORDER BY zone_id, country
"""

LATE_ARRIVALS_REPORT = f"""
WITH {VALID_RAW_CTE},
delays AS (
  SELECT Country AS country, CAST(year(pts) AS INTEGER) AS year, CAST(month(pts) AS INTEGER) AS month,
         (epoch_us(ingested_at) - epoch_us(CAST(pts AS TIMESTAMP))) / 1e6 AS delay
  FROM valid
)
SELECT country, year, month, count(*) AS rows,
       count(*) FILTER (WHERE delay > 7 * 86400) AS late_rows,
       max(delay) / 3600.0 AS max_delay_hours,
       (count(*) FILTER (WHERE delay > 7 * 86400)) / count(*) AS late_share
FROM delays
GROUP BY country, year, month
ORDER BY country, year, month
"""

# Deliveries of (zone, hour) readings from valid raw rows.
DELIVERIES_CTE = f"""
{VALID_RAW_CTE},
deliveries AS (
  SELECT Zone_Id AS zone_id, CAST(pts AS TIMESTAMP) AS ts, Country AS country,
         Carbon_intensity_gCO_eq_kWh__direct_.member0 AS carbon_intensity,
         Carbon_free_energy_percentage__CFE__.member0 AS cfe,
         ingested_at
  FROM valid
)
"""

# Ties on the latest delivery time are settled by the larger values, a
# missing value counting as the smallest.
LATEST_READINGS_UPSERT = f"""
WITH {DELIVERIES_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY zone_id, ts
    ORDER BY ingested_at DESC, country DESC NULLS LAST, carbon_intensity DESC NULLS LAST, cfe DESC NULLS LAST
  ) AS rn
  FROM deliveries
)
SELECT zone_id, ts, country, carbon_intensity, cfe, ingested_at FROM ranked WHERE rn = 1
"""

RESTATEMENT_CHANGES = f"""
WITH {DELIVERIES_CTE},
pairs AS (
  SELECT zone_id, ts, carbon_intensity, cfe, min(ingested_at) AS first_at, max(ingested_at) AS last_at
  FROM deliveries GROUP BY zone_id, ts, carbon_intensity, cfe
),
ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY zone_id, ts) AS versions,
    min(first_at) OVER (PARTITION BY zone_id, ts) AS first_ingested_at,
    max(last_at) OVER (PARTITION BY zone_id, ts) AS last_ingested_at,
    row_number() OVER (PARTITION BY zone_id, ts
                       ORDER BY first_at, carbon_intensity NULLS FIRST, cfe NULLS FIRST) AS first_rank,
    row_number() OVER (PARTITION BY zone_id, ts
                       ORDER BY last_at DESC, carbon_intensity DESC NULLS LAST, cfe DESC NULLS LAST) AS last_rank
  FROM pairs
)
SELECT f.zone_id, f.ts, f.versions,
       f.carbon_intensity AS first_carbon_intensity, f.cfe AS first_cfe,
       c.carbon_intensity AS current_carbon_intensity, c.cfe AS current_cfe,
       f.first_ingested_at, f.last_ingested_at
FROM ranked f JOIN ranked c ON f.zone_id = c.zone_id AND f.ts = c.ts
WHERE f.first_rank = 1 AND c.last_rank = 1 AND f.versions > 1
ORDER BY f.zone_id, f.ts
"""

LOCAL_HOURLY_PROFILE = f"""
WITH {VALID_RAW_CTE},
distinct_rows AS (
  SELECT DISTINCT Zone_Id, pts, Carbon_intensity_gCO_eq_kWh__direct_ AS ci, Carbon_free_energy_percentage__CFE__ AS cf
  FROM valid
),
zone_tz AS (
  SELECT z.zone_id, z.country, coalesce(z.time_zone, c.time_zone) AS tz
  FROM grid_zones z LEFT JOIN grid_countries c ON z.country = c.country
)
SELECT t.country,
       CAST(hour(timezone(t.tz, timezone('UTC', d.pts))) AS INTEGER) AS local_hour,
       avg(d.ci.member0) AS carbon_intensity, avg(d.cf.member0) AS cfe
FROM distinct_rows d JOIN zone_tz t ON d.Zone_Id = t.zone_id
WHERE t.tz IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""

QUARANTINE_INVALID_ROWS = r"""
WITH q AS (
  SELECT source_file, Datetime__UTC_, Country, ingested_at,
    CASE
      WHEN Datetime__UTC_ IS NULL THEN 'null_time'
      WHEN (CASE
              WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(Datetime__UTC_, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(Datetime__UTC_, '%Y-%m-%dT%H:%M:%SZ')
            END) IS NULL THEN 'bad_time'
      WHEN Country IS NULL THEN 'null_country'
      WHEN Carbon_intensity_gCO_eq_kWh__direct_ IS NULL THEN 'null_intensity'
      WHEN Carbon_free_energy_percentage__CFE__ IS NULL THEN 'null_cfe'
    END AS reason
  FROM grid_hourly
)
SELECT * FROM q WHERE reason IS NOT NULL
"""

PREPARE_READINGS = f"""
WITH {READINGS_CTE}
SELECT * FROM readings
"""

# Each zone-hour's value at its year's publication and now; the latest delivery counts.
ANNUAL_REVISION_REPORT = f"""
WITH {VALID_RAW_CTE},
deliveries AS (
  SELECT Zone_Id AS zone_id, pts, epoch_us(ingested_at) AS came,
         Carbon_intensity_gCO_eq_kWh__direct_.member0 AS ci, Carbon_free_energy_percentage__CFE__.member0 AS cf,
         epoch_us(make_timestamp(year(pts) + 1, 2, 1, 0, 0, 0)) AS published
  FROM valid
),
states AS (
  SELECT 'published' AS state, * FROM deliveries WHERE came < published UNION ALL SELECT 'current', * FROM deliveries
),
latest AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY state, zone_id, pts ORDER BY came DESC, ci DESC NULLS LAST, cf DESC NULLS LAST) = 1
)
SELECT z.country, CAST(year(pts) AS INTEGER) AS year,
       count(*) FILTER (state = 'published') AS published_hours, count(*) FILTER (state = 'current') AS current_hours,
       avg(ci) FILTER (state = 'published') AS published_carbon_intensity, avg(ci) FILTER (state = 'current') AS current_carbon_intensity,
       avg(cf) FILTER (state = 'published') AS published_cfe, avg(cf) FILTER (state = 'current') AS current_cfe
FROM latest JOIN grid_zones z USING (zone_id)
GROUP BY ALL
ORDER BY country, year
"""

# Valid rows by country and day of arrival, and those that came more than seven days after their hour ended.
LATE_ROWS_BY_ARRIVAL = f"""
WITH {VALID_RAW_CTE},
timed AS (
  SELECT Country AS country, CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) AS arrival_date,
         epoch_us(ingested_at) > epoch_us(CAST(pts AS TIMESTAMP)) + CAST(3600 + 7 * 86400 AS BIGINT) * 1000000 AS late
  FROM valid
)
SELECT country, arrival_date, count(*) AS rows, count(*) FILTER (late) AS late_rows, count(*) FILTER (late) / count(*) AS late_share
FROM timed GROUP BY ALL
"""

LARGEST_RESTATEMENTS = f"""
SELECT zone_id, ts, abs(current_carbon_intensity - first_carbon_intensity) AS change, first_carbon_intensity, current_carbon_intensity, last_ingested_at
FROM ({RESTATEMENT_CHANGES})
ORDER BY change DESC NULLS LAST, zone_id, ts
LIMIT 100
"""
