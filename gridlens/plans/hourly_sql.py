"""Reference SQL of the hourly series and the repaired readings (DuckDB, over the input tables as views)."""

from __future__ import annotations

from gridlens.plans.quality_sql import DELIVERIES_CTE


def _filled(name: str, gap: str) -> str:
    """Value and gap length of one measure, by looking for the nearest hours that have a value."""
    return f"""
  CASE WHEN {name} IS NOT NULL THEN {name}
       ELSE {name}_v0 + ({name}_v1 - {name}_v0) * date_diff('hour', {name}_t0, ts) / date_diff('hour', {name}_t0, {name}_t1) END AS {name},
  CASE WHEN {name} IS NOT NULL THEN 0
       ELSE count(*) OVER (PARTITION BY zone_id, {name} IS NULL, {name}_t0, {name}_t1) END AS {gap}"""


def _nearest(name: str) -> str:
    past = "OVER (PARTITION BY zone_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    future = "OVER (PARTITION BY zone_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    t = f"CASE WHEN {name} IS NOT NULL THEN ts END"
    return f"""
    last_value({name} IGNORE NULLS) {past} AS {name}_v0, last_value({t} IGNORE NULLS) {past} AS {name}_t0,
    first_value({name} IGNORE NULLS) {future} AS {name}_v1, first_value({t} IGNORE NULLS) {future} AS {name}_t1"""


COMPLETE_HOURLY_SERIES = f"""
WITH {DELIVERIES_CTE},
latest AS (
  SELECT * FROM deliveries
  QUALIFY row_number() OVER (
    PARTITION BY zone_id, ts ORDER BY ingested_at DESC, carbon_intensity DESC NULLS LAST, cfe DESC NULLS LAST
  ) = 1
),
reported AS (
  SELECT zone_id, date_trunc('hour', ts) AS ts, avg(carbon_intensity) AS carbon_intensity, avg(cfe) AS cfe FROM latest GROUP BY ALL
),
spans AS (SELECT zone_id, min(ts) AS a, max(ts) AS b FROM reported GROUP BY zone_id),
every_hour AS (SELECT zone_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM spans),
nearest AS (
  SELECT zone_id, ts, carbon_intensity, cfe, {_nearest("carbon_intensity")}, {_nearest("cfe")}
  FROM every_hour LEFT JOIN reported USING (zone_id, ts)
)
SELECT zone_id, ts, {_filled("carbon_intensity", "intensity_gap")}, {_filled("cfe", "cfe_gap")}
FROM nearest
"""

REPAIR_READINGS = r"""
WITH parts AS (
  SELECT h.Zone_Id AS zone_id, h.Country AS written, CASE WHEN z.zone_id IS NULL THEN h.Country ELSE z.country END AS country,
    CASE
      WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(Datetime__UTC_, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(Datetime__UTC_, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        THEN try_strptime(Datetime__UTC_, '%Y-%m-%dT%H:%M:%SZ')
    END AS usual_time,
    CASE WHEN regexp_full_match(Datetime__UTC_, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime(Datetime__UTC_, '%d/%m/%Y %H:%M') END AS day_first_time,
    ci, cf,
    CASE WHEN regexp_full_match(ci.member1, '\s*[+-]?[0-9]+([.,][0-9]+)?\s*')
      THEN CAST(replace(regexp_replace(ci.member1, '\s', '', 'g'), ',', '.') AS DOUBLE) END AS ci_text,
    CASE WHEN regexp_full_match(cf.member1, '\s*[+-]?[0-9]+([.,][0-9]+)?\s*')
      THEN CAST(replace(regexp_replace(cf.member1, '\s', '', 'g'), ',', '.') AS DOUBLE) END AS cf_text
  FROM (SELECT *, Carbon_intensity_gCO_eq_kWh__direct_ AS ci, Carbon_free_energy_percentage__CFE__ AS cf FROM grid_hourly) h
  LEFT JOIN grid_zones z ON h.Zone_Id = z.zone_id
)
SELECT zone_id, coalesce(usual_time, day_first_time) AS ts, country,
       coalesce(ci.member0, ci_text) AS carbon_intensity, coalesce(cf.member0, cf_text) AS cfe,
       bool_and(usual_time IS NULL OR written IS DISTINCT FROM country
                OR (ci.member0 IS NULL AND ci_text IS NOT NULL) OR (cf.member0 IS NULL AND cf_text IS NOT NULL)) AS repaired
FROM parts
WHERE coalesce(usual_time, day_first_time) IS NOT NULL AND country IS NOT NULL AND ci IS NOT NULL AND cf IS NOT NULL
GROUP BY ALL
"""
