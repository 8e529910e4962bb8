"""Reference SQL of the timing-log reports (DuckDB, over ``run_log`` as a view)."""

from __future__ import annotations

# Normalised labels and the format named in each log file's name.
TAGGED_RUNS_CTE = r"""
runs AS (
  SELECT lower(regexp_replace(query_type, '^\s+|\s+$', '', 'g')) AS style,
         lower(split_part(regexp_extract(regexp_extract(file_name, '[^/]*$'), '[^_]*$'), '.', 1)) AS format,
         lower(regexp_replace(query_name, '^\s+|\s+$', '', 'g')) AS query,
         num_executors,
         execution_time_sec
  FROM run_log
  WHERE execution_time_sec IS NOT NULL
)
"""

PERFORMANCE_SUMMARY = f"""
WITH {TAGGED_RUNS_CTE}
SELECT style, format, query, num_executors, avg(execution_time_sec) AS mean_seconds, count(*) AS runs
FROM runs
GROUP BY style, format, query, num_executors
ORDER BY style, format, query, num_executors
"""

PERFORMANCE_DATAFRAME_SCALING = f"""
WITH {TAGGED_RUNS_CTE}
SELECT format, query, num_executors, avg(execution_time_sec) AS mean_seconds, count(*) AS runs
FROM runs
WHERE style = 'dataframe' AND query <> 'query4'
GROUP BY format, query, num_executors
ORDER BY format, query, num_executors
"""
