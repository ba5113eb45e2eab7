-- Constraint report of the rows a backfill would load.
WITH l AS (
  SELECT CAST(regexp_extract(file_name, '^(\d+)\.json$', 1) AS BIGINT) AS series_id, *
  FROM landed_files WHERE regexp_full_match(file_name, '\d+\.json')),
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') THEN try_cast(data AS DATE) END AS obs_date,
         CASE WHEN isfinite(valor) AND abs(valor) < 1e12
              THEN try_cast(CAST(valor AS VARCHAR) AS DECIMAL(20,8)) END AS value
  FROM l),
loaded AS (SELECT series_id, obs_date, value FROM c WHERE obs_date IS NOT NULL AND value IS NOT NULL)
SELECT 'not_null_series_id' AS check_name, count(*) FILTER (WHERE series_id IS NULL) AS failures FROM loaded
UNION ALL SELECT 'not_null_obs_date', count(*) FILTER (WHERE obs_date IS NULL) FROM loaded
UNION ALL SELECT 'not_null_value', count(*) FILTER (WHERE value IS NULL) FROM loaded
UNION ALL SELECT 'unique_series_date', count(*) FROM (
  SELECT series_id, obs_date FROM loaded GROUP BY 1, 2 HAVING count(*) > 1)
