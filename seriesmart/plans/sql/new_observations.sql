-- Valid daily extract rows whose key the observations table does not hold.
WITH v AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') THEN try_cast(data AS DATE) END AS obs_date,
         CASE WHEN isfinite(valor) AND abs(valor) < 1e12
              THEN try_cast(CAST(valor AS VARCHAR) AS DECIMAL(20,8)) END AS value
  FROM daily_snapshots),
valid AS (SELECT * FROM v WHERE obs_date IS NOT NULL AND value IS NOT NULL)
SELECT arrival_id, series_id, obs_date, value FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.series_id = v.series_id AND o.obs_date = v.obs_date)
