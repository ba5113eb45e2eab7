-- Valid incoming values that differ from the stored value of the same key.
WITH v AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') THEN try_cast(data AS DATE) END AS obs_date,
         CASE WHEN isfinite(valor) AND abs(valor) < 1e12
              THEN try_cast(CAST(valor AS VARCHAR) AS DECIMAL(20,8)) END AS value
  FROM daily_snapshots),
valid AS (SELECT * FROM v WHERE obs_date IS NOT NULL AND value IS NOT NULL)
SELECT v.arrival_id, v.series_id, v.obs_date, o.value AS stored_value, v.value AS incoming_value
FROM valid v JOIN (SELECT DISTINCT ON (series_id, obs_date) series_id, obs_date, value FROM observations) o
  ON v.series_id = o.series_id AND v.obs_date = o.obs_date
WHERE v.value <> o.value
