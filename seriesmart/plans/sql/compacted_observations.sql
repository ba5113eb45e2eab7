-- The observations table after one load of the daily extracts: stored rows, then the first arrival of each absent key.
WITH v AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') THEN try_cast(data AS DATE) END AS obs_date,
         CASE WHEN isfinite(valor) AND abs(valor) < 1e12
              THEN try_cast(CAST(valor AS VARCHAR) AS DECIMAL(20,8)) END AS value
  FROM daily_snapshots),
valid AS (SELECT * FROM v WHERE obs_date IS NOT NULL AND value IS NOT NULL),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date
                                 ORDER BY run_date, extracted_at, item_no, arrival_id) AS rn
    FROM valid) WHERE rn = 1)
SELECT series_id, obs_date, value, ingested_at FROM observations
UNION ALL
SELECT series_id, obs_date, value, TIMESTAMP '2026-06-30 06:00:00' AS ingested_at FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.series_id = f.series_id AND o.obs_date = f.obs_date)
