-- Metrics over history and all daily rows; kept are rows that the stream added or that use one of those.
WITH v AS (
  SELECT series_id,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') THEN try_cast(data AS DATE) END AS obs_date,
         CASE WHEN isfinite(valor) AND abs(valor) < 1e12
              THEN try_cast(CAST(valor AS VARCHAR) AS DECIMAL(20,8)) END AS value,
         (run_date, extracted_at, item_no, arrival_id) AS place
  FROM daily_snapshots),
streamed AS (
  SELECT series_id, obs_date, arg_min(value, place) AS value FROM v
  WHERE obs_date IS NOT NULL AND value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM observations o WHERE o.series_id = v.series_id AND o.obs_date = v.obs_date)
  GROUP BY 1, 2),
daily AS (
  SELECT DISTINCT ON (series_id, obs_date) series_id, obs_date, value, false AS is_new FROM observations
  UNION ALL SELECT *, true FROM streamed),
combined AS (
  SELECT series_id, obs_date, value, false AS is_new FROM series_history
  UNION ALL SELECT * FROM daily d WHERE NOT EXISTS (
    SELECT 1 FROM series_history h WHERE h.series_id = d.series_id AND h.obs_date = d.obs_date)),
freq AS (SELECT DISTINCT ON (series_id) series_id, frequency FROM series_registry),
enriched AS (
  SELECT c.*, CASE WHEN f.frequency = 'daily' THEN CAST(sum(value) OVER m AS DOUBLE) / count(value) OVER m END AS moving_avg,
         (CAST(value AS DOUBLE) - CAST(lag(value) OVER w AS DOUBLE)) / nullif(CAST(lag(value) OVER w AS DOUBLE), 0) * 100 AS pct_change,
         is_new OR coalesce(lag(is_new) OVER w, false) OR (f.frequency IS NOT DISTINCT FROM 'daily' AND bool_or(is_new) OVER m) AS used
  FROM combined c LEFT JOIN freq f ON c.series_id = f.series_id
  WINDOW w AS (PARTITION BY c.series_id ORDER BY c.obs_date),
         m AS (PARTITION BY c.series_id ORDER BY c.obs_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT series_id, obs_date, value, is_new, moving_avg, pct_change FROM enriched WHERE used
