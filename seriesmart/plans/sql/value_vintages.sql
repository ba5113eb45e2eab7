-- Runs of equal values among the valid arrivals of every (series_id, obs_date).
WITH v AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') THEN try_cast(data AS DATE) END AS obs_date,
         CASE WHEN isfinite(valor) AND abs(valor) < 1e12
              THEN try_cast(CAST(valor AS VARCHAR) AS DECIMAL(20,8)) END AS value
  FROM daily_snapshots),
valid AS (SELECT * FROM v WHERE obs_date IS NOT NULL AND value IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before
  FROM valid WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY run_date, extracted_at, item_no, arrival_id)),
runs AS (
  SELECT *, sum(CASE WHEN value = before THEN 0 ELSE 1 END)
            OVER (PARTITION BY series_id, obs_date ORDER BY n) AS vintage
  FROM numbered)
SELECT series_id, obs_date, CAST(vintage AS INT) AS vintage_no, min(value) AS value, count(*) AS arrivals,
       arg_min(extracted_at, n) AS first_seen, arg_max(extracted_at, n) AS last_seen
FROM runs GROUP BY series_id, obs_date, vintage
