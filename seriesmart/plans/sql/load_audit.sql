-- Per run date loaded in order: incoming, inserted, ignored and rejected rows.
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
    FROM valid) WHERE rn = 1),
ins AS (
  SELECT run_date, count(*) AS inserted FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.series_id = f.series_id AND o.obs_date = f.obs_date)
  GROUP BY 1),
runs AS (
  SELECT run_date, count(*) FILTER (WHERE obs_date IS NOT NULL AND value IS NOT NULL) AS incoming,
         count(*) FILTER (WHERE obs_date IS NULL OR value IS NULL) AS rejected
  FROM v GROUP BY 1)
SELECT r.run_date, r.incoming, coalesce(i.inserted, 0) AS inserted,
       r.incoming - coalesce(i.inserted, 0) AS ignored, r.rejected
FROM runs r LEFT JOIN ins i ON r.run_date = i.run_date
