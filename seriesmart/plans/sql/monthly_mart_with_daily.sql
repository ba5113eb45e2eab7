-- Monthly mart over history plus daily rows it lacks, in integer arithmetic: means rounded half away from zero to 4 places,
-- the previous existing month's mean, and the change rounded to 2 places.
WITH daily AS (
  SELECT DISTINCT ON (series_id, obs_date) series_id, obs_date, value FROM observations o
  WHERE NOT EXISTS (SELECT 1 FROM series_history h
                    WHERE h.series_id = o.series_id AND h.obs_date = o.obs_date)),
combined AS (
  SELECT series_id, obs_date, value FROM series_history
  UNION ALL SELECT series_id, obs_date, value FROM daily),
long AS (
  SELECT c.obs_date, c.value, r.indicator, r.frequency
  FROM combined c JOIN series_registry r ON c.series_id = r.series_id),
g AS (
  SELECT strftime(obs_date, '%Y-%m') AS year_month, indicator, frequency, count(*) AS n_obs,
         sum(CAST(value * 100000000 AS HUGEINT)) AS t,
         round(min(value), 4) AS min_value, round(max(value), 4) AS max_value
  FROM long GROUP BY 1, 2, 3),
m AS (
  SELECT *, (CASE WHEN t < 0 THEN -1 ELSE 1 END)
            * ((2 * abs(t) + n_obs * 10000) // (2 * n_obs * 10000)) AS a
  FROM g),
l AS (
  SELECT *, lag(a) OVER (PARTITION BY indicator, frequency ORDER BY year_month) AS p FROM m)
SELECT year_month, indicator, frequency,
       CAST(CAST(a AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(24,4)) AS avg_value,
       CAST(min_value AS DECIMAL(24,4)) AS min_value, CAST(max_value AS DECIMAL(24,4)) AS max_value,
       n_obs,
       CAST(CAST(p AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(24,4)) AS prev_avg_value,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE CAST(CAST((CASE WHEN (a - p < 0) <> (p < 0) AND a <> p THEN -1 ELSE 1 END)
                 * ((2 * abs(a - p) * 10000 + abs(p)) // (2 * abs(p))) AS DECIMAL(38,0)) * 0.01
                 AS DECIMAL(38,2)) END AS mom_pct_change
FROM l
