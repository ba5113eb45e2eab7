-- Monthly mart over the history backfilled from the landed files.
WITH l AS (
  SELECT CAST(regexp_extract(file_name, '^(\d+)\.json$', 1) AS BIGINT) AS series_id, *
  FROM landed_files WHERE regexp_full_match(file_name, '\d+\.json')),
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') THEN try_cast(data AS DATE) END AS obs_date,
         CASE WHEN isfinite(valor) AND abs(valor) < 1e12
              THEN try_cast(CAST(valor AS VARCHAR) AS DECIMAL(20,8)) END AS value
  FROM l),
loaded AS (SELECT series_id, obs_date, value FROM c WHERE obs_date IS NOT NULL AND value IS NOT NULL),
freq AS (SELECT DISTINCT ON (series_id) series_id, frequency FROM series_registry),
enriched AS (
  SELECT d.series_id, d.obs_date, d.value,
         CASE WHEN f.frequency = 'daily'
              THEN CAST(sum(d.value) OVER m AS DOUBLE) / count(d.value) OVER m END AS moving_avg,
         (CAST(d.value AS DOUBLE) - CAST(lag(d.value) OVER w AS DOUBLE))
           / nullif(CAST(lag(d.value) OVER w AS DOUBLE), 0) * 100 AS pct_change,
         CAST(year(d.obs_date) AS INTEGER) AS year
  FROM loaded d LEFT JOIN freq f ON d.series_id = f.series_id
  WINDOW w AS (PARTITION BY d.series_id ORDER BY d.obs_date),
         m AS (PARTITION BY d.series_id ORDER BY d.obs_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
long AS (
  SELECT e.obs_date, e.value, r.indicator, r.frequency
  FROM enriched e JOIN series_registry r ON e.series_id = r.series_id),
g AS (
  SELECT strftime(obs_date, '%Y-%m') AS year_month, indicator, frequency, count(*) AS n_obs,
         sum(CAST(value * 100000000 AS HUGEINT)) AS t,
         round(min(value), 4) AS min_value, round(max(value), 4) AS max_value
  FROM long GROUP BY 1, 2, 3),
m AS (
  SELECT *, (CASE WHEN t < 0 THEN -1 ELSE 1 END)
            * ((2 * abs(t) + n_obs * 10000) // (2 * n_obs * 10000)) AS a
  FROM g),
lg AS (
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
FROM lg
