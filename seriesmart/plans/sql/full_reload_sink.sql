-- The history table after a full reload holds exactly the enriched landed rows.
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
         m AS (PARTITION BY d.series_id ORDER BY d.obs_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT * FROM enriched
