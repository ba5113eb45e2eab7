-- Landed items of '<digits>.json' files: ISO date, double value and year.
WITH l AS (
  SELECT CAST(regexp_extract(file_name, '^(\d+)\.json$', 1) AS BIGINT) AS series_id, *
  FROM landed_files WHERE regexp_full_match(file_name, '\d+\.json')),
c AS (
  SELECT *,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') THEN try_cast(data AS DATE) END AS obs_date,
         CASE WHEN isfinite(valor) AND abs(valor) < 1e12
              THEN try_cast(CAST(valor AS VARCHAR) AS DECIMAL(20,8)) END AS value
  FROM l)
SELECT series_id, item_no, obs_date, valor AS value, CAST(year(obs_date) AS INTEGER) AS year FROM c
