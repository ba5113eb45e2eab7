-- Keys added, removed or changed per series between landed files and history.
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
fs AS (SELECT DISTINCT series_id FROM l),
old AS (SELECT h.series_id, h.obs_date, h.value FROM series_history h WHERE h.series_id IN (SELECT series_id FROM fs))
SELECT coalesce(n.series_id, o.series_id) AS series_id, coalesce(n.obs_date, o.obs_date) AS obs_date,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM loaded n FULL OUTER JOIN old o ON n.series_id = o.series_id AND n.obs_date = o.obs_date
WHERE o.value IS NULL OR n.value IS NULL OR o.value <> n.value
