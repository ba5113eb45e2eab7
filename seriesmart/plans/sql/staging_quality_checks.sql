-- The seven staging-layer checks over the stored history.
WITH
sel AS (SELECT obs_date, value FROM series_history WHERE series_id = 11),
dol AS (SELECT obs_date, value FROM series_history WHERE series_id = 1),
ipc AS (SELECT obs_date, value FROM series_history WHERE series_id = 433),
checks AS (
  SELECT 'staging_selic' AS table_name, 'obs_date' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM sel WHERE obs_date IS NULL) AS failures
  UNION ALL SELECT 'staging_selic' AS table_name, 'obs_date' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT obs_date FROM sel WHERE obs_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'staging_selic' AS table_name, 'taxa_selic_pct' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM sel WHERE value IS NULL) AS failures
  UNION ALL SELECT 'staging_dolar' AS table_name, 'obs_date' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dol WHERE obs_date IS NULL) AS failures
  UNION ALL SELECT 'staging_dolar' AS table_name, 'obs_date' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT obs_date FROM dol WHERE obs_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'staging_ipca' AS table_name, 'obs_date' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM ipc WHERE obs_date IS NULL) AS failures
  UNION ALL SELECT 'staging_ipca' AS table_name, 'obs_date' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT obs_date FROM ipc WHERE obs_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
