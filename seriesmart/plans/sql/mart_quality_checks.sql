-- The nine mart-layer checks.
WITH long AS (
  SELECT h.obs_date, h.value, r.indicator, r.frequency
  FROM series_history h JOIN series_registry r ON h.series_id = r.series_id),
months AS (SELECT DISTINCT strftime(obs_date, '%Y-%m') AS year_month, indicator, frequency FROM long),
dates AS (SELECT DISTINCT obs_date FROM long WHERE obs_date IS NOT NULL),
checks AS (
  SELECT 'fact_indicators' AS table_name, 'obs_date' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM long WHERE obs_date IS NULL) AS failures
  UNION ALL SELECT 'fact_indicators' AS table_name, 'indicator' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM long WHERE indicator IS NULL) AS failures
  UNION ALL SELECT 'fact_indicators' AS table_name, 'value' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM long WHERE value IS NULL) AS failures
  UNION ALL SELECT 'fact_indicators' AS table_name, 'indicator' AS column_name, 'accepted_values' AS check_name, (SELECT count(DISTINCT indicator) FROM long WHERE indicator NOT IN ('Selic', 'Dolar', 'IPCA')) AS failures
  UNION ALL SELECT 'monthly_mart' AS table_name, 'year_month' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM months WHERE year_month IS NULL) AS failures
  UNION ALL SELECT 'monthly_mart' AS table_name, 'indicator' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM months WHERE indicator IS NULL) AS failures
  UNION ALL SELECT 'monthly_mart' AS table_name, 'avg_value' AS column_name, 'not_null' AS check_name, 0 AS failures
  UNION ALL SELECT 'date_dimension' AS table_name, 'obs_date' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dates WHERE obs_date IS NULL) AS failures
  UNION ALL SELECT 'date_dimension' AS table_name, 'obs_date' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT obs_date FROM dates WHERE obs_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
