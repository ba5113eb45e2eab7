-- Row counts of the three published marts.
WITH long AS (
  SELECT h.obs_date, h.value, r.indicator, r.frequency
  FROM series_history h JOIN series_registry r ON h.series_id = r.series_id)
SELECT 'date_dimension' AS table_name, count(DISTINCT obs_date) AS row_count FROM long
UNION ALL SELECT 'fact_indicators', count(*) FROM long
UNION ALL SELECT 'monthly_mart', count(*) FROM (
  SELECT DISTINCT strftime(obs_date, '%Y-%m'), indicator, frequency FROM long)
