-- Latest combined observation of every registered series.
WITH daily AS (
  SELECT DISTINCT ON (series_id, obs_date) series_id, obs_date, value FROM observations o
  WHERE NOT EXISTS (SELECT 1 FROM series_history h
                    WHERE h.series_id = o.series_id AND h.obs_date = o.obs_date)),
combined AS (
  SELECT series_id, obs_date, value, 'history' AS origin FROM series_history
  UNION ALL SELECT series_id, obs_date, value, 'daily' FROM daily),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS rn FROM combined)
SELECT r.series_id, g.indicator, r.obs_date, r.value, r.origin
FROM ranked r JOIN (SELECT DISTINCT ON (series_id) series_id, indicator FROM series_registry) g
  ON r.series_id = g.series_id
WHERE r.rn = 1
