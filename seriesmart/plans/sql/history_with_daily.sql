-- History plus daily rows it lacks (history wins a clash), metrics over the combination.
WITH daily AS (
  SELECT DISTINCT ON (series_id, obs_date) series_id, obs_date, value FROM observations o
  WHERE NOT EXISTS (SELECT 1 FROM series_history h
                    WHERE h.series_id = o.series_id AND h.obs_date = o.obs_date)),
combined AS (
  SELECT series_id, obs_date, value, 'history' AS origin FROM series_history
  UNION ALL SELECT series_id, obs_date, value, 'daily' FROM daily),
freq AS (SELECT DISTINCT ON (series_id) series_id, frequency FROM series_registry)
SELECT c.series_id, c.obs_date, c.value, c.origin,
       CASE WHEN f.frequency = 'daily'
            THEN CAST(sum(c.value) OVER m AS DOUBLE) / count(c.value) OVER m END AS moving_avg,
       (CAST(c.value AS DOUBLE) - CAST(lag(c.value) OVER w AS DOUBLE))
         / nullif(CAST(lag(c.value) OVER w AS DOUBLE), 0) * 100 AS pct_change
FROM combined c LEFT JOIN freq f ON c.series_id = f.series_id
WINDOW w AS (PARTITION BY c.series_id ORDER BY c.obs_date),
       m AS (PARTITION BY c.series_id ORDER BY c.obs_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
