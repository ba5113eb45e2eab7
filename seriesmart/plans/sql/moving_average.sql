-- Thirty-row moving mean of daily series: exact decimal sum divided once by the row count.
SELECT h.series_id, h.obs_date,
       CASE WHEN r.frequency = 'daily'
            THEN CAST(sum(h.value) OVER f AS DOUBLE) / count(h.value) OVER f END AS moving_avg
FROM series_history h
LEFT JOIN (SELECT DISTINCT ON (series_id) series_id, frequency FROM series_registry) r
  ON h.series_id = r.series_id
WINDOW f AS (PARTITION BY h.series_id ORDER BY h.obs_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
