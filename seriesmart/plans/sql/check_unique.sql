-- (series_id, data) pairs of the daily extracts on more than one row.
SELECT series_id, data, count(*) AS occurrences
FROM daily_snapshots WHERE series_id IS NOT NULL AND data IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
