-- Rows of the latest extract per run date and series, and how many extracts there were.
SELECT s.*, l.extracts
FROM daily_snapshots s
JOIN (SELECT run_date, series_id, max(extracted_at) AS extracted_at, count(DISTINCT extracted_at) AS extracts
      FROM daily_snapshots GROUP BY run_date, series_id) l
  ON s.run_date = l.run_date AND s.series_id = l.series_id AND s.extracted_at = l.extracted_at
