-- Ten-year request windows up to 2026-06-30, each starting the day after the previous one ends.
WITH RECURSIVE w(series_id, window_no, date_from) AS (
  SELECT series_id, 0, start_date FROM series_registry WHERE start_date <= DATE '2026-06-30'
  UNION ALL
  SELECT series_id, window_no + 1, CAST(CAST(date_from + INTERVAL 10 YEAR AS DATE) + INTERVAL 1 DAY AS DATE)
  FROM w WHERE CAST(CAST(date_from + INTERVAL 10 YEAR AS DATE) + INTERVAL 1 DAY AS DATE) <= DATE '2026-06-30')
SELECT series_id, CAST(window_no AS INTEGER) AS window_no, date_from,
       least(CAST(date_from + INTERVAL 10 YEAR AS DATE), DATE '2026-06-30') AS date_to
FROM w
