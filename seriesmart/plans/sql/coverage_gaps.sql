-- Runs of due months without any stored row: every due month is listed, then runs are numbered.
WITH due AS (
  SELECT series_id, CAST(unnest(generate_series(
           CASE WHEN day(start_date) = 1 THEN start_date ELSE date_trunc('month', start_date) + INTERVAL 1 MONTH END,
           DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS m
  FROM series_registry WHERE start_date <= DATE '2026-06-30'),
stored AS (
  SELECT DISTINCT series_id, date_trunc('month', obs_date) AS m
  FROM (SELECT series_id, obs_date FROM series_history UNION ALL SELECT series_id, obs_date FROM observations)),
marked AS (
  SELECT d.series_id, d.m, s.m IS NOT NULL AS has,
         row_number() OVER (PARTITION BY d.series_id ORDER BY d.m) AS n
  FROM due d LEFT JOIN stored s ON s.series_id = d.series_id AND s.m = d.m),
ends AS (SELECT series_id, min(m) FILTER (has) AS first, max(m) FILTER (has) AS last FROM marked GROUP BY 1),
gaps AS (
  SELECT series_id, min(m) AS a, max(m) AS b, count(*) AS months
  FROM (SELECT *, n - row_number() OVER (PARTITION BY series_id ORDER BY m) AS run FROM marked WHERE NOT has)
  GROUP BY series_id, run)
SELECT g.series_id, strftime(a, '%Y-%m') AS gap_from, strftime(b, '%Y-%m') AS gap_to, months,
       CASE WHEN first IS NULL THEN 'all' WHEN b < first THEN 'before' WHEN a > last THEN 'after' ELSE 'inside' END AS gap_kind
FROM gaps g JOIN ends e ON g.series_id = e.series_id
