-- Observed dates of registered series with calendar attributes (Sunday = 0).
SELECT DISTINCT h.obs_date,
       CAST(year(h.obs_date) AS INTEGER) AS year, CAST(month(h.obs_date) AS INTEGER) AS month,
       CAST(quarter(h.obs_date) AS INTEGER) AS quarter, CAST(dayofweek(h.obs_date) AS INTEGER) AS day_of_week,
       strftime(h.obs_date, '%B') AS month_name, strftime(h.obs_date, '%Y-%m') AS year_month
FROM series_history h JOIN series_registry r ON h.series_id = r.series_id
WHERE h.obs_date IS NOT NULL
