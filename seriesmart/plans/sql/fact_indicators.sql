-- One row per labelled history row with the date dimension's attributes.
SELECT h.obs_date, r.indicator, r.frequency, h.value,
       CAST(year(h.obs_date) AS INTEGER) AS year, CAST(month(h.obs_date) AS INTEGER) AS month,
       CAST(quarter(h.obs_date) AS INTEGER) AS quarter, strftime(h.obs_date, '%B') AS month_name,
       strftime(h.obs_date, '%Y-%m') AS year_month, CAST(dayofweek(h.obs_date) AS INTEGER) AS day_of_week
FROM series_history h JOIN series_registry r ON h.series_id = r.series_id
