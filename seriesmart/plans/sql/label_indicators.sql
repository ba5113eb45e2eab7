-- The long table: history of registered series labelled with indicator and frequency.
SELECT h.obs_date, h.value, r.indicator, r.frequency, h.year
FROM series_history h JOIN series_registry r ON h.series_id = r.series_id
