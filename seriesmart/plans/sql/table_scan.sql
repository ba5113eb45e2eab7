-- The whole history table.
SELECT series_id, obs_date, value, year FROM series_history
