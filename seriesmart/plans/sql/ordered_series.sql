-- Each series in date order with a 1-based position.
SELECT series_id, obs_date, value,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS INTEGER) AS position
FROM series_history
