-- The last five observations of every series, rank 1 the latest.
SELECT series_id, obs_date, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT series_id, obs_date, value,
         row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS rank
  FROM series_history)
WHERE rank <= 5
