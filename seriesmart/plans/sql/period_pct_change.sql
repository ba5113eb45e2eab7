-- Percent change against the previous row of the same series, in doubles.
SELECT series_id, obs_date,
       (CAST(value AS DOUBLE) - CAST(lag(value) OVER w AS DOUBLE))
         / nullif(CAST(lag(value) OVER w AS DOUBLE), 0) * 100 AS pct_change
FROM series_history
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
