-- Outcome of every request after retries; one failed request fails its series and kind.
WITH last AS (
  SELECT series_id, request_kind, window_no, http_status, error,
         count(*) OVER (PARTITION BY series_id, request_kind, window_no) AS attempts,
         row_number() OVER (PARTITION BY series_id, request_kind, window_no
                            ORDER BY attempt DESC, response_id DESC) AS rn
  FROM api_responses),
req AS (
  SELECT series_id, request_kind, window_no, CAST(attempts AS INTEGER) AS attempts, http_status, error,
         coalesce(http_status = 200, false) AS succeeded
  FROM last WHERE rn = 1)
SELECT *, bool_or(NOT succeeded) OVER (PARTITION BY series_id, request_kind) AS series_failed FROM req
