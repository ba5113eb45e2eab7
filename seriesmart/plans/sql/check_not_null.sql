-- Null count of every column of the response table.
SELECT column_name, failures, failures = 0 AS passed FROM (
  SELECT 'response_id' AS column_name, count(*) FILTER (WHERE response_id IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'series_id' AS column_name, count(*) FILTER (WHERE series_id IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'request_kind' AS column_name, count(*) FILTER (WHERE request_kind IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'window_no' AS column_name, count(*) FILTER (WHERE window_no IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'date_from' AS column_name, count(*) FILTER (WHERE date_from IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'date_to' AS column_name, count(*) FILTER (WHERE date_to IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'latest_n' AS column_name, count(*) FILTER (WHERE latest_n IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'attempt' AS column_name, count(*) FILTER (WHERE attempt IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'requested_at' AS column_name, count(*) FILTER (WHERE requested_at IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'http_status' AS column_name, count(*) FILTER (WHERE http_status IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'error' AS column_name, count(*) FILTER (WHERE error IS NULL) AS failures FROM api_responses
  UNION ALL SELECT 'body' AS column_name, count(*) FILTER (WHERE body IS NULL) AS failures FROM api_responses)
