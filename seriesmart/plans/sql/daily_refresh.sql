-- The observations table after the daily run adds absent keys of the latest points.
WITH ok AS (
  SELECT response_id, series_id, request_kind, window_no, latest_n, attempt, body,
         coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false) AS is_array
  FROM api_responses WHERE http_status = 200 AND body IS NOT NULL),
exploded AS (
  SELECT response_id, series_id, request_kind, window_no, latest_n, attempt,
         unnest(json_extract(body, '$[*]')) AS item,
         CAST(unnest(range(CAST(json_array_length(body) AS BIGINT))) AS INTEGER) AS position
  FROM ok WHERE is_array),
parts AS (
  SELECT *, json_type(item) = 'OBJECT' AS is_object,
         CASE WHEN json_type(item, '$.data') = 'VARCHAR' THEN trim(item->>'$.data') END AS dtext,
         json_type(item, '$.valor') AS vkind,
         trim(item->>'$.valor') AS vtext
  FROM exploded),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(dtext, '\d{1,2}/\d{1,2}/\d{4}')
              THEN try_cast(regexp_extract(dtext, '(\d+)/(\d+)/(\d+)', 3) || '-' ||
                            lpad(regexp_extract(dtext, '(\d+)/(\d+)/(\d+)', 2), 2, '0') || '-' ||
                            lpad(regexp_extract(dtext, '(\d+)/(\d+)/(\d+)', 1), 2, '0') AS DATE) END AS obs_date,
         CASE WHEN vkind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(vtext AS DECIMAL(20,8))
              WHEN vkind = 'VARCHAR' AND regexp_full_match(vtext, '-?\d+(\.\d+)?')
              THEN try_cast(vtext AS DECIMAL(20,8)) END AS value
  FROM parts),
items AS (
  SELECT response_id, series_id, request_kind, window_no, latest_n, attempt, position, obs_date, value,
         CASE WHEN NOT is_object THEN 'not_object' WHEN obs_date IS NULL THEN 'bad_date'
              WHEN value IS NULL THEN 'bad_value' END AS reason
  FROM typed
  UNION ALL
  SELECT response_id, series_id, request_kind, window_no, latest_n, attempt, NULL, NULL, NULL, 'bad_body'
  FROM ok WHERE NOT is_array),
last AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, request_kind, window_no
                               ORDER BY attempt DESC, response_id DESC) AS rn
  FROM api_responses),
req AS (
  SELECT series_id, request_kind, window_no, response_id, coalesce(http_status = 200, false) AS succeeded
  FROM last WHERE rn = 1),
req_series AS (
  SELECT *, bool_or(NOT succeeded) OVER (PARTITION BY series_id, request_kind) AS series_failed FROM req),
final_latest AS (
  SELECT response_id FROM req_series
  WHERE request_kind = 'latest' AND succeeded AND series_id IN (SELECT series_id FROM series_registry)),
latest_items AS (
  SELECT i.* FROM items i WHERE i.reason IS NULL AND i.request_kind = 'latest'
    AND i.response_id IN (SELECT response_id FROM final_latest)),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY position) AS rn
                 FROM latest_items) WHERE rn = 1)
SELECT series_id, obs_date, value, ingested_at FROM observations
UNION ALL
SELECT series_id, obs_date, value, TIMESTAMP '2026-06-30 06:00:00' FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.series_id = f.series_id AND o.obs_date = f.obs_date)
