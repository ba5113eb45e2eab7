-- How each registered series' request for the last 5 points went, by recorded attempt.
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
attempts AS (
  SELECT DISTINCT ON (series_id, attempt) series_id, attempt, response_id, http_status FROM api_responses
  WHERE request_kind = 'latest' AND latest_n = 5 AND attempt BETWEEN 1 AND 3 ORDER BY series_id, attempt, response_id),
final AS (SELECT DISTINCT ON (series_id) * FROM attempts WHERE http_status IS NOT NULL ORDER BY series_id, attempt),
counts AS (SELECT response_id, count(*) AS points, max(obs_date) AS last_date FROM items WHERE reason IS NULL GROUP BY 1)
SELECT r.series_id, '/ultimos/5?formato=json' AS query_text, coalesce(f.attempt, 3) AS attempts, f.http_status,
       coalesce(c.points, 0) AS points, c.last_date, coalesce(c.points, 0) > 0 AS saved
FROM series_registry r LEFT JOIN final f ON r.series_id = f.series_id LEFT JOIN counts c ON f.response_id = c.response_id
