-- Monthly mart over the histories extracted from the range responses.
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
accepted AS (
  SELECT response_id, window_no FROM req_series
  WHERE request_kind = 'range' AND NOT series_failed
    AND series_id IN (SELECT series_id FROM series_registry)),
ranked AS (
  SELECT i.series_id, i.obs_date, i.value,
         row_number() OVER (PARTITION BY i.series_id, i.obs_date ORDER BY a.window_no, i.position) AS rn
  FROM items i JOIN accepted a ON i.response_id = a.response_id
  WHERE i.reason IS NULL AND i.request_kind = 'range'),
extracted AS (SELECT series_id, obs_date, value FROM ranked WHERE rn = 1),
long AS (
  SELECT x.obs_date, x.value, r.indicator, r.frequency
  FROM extracted x JOIN series_registry r ON x.series_id = r.series_id),
g AS (
  SELECT strftime(obs_date, '%Y-%m') AS year_month, indicator, frequency, count(*) AS n_obs,
         sum(CAST(value * 100000000 AS HUGEINT)) AS t,
         round(min(value), 4) AS min_value, round(max(value), 4) AS max_value
  FROM long GROUP BY 1, 2, 3),
m AS (
  SELECT *, (CASE WHEN t < 0 THEN -1 ELSE 1 END)
            * ((2 * abs(t) + n_obs * 10000) // (2 * n_obs * 10000)) AS a
  FROM g),
lg AS (
  SELECT *, lag(a) OVER (PARTITION BY indicator, frequency ORDER BY year_month) AS p FROM m)
SELECT year_month, indicator, frequency,
       CAST(CAST(a AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(24,4)) AS avg_value,
       CAST(min_value AS DECIMAL(24,4)) AS min_value, CAST(max_value AS DECIMAL(24,4)) AS max_value,
       n_obs,
       CAST(CAST(p AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(24,4)) AS prev_avg_value,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE CAST(CAST((CASE WHEN (a - p < 0) <> (p < 0) AND a <> p THEN -1 ELSE 1 END)
                 * ((2 * abs(a - p) * 10000 + abs(p)) // (2 * abs(p))) AS DECIMAL(38,0)) * 0.01
                 AS DECIMAL(38,2)) END AS mom_pct_change
FROM lg
