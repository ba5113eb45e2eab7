-- Landed rows with NaN values turned into nulls.
SELECT file_name, item_no, data, CASE WHEN NOT isfinite(valor) AND NOT isinf(valor) THEN NULL ELSE valor END AS valor FROM landed_files
