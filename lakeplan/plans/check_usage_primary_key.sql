WITH k AS (SELECT usage_id, count(*) AS n FROM usage_records GROUP BY usage_id)
SELECT (SELECT count(*) FROM usage_records) AS filas,
  (SELECT count(*) FROM usage_records WHERE usage_id IS NULL) AS nulos,
  (SELECT count(*) FROM k WHERE usage_id IS NOT NULL) AS claves_distintas,
  (SELECT count(*) FROM k WHERE usage_id IS NOT NULL AND n > 1) AS claves_repetidas,
  (SELECT coalesce(sum(n), 0)::BIGINT FROM k WHERE usage_id IS NOT NULL AND n > 1) AS filas_repetidas,
  (SELECT count(*) FROM usage_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM usage_records)) AS filas_identicas
