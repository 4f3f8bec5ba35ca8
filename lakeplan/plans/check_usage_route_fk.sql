WITH p AS (SELECT DISTINCT ruta FROM route_updates),
c AS (SELECT u.ruta, EXISTS (SELECT 1 FROM p WHERE p.ruta = u.ruta) AS has_parent FROM usage_records u)
SELECT count(*) AS filas, count(*) FILTER (WHERE ruta IS NULL) AS nulos,
  count(*) FILTER (WHERE ruta IS NOT NULL AND NOT has_parent) AS huerfanas,
  count(DISTINCT ruta) FILTER (WHERE ruta IS NOT NULL AND NOT has_parent) AS claves_huerfanas
FROM c
