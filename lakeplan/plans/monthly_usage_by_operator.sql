WITH latest_usage AS (
  SELECT usage_id, fecha, ruta, estacion, tipologia, medio_pago, usos_pagos, usos_total, valor_recaudo, cargado_en, lote FROM (
    SELECT *, row_number() OVER (PARTITION BY usage_id ORDER BY cargado_en DESC) AS rk FROM usage_records) WHERE rk = 1
),
rd AS (SELECT DISTINCT * FROM route_updates),
rl AS (
  SELECT *, lag(struct_pack(nombre_ruta, clase_servicio, concesionario, estado)) OVER w AS prev
  FROM rd WINDOW w AS (PARTITION BY ruta ORDER BY actualizado_en, update_id)
),
kept AS (SELECT * EXCLUDE (prev) FROM rl WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(nombre_ruta, clase_servicio, concesionario, estado)),
scd2 AS (
  SELECT ruta, update_id, nombre_ruta, clase_servicio, concesionario, estado, actualizado_en AS valid_from,
    lead(actualizado_en) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
  FROM kept WINDOW w AS (PARTITION BY ruta ORDER BY actualizado_en, update_id)
),
matched AS (
  SELECT u.*, s.update_id AS v_update_id, s.concesionario AS v_concesionario, s.clase_servicio AS v_clase_servicio, s.estado AS v_estado
  FROM (SELECT *, upper(regexp_replace(ruta, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ruta_norm FROM latest_usage) u
  LEFT JOIN scd2 s ON s.ruta = u.ruta_norm AND s.valid_from <= u.fecha AND (s.valid_to IS NULL OR u.fecha < s.valid_to)
)
SELECT date_trunc('month', fecha)::DATE AS mes, coalesce(v_concesionario, 'SIN_VERSION') AS concesionario, count(*) AS registros,
  sum(usos_pagos)::BIGINT AS usos_pagos, count(DISTINCT ruta_norm) AS rutas
FROM matched GROUP BY ALL
