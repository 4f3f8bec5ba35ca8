WITH rd AS (SELECT DISTINCT * FROM route_updates),
rl AS (
  SELECT *, lag(struct_pack(nombre_ruta, clase_servicio, concesionario, estado)) OVER w AS prev
  FROM rd WINDOW w AS (PARTITION BY ruta ORDER BY actualizado_en, update_id)
),
kept AS (SELECT * EXCLUDE (prev) FROM rl WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(nombre_ruta, clase_servicio, concesionario, estado)),
scd2 AS (
  SELECT ruta, update_id, nombre_ruta, clase_servicio, concesionario, estado, actualizado_en AS valid_from,
    lead(actualizado_en) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
  FROM kept WINDOW w AS (PARTITION BY ruta ORDER BY actualizado_en, update_id)
)
SELECT * FROM scd2
