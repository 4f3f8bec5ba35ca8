SELECT ruta, update_id, nombre_ruta, clase_servicio, concesionario, estado, vigencia_desde, actualizado_en FROM (
  SELECT *, row_number() OVER (PARTITION BY ruta ORDER BY actualizado_en DESC, update_id DESC) AS rk FROM (SELECT DISTINCT * FROM route_updates)) WHERE rk = 1
