WITH files AS (
  SELECT area_id, pbix_source, kind, file_name, any_value(text) AS text
  FROM model_files GROUP BY area_id, pbix_source, kind, file_name
),
tables AS (
  SELECT area_id, pbix_source, replace(file_name, '.tmdl', '') AS tabla
  FROM files WHERE kind = 'table' AND ends_with(file_name, '.tmdl')
    AND NOT (starts_with(replace(file_name, '.tmdl', ''), 'LocalDateTable') OR starts_with(replace(file_name, '.tmdl', ''), 'DateTableTemplate'))
)
SELECT area_id, pbix_source, tabla, CASE WHEN tabla = 'Usos' THEN 'HECHO' WHEN tabla = 'UsosGPS' THEN 'HECHO' WHEN tabla = '01 UsosEMV' THEN 'HECHO' WHEN tabla = 'Flota Dia' THEN 'HECHO' WHEN tabla = 'Flota Ruta' THEN 'HECHO' WHEN tabla = '01 FlotaTipologiaCOT' THEN 'HECHO' WHEN tabla = 'Kilometros Ruta' THEN 'HECHO' WHEN tabla = 'Kilometros Dia' THEN 'HECHO' WHEN tabla = '01 kmsEjecutadosCOTTipologia' THEN 'HECHO' WHEN tabla = '01 KmsPSOTipologia_Cot' THEN 'HECHO' WHEN tabla = 'Puntualidad' THEN 'HECHO' WHEN tabla = '01 IETipologiaCOT' THEN 'HECHO' WHEN tabla = 'TablaCalendario' THEN 'DIMENSION' WHEN tabla = 'Rutas' THEN 'DIMENSION' WHEN tabla = 'Tipologia' THEN 'DIMENSION' WHEN tabla = 'Concesionarios' THEN 'DIMENSION' WHEN tabla = 'Estaciones' THEN 'DIMENSION' WHEN tabla = 'ACTCDE' THEN 'DIMENSION' WHEN (contains(lower(tabla), 'uso') OR contains(lower(tabla), 'flota') OR contains(lower(tabla), 'km') OR contains(lower(tabla), 'kilometro') OR contains(lower(tabla), 'puntualidad') OR contains(lower(tabla), 'ie')) THEN 'HECHO' WHEN (contains(lower(tabla), 'ruta') OR contains(lower(tabla), 'calendario') OR contains(lower(tabla), 'fecha') OR contains(lower(tabla), 'tipologia') OR contains(lower(tabla), 'concesionario') OR contains(lower(tabla), 'estacion')) THEN 'DIMENSION' ELSE 'OTRO' END AS tipo FROM tables
