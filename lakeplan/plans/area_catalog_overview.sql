WITH files AS (
  SELECT area_id, pbix_source, kind, file_name, any_value(text) AS text
  FROM model_files GROUP BY area_id, pbix_source, kind, file_name
),
split AS (
  SELECT area_id, pbix_source, kind, file_name,
         CASE WHEN text = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS parts
  FROM files
),
lines AS (
  SELECT area_id, pbix_source, kind, file_name, CAST(i AS INTEGER) AS line_no, regexp_replace(parts[i], '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line
  FROM (SELECT *, generate_subscripts(parts, 1) AS i FROM split)
),
tables AS (
  SELECT area_id, pbix_source, replace(file_name, '.tmdl', '') AS tabla
  FROM files WHERE kind = 'table' AND ends_with(file_name, '.tmdl')
    AND NOT (starts_with(replace(file_name, '.tmdl', ''), 'LocalDateTable') OR starts_with(replace(file_name, '.tmdl', ''), 'DateTableTemplate'))
),
col_markers AS (
  SELECT area_id, pbix_source, kind, file_name, replace(file_name, '.tmdl', '') AS tabla, line_no,
         starts_with(line, 'column ') AS is_header,
         CASE WHEN starts_with(line, 'column ') THEN regexp_replace(replace(line, 'column ', ''), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS name,
         CASE WHEN NOT starts_with(line, 'column ') THEN regexp_replace(coalesce(string_split(line, 'dataType:')[2], ''), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS tipo
  FROM lines
  WHERE kind = 'table' AND ends_with(file_name, '.tmdl')
    AND NOT (starts_with(replace(file_name, '.tmdl', ''), 'LocalDateTable') OR starts_with(replace(file_name, '.tmdl', ''), 'DateTableTemplate'))
    AND (starts_with(line, 'column ') OR contains(line, 'dataType:'))
),
col_paired AS (
  SELECT *, lag(is_header) OVER w AS prev_header, lag(name) OVER w AS prev_name
  FROM col_markers WINDOW w AS (PARTITION BY area_id, pbix_source, kind, file_name ORDER BY line_no)
),
columns AS (
  SELECT area_id, pbix_source, tabla, prev_name AS columna, tipo FROM col_paired
  WHERE NOT is_header AND coalesce(prev_header, false) AND prev_name <> ''
),
m_lines AS (
  SELECT area_id, pbix_source, kind, file_name, line_no, line,
         starts_with(line, 'measure ') AS is_header,
         NOT starts_with(line, 'measure ') AND contains(line, 'expression:') AS is_expression,
         sum(CASE WHEN starts_with(line, 'measure ') THEN 1 ELSE 0 END) OVER (PARTITION BY area_id, pbix_source, kind, file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
  FROM lines WHERE kind = 'table' AND ends_with(file_name, '.tmdl')
),
m_marked AS (
  SELECT *,
    min(CASE WHEN NOT is_header AND NOT is_expression AND ends_with(line, ')') THEN line_no END) OVER b AS close_no,
    max(CASE WHEN is_header THEN regexp_replace(replace(line, 'measure ', ''), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END) OVER b AS medida
  FROM m_lines WHERE block > 0
  WINDOW b AS (PARTITION BY area_id, pbix_source, kind, file_name, block)
),
m_blocks AS (
  SELECT area_id, pbix_source, file_name, block, medida,
    string_agg(CASE WHEN is_expression THEN regexp_replace(coalesce(string_split(line, 'expression:')[2], ''), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE line END, ' ' ORDER BY line_no) AS raw_dax
  FROM m_marked WHERE close_no IS NOT NULL AND NOT is_header AND line_no <= close_no
  GROUP BY area_id, pbix_source, file_name, block, medida
),
measures AS (
  SELECT area_id, pbix_source, replace(file_name, '.tmdl', '') AS tabla, medida,
    regexp_replace(regexp_replace(regexp_replace(raw_dax, '(?s)(changedProperty|annotation|column |formatString|dataType).*$', ''), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^(=|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}])+', '') AS dax
  FROM m_blocks
),
r_markers AS (
  SELECT area_id, pbix_source, kind, file_name, line_no, starts_with(line, 'fromColumn:') AS is_from,
    CASE WHEN starts_with(line, 'fromColumn:') THEN regexp_replace(substr(line, 12), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE regexp_replace(substr(line, 10), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS ref
  FROM lines WHERE kind = 'relationships' AND (starts_with(line, 'fromColumn:') OR starts_with(line, 'toColumn:'))
),
r_paired AS (
  SELECT *, lag(is_from) OVER w AS prev_from, lag(ref) OVER w AS prev_ref
  FROM r_markers WINDOW w AS (PARTITION BY area_id, pbix_source, kind, file_name ORDER BY line_no)
),
r_refs AS (
  SELECT area_id, pbix_source, prev_ref AS o, ref AS d FROM r_paired
  WHERE NOT is_from AND coalesce(prev_from, false) AND prev_ref <> ''
),
edges AS (
  SELECT area_id, pbix_source, CASE WHEN regexp_matches(o, '(?s)^([^\[]*)\[(.*)\]$') THEN regexp_replace(regexp_replace(regexp_replace(regexp_extract(o, '(?s)^([^\[]*)\[(.*)\]$', 1), '\.+$', ''), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?s)^''(.*)''$', '\1') WHEN NOT contains(o, '.') THEN o ELSE regexp_replace(regexp_replace(regexp_extract(o, '(?s)^(.*)\.([^.]*)$', 1), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?s)^''(.*)''$', '\1') END AS tabla_origen, CASE WHEN regexp_matches(o, '(?s)^([^\[]*)\[(.*)\]$') THEN regexp_replace(regexp_replace(regexp_extract(o, '(?s)^([^\[]*)\[(.*)\]$', 2), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?s)^''(.*)''$', '\1') WHEN NOT contains(o, '.') THEN '' ELSE regexp_replace(regexp_replace(regexp_extract(o, '(?s)^(.*)\.([^.]*)$', 2), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?s)^''(.*)''$', '\1') END AS columna_origen,
         CASE WHEN regexp_matches(d, '(?s)^([^\[]*)\[(.*)\]$') THEN regexp_replace(regexp_replace(regexp_replace(regexp_extract(d, '(?s)^([^\[]*)\[(.*)\]$', 1), '\.+$', ''), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?s)^''(.*)''$', '\1') WHEN NOT contains(d, '.') THEN d ELSE regexp_replace(regexp_replace(regexp_extract(d, '(?s)^(.*)\.([^.]*)$', 1), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?s)^''(.*)''$', '\1') END AS tabla_destino, CASE WHEN regexp_matches(d, '(?s)^([^\[]*)\[(.*)\]$') THEN regexp_replace(regexp_replace(regexp_extract(d, '(?s)^([^\[]*)\[(.*)\]$', 2), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?s)^''(.*)''$', '\1') WHEN NOT contains(d, '.') THEN '' ELSE regexp_replace(regexp_replace(regexp_extract(d, '(?s)^(.*)\.([^.]*)$', 2), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(?s)^''(.*)''$', '\1') END AS columna_destino
  FROM r_refs
),
ctables AS (SELECT area_id, pbix_source, tabla, CASE WHEN tabla = 'Usos' THEN 'HECHO' WHEN tabla = 'UsosGPS' THEN 'HECHO' WHEN tabla = '01 UsosEMV' THEN 'HECHO' WHEN tabla = 'Flota Dia' THEN 'HECHO' WHEN tabla = 'Flota Ruta' THEN 'HECHO' WHEN tabla = '01 FlotaTipologiaCOT' THEN 'HECHO' WHEN tabla = 'Kilometros Ruta' THEN 'HECHO' WHEN tabla = 'Kilometros Dia' THEN 'HECHO' WHEN tabla = '01 kmsEjecutadosCOTTipologia' THEN 'HECHO' WHEN tabla = '01 KmsPSOTipologia_Cot' THEN 'HECHO' WHEN tabla = 'Puntualidad' THEN 'HECHO' WHEN tabla = '01 IETipologiaCOT' THEN 'HECHO' WHEN tabla = 'TablaCalendario' THEN 'DIMENSION' WHEN tabla = 'Rutas' THEN 'DIMENSION' WHEN tabla = 'Tipologia' THEN 'DIMENSION' WHEN tabla = 'Concesionarios' THEN 'DIMENSION' WHEN tabla = 'Estaciones' THEN 'DIMENSION' WHEN tabla = 'ACTCDE' THEN 'DIMENSION' WHEN (contains(lower(tabla), 'uso') OR contains(lower(tabla), 'flota') OR contains(lower(tabla), 'km') OR contains(lower(tabla), 'kilometro') OR contains(lower(tabla), 'puntualidad') OR contains(lower(tabla), 'ie')) THEN 'HECHO' WHEN (contains(lower(tabla), 'ruta') OR contains(lower(tabla), 'calendario') OR contains(lower(tabla), 'fecha') OR contains(lower(tabla), 'tipologia') OR contains(lower(tabla), 'concesionario') OR contains(lower(tabla), 'estacion')) THEN 'DIMENSION' ELSE 'OTRO' END AS tipo FROM tables),
cedges AS (
  SELECT *, CASE WHEN contains(tabla_origen, 'LocalDateTable') OR contains(tabla_destino, 'LocalDateTable') THEN 'tecnica' ELSE 'negocio' END AS tipo_relacion
  FROM edges
),
areas AS (SELECT area_id FROM model_listing UNION SELECT area_id FROM model_files),
l AS (SELECT area_id, count(*) n FROM model_listing GROUP BY ALL),
m AS (SELECT area_id, count(DISTINCT pbix_source) n FROM model_files GROUP BY ALL),
t AS (SELECT area_id, count(*) n FROM tables GROUP BY ALL),
c AS (SELECT area_id, count(*) n FROM columns GROUP BY ALL),
me AS (SELECT area_id, count(*) n FROM measures GROUP BY ALL),
r AS (SELECT area_id, count(*) n FROM edges GROUP BY ALL)
SELECT a.area_id, coalesce(l.n, 0) AS modelos_listados, coalesce(m.n, 0) AS modelos_con_archivos, coalesce(t.n, 0) AS tablas,
  coalesce(c.n, 0) AS columnas, coalesce(me.n, 0) AS medidas, coalesce(r.n, 0) AS relaciones
FROM areas a LEFT JOIN l USING (area_id) LEFT JOIN m USING (area_id) LEFT JOIN t USING (area_id)
  LEFT JOIN c USING (area_id) LEFT JOIN me USING (area_id) LEFT JOIN r USING (area_id)
