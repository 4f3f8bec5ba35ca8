WITH wb AS (
  SELECT DISTINCT area_id, pbix_source, workbook_stamp FROM (
    SELECT area_id, pbix_source, workbook_stamp FROM dict_tables UNION ALL
    SELECT area_id, pbix_source, workbook_stamp FROM dict_columns UNION ALL
    SELECT area_id, pbix_source, workbook_stamp FROM dict_measures UNION ALL
    SELECT area_id, pbix_source, workbook_stamp FROM dict_relationships)
),
wb_max AS (SELECT area_id, pbix_source, max(workbook_stamp) AS m FROM wb GROUP BY ALL),
live AS (
  SELECT wb.area_id, wb.pbix_source, wb.workbook_stamp,
    EXISTS (SELECT 1 FROM model_listing l WHERE l.area_id = wb.area_id AND l.pbix_name = wb.pbix_source || '.pbix') AS vigente,
    wb.workbook_stamp = x.m AS ultimo
  FROM wb JOIN wb_max x ON wb.area_id = x.area_id AND wb.pbix_source = x.pbix_source
),
sel AS (SELECT area_id, pbix_source, workbook_stamp FROM live WHERE vigente AND ultimo),
ctab AS (SELECT area_id, pbix_source, nullif(tabla, '') AS tabla, nullif(tipo, '') AS tipo FROM dict_tables d
  WHERE EXISTS (SELECT 1 FROM sel s WHERE s.area_id = d.area_id AND s.pbix_source = d.pbix_source AND s.workbook_stamp = d.workbook_stamp)),
ccol AS (SELECT area_id, pbix_source, nullif(tabla, '') AS tabla, nullif(columna, '') AS columna, nullif(tipo, '') AS tipo, nullif(tipo_tabla, '') AS tipo_tabla FROM dict_columns d
  WHERE EXISTS (SELECT 1 FROM sel s WHERE s.area_id = d.area_id AND s.pbix_source = d.pbix_source AND s.workbook_stamp = d.workbook_stamp)),
crel AS (SELECT area_id, pbix_source, nullif(tabla_origen, '') AS tabla_origen, nullif(columna_origen, '') AS columna_origen,
    nullif(tabla_destino, '') AS tabla_destino, nullif(columna_destino, '') AS columna_destino, nullif(tipo_relacion, '') AS tipo_relacion FROM dict_relationships d
  WHERE EXISTS (SELECT 1 FROM sel s WHERE s.area_id = d.area_id AND s.pbix_source = d.pbix_source AND s.workbook_stamp = d.workbook_stamp)),
ntab AS (SELECT *, regexp_replace(regexp_replace(lower(tabla), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS tabla_canon, upper(regexp_replace(regexp_replace(tipo, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS tipo_canon FROM ctab),
ncol AS (SELECT *, regexp_replace(regexp_replace(lower(tabla), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS tabla_canon, regexp_replace(regexp_replace(lower(columna), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS columna_canon, CASE lower(regexp_replace(regexp_replace(tipo, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) WHEN 'int64' THEN 'bigint' WHEN 'int32' THEN 'int' WHEN 'int16' THEN 'smallint' WHEN 'int8' THEN 'tinyint' WHEN 'double' THEN 'double' WHEN 'decimal' THEN 'decimal(38,10)' WHEN 'currency' THEN 'decimal(18,4)' WHEN 'string' THEN 'string' WHEN 'boolean' THEN 'boolean' WHEN 'datetime' THEN 'timestamp' WHEN 'date' THEN 'date' WHEN 'time' THEN 'time' WHEN 'duration' THEN 'interval' WHEN 'binary' THEN 'binary' WHEN 'text' THEN 'string' WHEN 'whole number' THEN 'bigint' WHEN 'fixed decimal number' THEN 'decimal(38,10)' WHEN 'decimal number' THEN 'double' WHEN 'variant' THEN 'string' WHEN 'true/false' THEN 'boolean' ELSE lower(regexp_replace(regexp_replace(tipo, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS tipo_dato_canon FROM ccol),
nrel AS (SELECT *, regexp_replace(regexp_replace(lower(tabla_origen), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS tabla_origen_canon, regexp_replace(regexp_replace(lower(tabla_destino), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS tabla_destino_canon,
    regexp_replace(regexp_replace(lower(columna_origen), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS columna_origen_canon, regexp_replace(regexp_replace(lower(columna_destino), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS columna_destino_canon,
    lower(regexp_replace(regexp_replace(tipo_relacion, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS tipo_relacion_canon FROM crel),
ent AS (
  SELECT area_id, coalesce(nullif(tabla_canon, ''), tabla) AS entidad,
    CASE WHEN tipo_canon IS NULL OR tipo_canon = '' THEN 'desconocida' WHEN contains(lower(tipo_canon), 'hecho') THEN 'fact'
         WHEN contains(lower(tipo_canon), 'dimension') THEN 'dimension' ELSE 'referencia' END AS entidad_tipo,
    tabla, tabla_canon, tipo_canon, pbix_source
  FROM (SELECT DISTINCT area_id, tabla, tabla_canon, tipo_canon, pbix_source FROM ntab)
),
attr0 AS (
  SELECT area_id, coalesce(nullif(tabla_canon, ''), tabla) AS entidad, coalesce(nullif(columna_canon, ''), columna) AS atributo,
    tipo_dato_canon, tipo, tabla, columna, tabla_canon, columna_canon, pbix_source
  FROM (SELECT DISTINCT area_id, tabla, columna, tipo, tabla_canon, columna_canon, tipo_dato_canon, pbix_source FROM ncol)
),
attr AS (
  SELECT area_id, entidad, atributo, tipo_dato_canon, tipo,
    coalesce(regexp_matches(lower(regexp_replace(atributo, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^(id|codigo|clave)(_|$)|_(id|codigo|clave)$'), false) AS es_clave_candidata,
    tabla, columna, tabla_canon, columna_canon, pbix_source
  FROM attr0
),
rel AS (
  SELECT DISTINCT area_id,
    coalesce(nullif(tabla_origen_canon, ''), tabla_origen) AS entidad_origen, coalesce(nullif(columna_origen_canon, ''), columna_origen) AS atributo_origen,
    coalesce(nullif(tabla_destino_canon, ''), tabla_destino) AS entidad_destino, coalesce(nullif(columna_destino_canon, ''), columna_destino) AS atributo_destino,
    tipo_relacion_canon, tipo_relacion, tabla_origen, columna_origen, tabla_destino, columna_destino, pbix_source
  FROM nrel
),
pk_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, entidad ORDER BY prio, atributo ASC NULLS LAST, pbix_source, tipo_dato_canon ASC NULLS LAST) AS rk
  FROM (SELECT *, CASE WHEN atributo = 'id_' || entidad OR atributo = entidad || '_id' THEN 0 WHEN es_clave_candidata THEN 1 ELSE 3 END AS prio FROM attr)
),
pks AS (
  SELECT area_id, entidad, atributo AS pk_atributo, tipo_dato_canon AS pk_tipo_dato, CASE WHEN prio <= 1 THEN 'alta' ELSE 'media' END AS pk_confianza
  FROM pk_ranked WHERE rk = 1
),
fks AS (
  SELECT DISTINCT r.area_id, r.entidad_origen AS entidad, r.atributo_origen AS fk_atributo, r.entidad_destino AS referencia_entidad,
    p.pk_atributo AS referencia_pk, CASE WHEN p.pk_atributo IS NOT NULL THEN 'alta' ELSE 'media' END AS fk_confianza
  FROM rel r LEFT JOIN pks p ON p.area_id = r.area_id AND p.entidad = r.entidad_destino
),
prof AS (
  SELECT area_id, entidad, count(*) AS n_atributos,
    count(*) FILTER (WHERE coalesce(lower(tipo_dato_canon) IN ('date', 'timestamp', 'datetime'), false) OR coalesce((contains(lower(atributo), 'fecha') OR contains(lower(atributo), 'date') OR contains(lower(atributo), 'periodo') OR contains(lower(atributo), 'mes') OR contains(lower(atributo), 'anio') OR contains(lower(atributo), 'year')), false)) AS n_temporales,
    min(atributo) FILTER (WHERE coalesce(lower(tipo_dato_canon) IN ('date', 'timestamp', 'datetime'), false) OR coalesce((contains(lower(atributo), 'fecha') OR contains(lower(atributo), 'date') OR contains(lower(atributo), 'periodo') OR contains(lower(atributo), 'mes') OR contains(lower(atributo), 'anio') OR contains(lower(atributo), 'year')), false)) AS columna_temporal,
    coalesce(bool_or((contains(lower(atributo), 'vigencia') OR contains(lower(atributo), 'version') OR contains(lower(atributo), 'desde') OR contains(lower(atributo), 'hasta') OR contains(lower(atributo), 'inicio') OR contains(lower(atributo), 'fin'))), false) AS pista_scd2,
    coalesce(bool_or((contains(lower(atributo), 'actualizacion') OR contains(lower(atributo), 'actualizado') OR contains(lower(atributo), 'modificacion') OR contains(lower(atributo), 'estado') OR contains(lower(atributo), 'activo'))), false) AS pista_scd1,
    CASE WHEN count(atributo) = 0 THEN NULL ELSE array_to_string(list_slice(list_sort(list(atributo) FILTER (WHERE atributo IS NOT NULL)), 1, 10), ', ') END AS campos_relevantes
  FROM attr GROUP BY area_id, entidad
),
ent_prof AS (
  SELECT e.*, p.n_atributos, p.n_temporales, p.columna_temporal, p.pista_scd2, p.pista_scd1, p.campos_relevantes,
    CASE WHEN coalesce(p.n_atributos, 0) = 0 THEN 'no_attributes' WHEN coalesce(p.n_temporales, 0) = 0 THEN 'no_temporal'
         WHEN lower(e.entidad_tipo) = 'fact' THEN 'fact' ELSE 'other' END AS pcase,
    CASE WHEN lower(e.entidad_tipo) = 'fact' THEN 'append_only' WHEN coalesce(p.pista_scd2, false) THEN 'scd2'
         WHEN coalesce(p.pista_scd1, false) THEN 'scd1' ELSE 'sin_historizacion' END AS hcase
  FROM ent e LEFT JOIN prof p ON p.area_id = e.area_id AND p.entidad = e.entidad
)
SELECT area_id, entidad, atributo, list_sort(list(DISTINCT tipo_dato_canon)) AS tipos, count(DISTINCT pbix_source) AS n_modelos
FROM attr WHERE atributo IS NOT NULL AND tipo_dato_canon IS NOT NULL
GROUP BY area_id, entidad, atributo HAVING count(DISTINCT tipo_dato_canon) >= 2
