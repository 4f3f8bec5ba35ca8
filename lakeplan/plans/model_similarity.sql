WITH files AS (
  SELECT area_id, pbix_source, kind, file_name, any_value(text) AS text
  FROM model_files GROUP BY area_id, pbix_source, kind, file_name
),
tables AS (
  SELECT area_id, pbix_source, replace(file_name, '.tmdl', '') AS tabla
  FROM files WHERE kind = 'table' AND ends_with(file_name, '.tmdl')
    AND NOT (starts_with(replace(file_name, '.tmdl', ''), 'LocalDateTable') OR starts_with(replace(file_name, '.tmdl', ''), 'DateTableTemplate'))
),
sets AS (SELECT DISTINCT area_id, pbix_source AS m, regexp_replace(regexp_replace(lower(tabla), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS e FROM tables WHERE regexp_replace(regexp_replace(lower(tabla), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') <> ''),
sizes AS (SELECT area_id, m, count(*) AS n FROM sets GROUP BY ALL),
common AS (
  SELECT a.area_id, a.m AS modelo_a, b.m AS modelo_b, count(*) AS comunes
  FROM sets a JOIN sets b ON a.area_id = b.area_id AND a.e = b.e AND a.m < b.m GROUP BY ALL
)
SELECT c.area_id, c.modelo_a, c.modelo_b, c.comunes, c.comunes / (sa.n + sb.n - c.comunes) AS jaccard
FROM common c JOIN sizes sa ON sa.area_id = c.area_id AND sa.m = c.modelo_a JOIN sizes sb ON sb.area_id = c.area_id AND sb.m = c.modelo_b
WHERE c.comunes / (sa.n + sb.n - c.comunes) >= 0.5
