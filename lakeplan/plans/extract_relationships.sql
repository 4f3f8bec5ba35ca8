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
)
SELECT area_id, pbix_source, tabla_origen, columna_origen, tabla_destino, columna_destino FROM edges
