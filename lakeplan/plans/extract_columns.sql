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
)
SELECT area_id, pbix_source, tabla, columna, tipo FROM columns
