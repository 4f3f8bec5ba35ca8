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
)
SELECT area_id, pbix_source, kind, file_name, line_no, line FROM lines
