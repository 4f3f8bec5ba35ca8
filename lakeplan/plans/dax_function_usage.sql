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
calls AS (SELECT area_id, pbix_source, list_transform(regexp_extract_all(dax, '([A-Za-z][A-Za-z0-9._]*) *\(', 1), lambda x: upper(x)) AS fns FROM measures),
per_row AS (SELECT area_id, pbix_source, f AS funcion, len(list_filter(fns, lambda x: x = f)) AS usos FROM (SELECT *, unnest(list_distinct(fns)) AS f FROM calls))
SELECT area_id, funcion, sum(usos)::BIGINT AS n_usos, count(*) AS n_medidas, count(DISTINCT pbix_source) AS n_modelos FROM per_row GROUP BY ALL
