WITH files AS (
  SELECT area_id, pbix_source, kind, file_name, any_value(text) AS text
  FROM model_files GROUP BY area_id, pbix_source, kind, file_name
),
tables AS (
  SELECT area_id, pbix_source, replace(file_name, '.tmdl', '') AS tabla
  FROM files WHERE kind = 'table' AND ends_with(file_name, '.tmdl')
    AND NOT (starts_with(replace(file_name, '.tmdl', ''), 'LocalDateTable') OR starts_with(replace(file_name, '.tmdl', ''), 'DateTableTemplate'))
)
SELECT area_id, pbix_source, tabla FROM tables
