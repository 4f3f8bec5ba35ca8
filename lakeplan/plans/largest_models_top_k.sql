WITH files AS (
  SELECT area_id, pbix_source, kind, file_name, any_value(text) AS text
  FROM model_files GROUP BY area_id, pbix_source, kind, file_name
),
sizes AS (SELECT area_id, pbix_source, sum(size)::BIGINT AS bytes, count(*) AS archivos FROM (
  SELECT area_id, pbix_source, kind, file_name, any_value(size) AS size FROM model_files GROUP BY ALL) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY bytes DESC, pbix_source ASC) AS rango FROM sizes)
SELECT area_id, CAST(rango AS INTEGER) AS rango, pbix_source, bytes, archivos FROM ranked WHERE rango <= 10
