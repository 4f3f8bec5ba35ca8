WITH models AS (
  SELECT area_id, left(pbix_name, length(pbix_name) - 5) AS pbix_source, pbix_name, pbix_path, pbix_size, pbix_mtime_ns
  FROM model_listing WHERE ends_with(pbix_name, '.pbix')
)
SELECT * FROM models
