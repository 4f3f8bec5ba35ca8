SELECT area_id, pbix_name, pbix_path, CAST(row_number() OVER (PARTITION BY area_id ORDER BY lower(pbix_name), pbix_name, pbix_path) AS INTEGER) AS position FROM model_listing
