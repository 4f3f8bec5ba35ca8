SELECT 'DATOS' AS area_id, 'lakehouse' AS pbix_source, table_name AS tabla, column_name AS columna,
  CASE data_type WHEN 'BIGINT' THEN 'int64' WHEN 'INTEGER' THEN 'int32' WHEN 'SMALLINT' THEN 'int16' WHEN 'TINYINT' THEN 'int8'
    WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'TIMESTAMP' THEN 'dateTime' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'dateTime' WHEN 'DATE' THEN 'date' WHEN 'BLOB' THEN 'binary'
    WHEN 'INTERVAL' THEN 'duration' ELSE CASE WHEN starts_with(data_type, 'DECIMAL') THEN 'decimal' ELSE lower(data_type) END END AS tipo,
  CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns WHERE table_name IN ('usage_records', 'route_updates')
