SELECT tipo, CASE lower(regexp_replace(regexp_replace(tipo, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) WHEN 'int64' THEN 'bigint' WHEN 'int32' THEN 'int' WHEN 'int16' THEN 'smallint' WHEN 'int8' THEN 'tinyint' WHEN 'double' THEN 'double' WHEN 'decimal' THEN 'decimal(38,10)' WHEN 'currency' THEN 'decimal(18,4)' WHEN 'string' THEN 'string' WHEN 'boolean' THEN 'boolean' WHEN 'datetime' THEN 'timestamp' WHEN 'date' THEN 'date' WHEN 'time' THEN 'time' WHEN 'duration' THEN 'interval' WHEN 'binary' THEN 'binary' WHEN 'text' THEN 'string' WHEN 'whole number' THEN 'bigint' WHEN 'fixed decimal number' THEN 'decimal(38,10)' WHEN 'decimal number' THEN 'double' WHEN 'variant' THEN 'string' WHEN 'true/false' THEN 'boolean' ELSE lower(regexp_replace(regexp_replace(tipo, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS tipo_dato_canon, count(*) AS filas, count(DISTINCT (area_id, pbix_source)) AS modelos, coalesce(lower(regexp_replace(regexp_replace(tipo, '[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('int64', 'int32', 'int16', 'int8', 'double', 'decimal', 'currency', 'string', 'boolean', 'datetime', 'date', 'time', 'duration', 'binary', 'text', 'whole number', 'fixed decimal number', 'decimal number', 'variant', 'true/false'), false) AS conocido
FROM dict_columns GROUP BY tipo
