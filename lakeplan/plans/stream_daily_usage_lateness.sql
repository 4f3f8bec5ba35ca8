WITH acc AS (
  SELECT * FROM usage_records WHERE (epoch_us(cargado_en) - epoch_us(fecha)) // 1000000 <= 7 * 86400
),
lat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY usage_id ORDER BY cargado_en DESC) AS rk FROM acc) WHERE rk = 1)
SELECT CAST(fecha AS DATE) AS dia, upper(regexp_replace(ruta, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ruta_norm, count(*) AS registros, sum(usos_pagos)::BIGINT AS usos_pagos
FROM lat GROUP BY ALL
