WITH latest_usage AS (
  SELECT usage_id, fecha, ruta, estacion, tipologia, medio_pago, usos_pagos, usos_total, valor_recaudo, cargado_en, lote FROM (
    SELECT *, row_number() OVER (PARTITION BY usage_id ORDER BY cargado_en DESC) AS rk FROM usage_records) WHERE rk = 1
),
m AS (
  SELECT upper(regexp_replace(ruta, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ruta_norm, CASE WHEN medio_pago IS NULL OR regexp_replace(medio_pago, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'DESCONOCIDO' ELSE upper(regexp_replace(medio_pago, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS medio,
    sum(usos_pagos)::BIGINT AS usos_pagos
  FROM latest_usage WHERE usos_pagos IS NOT NULL GROUP BY ALL
)
SELECT ruta_norm, medio, usos_pagos, CASE WHEN sum(usos_pagos) OVER (PARTITION BY ruta_norm) <> 0 THEN usos_pagos / sum(usos_pagos) OVER (PARTITION BY ruta_norm) END AS participacion FROM m
