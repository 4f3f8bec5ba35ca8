WITH latest_usage AS (
  SELECT usage_id, fecha, ruta, estacion, tipologia, medio_pago, usos_pagos, usos_total, valor_recaudo, cargado_en, lote FROM (
    SELECT *, row_number() OVER (PARTITION BY usage_id ORDER BY cargado_en DESC) AS rk FROM usage_records) WHERE rk = 1
),
daily AS (
  SELECT CAST(fecha AS DATE) AS dia, upper(regexp_replace(ruta, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ruta_norm, count(*) AS registros, sum(usos_pagos)::BIGINT AS usos_pagos,
    sum(usos_total)::BIGINT AS usos_total, sum(valor_recaudo) AS recaudo
  FROM latest_usage GROUP BY ALL
),
d AS (SELECT ruta_norm, dia, usos_pagos FROM daily WHERE usos_pagos IS NOT NULL),
med AS (SELECT ruta_norm, count(*) AS n, quantile_cont(usos_pagos::DOUBLE, 0.5) AS mediana FROM d GROUP BY ruta_norm HAVING count(*) >= 28),
dm AS (SELECT d.*, med.mediana FROM d JOIN med USING (ruta_norm)),
mad AS (SELECT ruta_norm, quantile_cont(abs(usos_pagos - mediana), 0.5) AS mad FROM dm GROUP BY ruta_norm),
s AS (SELECT dm.*, mad.mad, (usos_pagos - mediana) / mad.mad AS puntaje FROM dm JOIN mad USING (ruta_norm))
SELECT ruta_norm, dia, usos_pagos, mediana, mad, puntaje FROM s WHERE mad > 0 AND abs(puntaje) > 5
