WITH d AS (SELECT upper(regexp_replace(ruta, '^[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ruta_norm, (epoch_us(cargado_en) - epoch_us(fecha)) // 1000000 AS retraso, lote FROM usage_records)
SELECT ruta_norm, count(*) AS registros, count(*) FILTER (WHERE retraso > 172800) AS tardios,
  count(*) FILTER (WHERE retraso > 172800) / count(*) AS pct_tardios, max(retraso)::BIGINT AS max_retraso_segundos, count(DISTINCT lote) AS lotes
FROM d GROUP BY ruta_norm
