WITH stamps AS (SELECT DISTINCT area_id, pbix_source, workbook_stamp FROM dict_columns),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area_id, pbix_source ORDER BY workbook_stamp DESC) AS rk FROM stamps),
pairs AS (SELECT area_id, pbix_source FROM ranked GROUP BY ALL HAVING max(rk) >= 2),
v AS (SELECT r.* FROM ranked r JOIN pairs p USING (area_id, pbix_source) WHERE rk <= 2),
counted AS (
  SELECT d.area_id, d.pbix_source, d.tabla, d.columna, d.tipo, count(*) FILTER (WHERE v.rk = 1) AS nuevo, count(*) FILTER (WHERE v.rk = 2) AS viejo
  FROM dict_columns d JOIN v USING (area_id, pbix_source, workbook_stamp) GROUP BY d.area_id, d.pbix_source, d.tabla, d.columna, d.tipo
)
SELECT area_id, pbix_source, CASE WHEN nuevo > viejo THEN 'agregada' ELSE 'eliminada' END AS cambio, tabla, columna, tipo, abs(nuevo - viejo)::BIGINT AS veces
FROM counted WHERE nuevo <> viejo
