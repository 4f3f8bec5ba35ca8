WITH wb AS (
  SELECT area_id, pbix_source, max(workbook_stamp) AS ultimo_stamp FROM (
    SELECT area_id, pbix_source, workbook_stamp FROM dict_tables UNION ALL
    SELECT area_id, pbix_source, workbook_stamp FROM dict_columns UNION ALL
    SELECT area_id, pbix_source, workbook_stamp FROM dict_measures UNION ALL
    SELECT area_id, pbix_source, workbook_stamp FROM dict_relationships) GROUP BY ALL
),
m AS (
  SELECT l.area_id, regexp_replace(l.pbix_name, '\.pbix$', '') AS pbix_source, make_timestamp(l.pbix_mtime_ns // 1000) AS modelo_modificado,
    make_timestamp((l.pbix_mtime_ns // 1000000000) * 1000000) AS modificado_s
  FROM model_listing l
),
j AS (
  SELECT m.*, wb.ultimo_stamp, try_strptime(wb.ultimo_stamp, '%Y%m%d_%H%M%S') AS stamp_ts
  FROM m LEFT JOIN wb ON wb.area_id = m.area_id AND wb.pbix_source = m.pbix_source
)
SELECT area_id, pbix_source, ultimo_stamp, modelo_modificado,
  CASE WHEN ultimo_stamp IS NULL THEN 'sin_diccionario' ELSE 'desactualizado' END AS motivo
FROM j WHERE ultimo_stamp IS NULL OR stamp_ts < modificado_s
