SELECT area_id, pbix_source, workbook_stamp, tabla, columna, tipo FROM dict_columns c
WHERE NOT EXISTS (SELECT 1 FROM dict_tables t WHERE t.area_id = c.area_id AND t.pbix_source = c.pbix_source AND t.workbook_stamp = c.workbook_stamp AND t.tabla = c.tabla)
