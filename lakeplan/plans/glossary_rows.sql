WITH models AS (SELECT DISTINCT area_id, pbix_source FROM model_files),
g AS (SELECT area_id, pbix_source, unnest([{'position': 1, 'Elemento': 'HOJA', 'Detalle': 'Contenido de cada hoja del diccionario'}, {'position': 2, 'Elemento': 'TABLAS', 'Detalle': 'Tablas del modelo con su clase'}, {'position': 3, 'Elemento': 'COLUMNAS', 'Detalle': 'Columnas de cada tabla con su tipo de dato declarado'}, {'position': 4, 'Elemento': 'MEDIDAS', 'Detalle': 'Medidas del modelo con su expresion DAX'}, {'position': 5, 'Elemento': 'RELACIONES', 'Detalle': 'Relaciones entre columnas de dos tablas'}, {'position': 6, 'Elemento': '', 'Detalle': ''}, {'position': 7, 'Elemento': 'CAMPO', 'Detalle': 'Significado de los campos de clasificacion'}, {'position': 8, 'Elemento': 'tipo', 'Detalle': 'Clase de la tabla: HECHO, DIMENSION u OTRO'}, {'position': 9, 'Elemento': 'HECHO', 'Detalle': 'Tabla de eventos o metricas del negocio'}, {'position': 10, 'Elemento': 'DIMENSION', 'Detalle': 'Tabla que da contexto a los hechos'}, {'position': 11, 'Elemento': 'OTRO', 'Detalle': 'Tabla que no encaja como hecho ni como dimension'}, {'position': 12, 'Elemento': 'tipo_relacion', 'Detalle': 'Clase de la relacion: negocio o tecnica'}, {'position': 13, 'Elemento': '', 'Detalle': ''}, {'position': 14, 'Elemento': 'NOTA', 'Detalle': 'Hoja generada automaticamente con el diccionario'}]) AS r FROM models)
SELECT area_id, pbix_source, CAST(r.position AS INTEGER) AS position, r.Elemento AS Elemento, r.Detalle AS Detalle FROM g
