WITH files AS (
  SELECT area_id, pbix_source, kind, file_name, any_value(text) AS text
  FROM model_files GROUP BY area_id, pbix_source, kind, file_name
),
content AS (
  SELECT area_id, pbix_source, string_agg(sha256(kind || chr(0) || file_name || chr(0) || text), ',' ORDER BY sha256(kind || chr(0) || file_name || chr(0) || text)) AS c
  FROM files GROUP BY ALL
),
g AS (SELECT c, min(pbix_source) AS grupo, count(*) AS n_modelos FROM content GROUP BY c HAVING count(*) >= 2)
SELECT content.area_id, content.pbix_source, g.grupo, g.n_modelos FROM content JOIN g USING (c)
