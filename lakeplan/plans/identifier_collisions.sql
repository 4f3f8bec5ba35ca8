WITH names AS (
  SELECT DISTINCT area_id, 'tabla' AS nivel, tabla AS raw FROM dict_tables WHERE tabla IS NOT NULL
  UNION SELECT DISTINCT area_id, 'columna', columna FROM dict_columns WHERE columna IS NOT NULL
)
SELECT area_id, nivel, canon, count(*) AS n_raw, list_sort(list(raw)) AS raw_names
FROM (SELECT *, regexp_replace(regexp_replace(lower(raw), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS canon FROM names) GROUP BY area_id, nivel, canon HAVING count(*) >= 2
