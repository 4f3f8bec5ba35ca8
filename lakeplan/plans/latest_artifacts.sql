WITH latest AS (
  SELECT area_id, kind, run_id, path, size, mtime_ns FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, kind ORDER BY mtime_ns DESC, path ASC, run_id ASC, size ASC) AS rk FROM artifacts
    WHERE kind IN ('consolidado', 'normalizado', 'entidades', 'claves', 'particionado', 'historizacion', 'bronze_xlsx', 'bronze_csv')
  ) WHERE rk = 1
)
SELECT * FROM latest
