WITH models AS (
  SELECT area_id, left(pbix_name, length(pbix_name) - 5) AS pbix_source, pbix_name, pbix_path, pbix_size, pbix_mtime_ns
  FROM model_listing WHERE ends_with(pbix_name, '.pbix')
),
folder AS (
  SELECT area_id, pbix_source, location_rank AS chosen_rank, version_mtime_ns, folder_mtime_ns FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, pbix_source ORDER BY location_rank, version_mtime_ns, folder_mtime_ns) AS rk
    FROM extract_folders WHERE has_tables_dir) WHERE rk = 1
),
st AS (SELECT *, extracted_at = max(extracted_at) OVER (PARTITION BY area_id, pbix_name) AS is_latest FROM extract_state),
judged AS (
  SELECT m.area_id, m.pbix_source, m.pbix_name, m.pbix_mtime_ns,
    count(s.pbix_name) AS n_state,
    coalesce(bool_or(coalesce(s.is_latest AND lower(s.pbix_path) = lower(m.pbix_path) AND s.pbix_size = m.pbix_size AND s.pbix_mtime_ns = m.pbix_mtime_ns, false)), false) AS matches
  FROM models m LEFT JOIN st s ON s.area_id = m.area_id AND s.pbix_name = m.pbix_name
  GROUP BY m.area_id, m.pbix_source, m.pbix_name, m.pbix_mtime_ns
),
changes AS (
  SELECT j.area_id, j.pbix_source, CAST(f.chosen_rank AS INTEGER) AS chosen_rank,
    CASE WHEN f.chosen_rank IS NULL THEN 'stale' WHEN j.matches THEN 'reuse'
         WHEN j.n_state = 0 AND coalesce(f.version_mtime_ns, f.folder_mtime_ns) >= j.pbix_mtime_ns THEN 'reuse_backfill' ELSE 'stale' END AS action
  FROM judged j LEFT JOIN folder f ON f.area_id = j.area_id AND f.pbix_source = j.pbix_source
)
SELECT area_id, pbix_source, chosen_rank, action FROM changes
