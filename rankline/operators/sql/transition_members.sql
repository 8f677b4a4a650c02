, members AS (
    SELECT DISTINCT k.file_id, k.build_year, k.server_key
    FROM cohort k JOIN window_years w USING (list_name, build_year)
), pairs AS (SELECT list_name, prev_file_id, file_id AS cur_file_id FROM cat WHERE prev_file_id IS NOT NULL),
prev_side AS (SELECT p.*, m.build_year, m.server_key FROM pairs p JOIN members m ON m.file_id = p.prev_file_id),
cur_side AS (SELECT p.*, m.build_year, m.server_key FROM pairs p JOIN members m ON m.file_id = p.cur_file_id)
SELECT coalesce(a.list_name, b.list_name) AS list_name, coalesce(a.prev_file_id, b.prev_file_id) AS previous_file_id,
       coalesce(a.cur_file_id, b.cur_file_id) AS current_file_id,
       CAST(coalesce(a.build_year, b.build_year) AS INTEGER) AS build_year,
       coalesce(a.server_key, b.server_key) AS server_key,
       CASE WHEN a.server_key IS NULL THEN 'added' WHEN b.server_key IS NULL THEN 'dropped' ELSE 'kept' END AS status
FROM prev_side a FULL OUTER JOIN cur_side b
  ON a.cur_file_id = b.cur_file_id AND a.build_year = b.build_year AND a.server_key = b.server_key
