, members AS (
    SELECT DISTINCT k.file_id, k.build_year, k.server_key
    FROM cohort k JOIN window_years w USING (list_name, build_year)
), pairs AS (
    SELECT list_name, prev_file_id, file_id AS cur_file_id, prev_file_name, file_name AS cur_file_name, edition
    FROM cat WHERE prev_file_id IS NOT NULL
), sides AS (
    SELECT p.*, y.build_year,
           (SELECT count(*) FROM members m WHERE m.file_id = p.prev_file_id AND m.build_year = y.build_year) AS pc,
           (SELECT count(*) FROM members m WHERE m.file_id = p.cur_file_id AND m.build_year = y.build_year) AS cc,
           (SELECT count(*) FROM members m WHERE m.file_id = p.cur_file_id AND m.build_year = y.build_year
              AND m.server_key NOT IN (SELECT server_key FROM members q WHERE q.file_id = p.prev_file_id AND q.build_year = y.build_year)) AS ad,
           (SELECT count(*) FROM members m WHERE m.file_id = p.prev_file_id AND m.build_year = y.build_year
              AND m.server_key NOT IN (SELECT server_key FROM members q WHERE q.file_id = p.cur_file_id AND q.build_year = y.build_year)) AS dr
    FROM pairs p JOIN window_years y USING (list_name)
)
SELECT list_name, prev_file_id AS previous_file_id, cur_file_id AS current_file_id,
       prev_file_name AS previous_file_name, cur_file_name AS current_file_name, edition AS current_edition,
       CAST(build_year AS INTEGER) AS build_year, CAST(pc AS BIGINT) AS previous_count, CAST(cc AS BIGINT) AS current_count,
       CAST(ad AS BIGINT) AS added, CAST(dr AS BIGINT) AS dropped, CAST(cc - pc AS BIGINT) AS net_change
FROM sides WHERE pc > 0 OR cc > 0
