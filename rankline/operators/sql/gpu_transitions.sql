, members AS (
    SELECT DISTINCT r.file_id, r.build_year, r.server_key
    FROM recs r JOIN window_years w USING (list_name, build_year) WHERE r.gpu_mention
), pairs AS (
    SELECT list_name, prev_file_id, file_id AS cur_file_id, prev_file_name, file_name AS cur_file_name, edition
    FROM cat WHERE prev_file_id IS NOT NULL
),
prev_side AS (SELECT p.cur_file_id, m.build_year, m.server_key FROM pairs p JOIN members m ON m.file_id = p.prev_file_id),
cur_side AS (SELECT p.cur_file_id, m.build_year, m.server_key FROM pairs p JOIN members m ON m.file_id = p.cur_file_id),
both_sides AS (
    SELECT coalesce(a.cur_file_id, b.cur_file_id) AS cur_file_id, coalesce(a.build_year, b.build_year) AS build_year,
           a.server_key IS NOT NULL AS in_prev, b.server_key IS NOT NULL AS in_cur
    FROM prev_side a FULL OUTER JOIN cur_side b
      ON a.cur_file_id = b.cur_file_id AND a.build_year = b.build_year AND a.server_key = b.server_key
), summed AS (
    SELECT cur_file_id, build_year, sum(in_prev::INT) AS pc, sum(in_cur::INT) AS cc,
           sum((in_cur AND NOT in_prev)::INT) AS ad, sum((in_prev AND NOT in_cur)::INT) AS dr
    FROM both_sides GROUP BY ALL
)
SELECT p.list_name, p.prev_file_id AS previous_file_id, p.cur_file_id AS current_file_id,
       p.prev_file_name AS previous_file_name, p.cur_file_name AS current_file_name, p.edition AS current_edition,
       CAST(s.build_year AS INTEGER) AS build_year, CAST(pc AS BIGINT) AS previous_count, CAST(cc AS BIGINT) AS current_count,
       CAST(ad AS BIGINT) AS added, CAST(dr AS BIGINT) AS dropped, CAST(cc - pc AS BIGINT) AS net_change
FROM summed s JOIN pairs p USING (cur_file_id)
