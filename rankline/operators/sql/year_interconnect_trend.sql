, grouped AS (
    SELECT k.file_id, k.list_name, k.file_name, k.edition, k.build_year,
           CASE WHEN m_interconnect THEN 'Unknown'
                WHEN trim(regexp_replace(lower(t_interconnect), '[^a-z0-9]+', ' ', 'g')) IN ('ethernet', 'gigabit ethernet') THEN 'Ethernet'
                ELSE t_interconnect END AS interconnect_family
    FROM cohort k JOIN window_years w USING (list_name, build_year) WHERE k.has_interconnect
)
, cnt AS (
SELECT file_id, list_name, file_name, edition, CAST(build_year AS INTEGER) AS build_year, interconnect_family,
       CAST(build_year AS VARCHAR) || ' | ' || interconnect_family AS combo_label, CAST(count(*) AS BIGINT) AS server_count
FROM grouped GROUP BY ALL
), top AS (
    SELECT list_name, combo_label FROM (
        SELECT k.list_name, c.combo_label, count(*) AS n
        FROM grouped k JOIN (SELECT DISTINCT file_id, list_name, combo_label, build_year, interconnect_family FROM cnt) c
          ON c.file_id = k.file_id AND c.build_year = k.build_year AND c.interconnect_family = k.interconnect_family
        JOIN cat f ON f.file_id = k.file_id
        WHERE f.seq = f.n_files GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY list_name ORDER BY n DESC, combo_label) <= 20
), present AS (SELECT DISTINCT list_name, combo_label FROM cnt),
editions AS (SELECT DISTINCT file_id, list_name, file_name, edition FROM cnt),
series AS (SELECT * FROM top INTERSECT SELECT * FROM present)
SELECT e.file_id, e.list_name, e.file_name, e.edition, s.combo_label, CAST(coalesce(c.server_count, 0) AS BIGINT) AS server_count
FROM editions e JOIN series s USING (list_name)
LEFT JOIN cnt c ON c.file_id = e.file_id AND c.combo_label = s.combo_label
