, grouped AS (
    SELECT k.file_id, k.list_name, k.file_name, k.edition, k.build_year,
           CASE WHEN m_interconnect THEN 'Unknown'
                WHEN trim(regexp_replace(lower(t_interconnect), '[^a-z0-9]+', ' ', 'g')) IN ('ethernet', 'gigabit ethernet') THEN 'Ethernet'
                ELSE t_interconnect END AS interconnect_family
    FROM cohort k JOIN window_years w USING (list_name, build_year) WHERE k.has_interconnect
)
SELECT file_id, list_name, file_name, edition, CAST(build_year AS INTEGER) AS build_year, interconnect_family,
       CAST(build_year AS VARCHAR) || ' | ' || interconnect_family AS combo_label, CAST(count(*) AS BIGINT) AS server_count
FROM grouped GROUP BY ALL
