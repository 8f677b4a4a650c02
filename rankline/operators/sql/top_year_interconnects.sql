, grouped AS (
    SELECT k.list_name, k.build_year,
           CASE WHEN m_interconnect THEN 'Unknown'
                WHEN trim(regexp_replace(lower(t_interconnect), '[^a-z0-9]+', ' ', 'g')) IN ('ethernet', 'gigabit ethernet') THEN 'Ethernet'
                ELSE t_interconnect END AS interconnect_family
    FROM cohort k JOIN window_years w USING (list_name, build_year) WHERE k.has_interconnect AND k.seq = k.n_files
), counted AS (
    SELECT list_name, build_year, interconnect_family,
           CAST(build_year AS VARCHAR) || ' | ' || interconnect_family AS combo_label, count(*) AS n
    FROM grouped GROUP BY ALL
)
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY n DESC, combo_label) AS INTEGER) AS position,
       CAST(build_year AS INTEGER) AS build_year, interconnect_family, combo_label, CAST(n AS BIGINT) AS server_count
FROM counted QUALIFY position <= 20
