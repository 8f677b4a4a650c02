, grouped AS (
    SELECT list_name,
           CASE WHEN m_interconnect THEN 'Unknown'
                WHEN trim(regexp_replace(lower(t_interconnect), '[^a-z0-9]+', ' ', 'g')) IN ('ethernet', 'gigabit ethernet') THEN 'Ethernet'
                ELSE t_interconnect END AS interconnect_family
    FROM cohort WHERE has_interconnect AND seq = n_files
), counted AS (SELECT list_name, interconnect_family, count(*) AS n FROM grouped GROUP BY ALL)
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY n DESC, interconnect_family) AS INTEGER) AS position,
       interconnect_family, CAST(n AS BIGINT) AS server_count
FROM counted
