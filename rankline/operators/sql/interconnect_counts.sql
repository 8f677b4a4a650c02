, grouped AS (
    SELECT file_id, list_name, file_name, edition,
           CASE WHEN m_interconnect THEN 'Unknown'
                WHEN trim(regexp_replace(lower(t_interconnect), '[^a-z0-9]+', ' ', 'g')) IN ('ethernet', 'gigabit ethernet') THEN 'Ethernet'
                ELSE t_interconnect END AS interconnect_family
    FROM cohort WHERE has_interconnect
)
SELECT file_id, list_name, file_name, edition, interconnect_family, CAST(count(*) AS BIGINT) AS server_count
FROM grouped GROUP BY ALL
