, grouped AS (
    SELECT file_id, list_name, file_name, edition,
           CASE WHEN m_interconnect THEN 'Unknown'
                WHEN trim(regexp_replace(lower(t_interconnect), '[^a-z0-9]+', ' ', 'g')) IN ('ethernet', 'gigabit ethernet') THEN 'Ethernet'
                ELSE t_interconnect END AS interconnect_family
    FROM cohort WHERE has_interconnect
)
, cnt AS (
SELECT file_id, list_name, file_name, edition, interconnect_family, CAST(count(*) AS BIGINT) AS server_count
FROM grouped GROUP BY ALL
), editions AS (SELECT DISTINCT file_id, list_name, file_name, edition FROM cnt),
series AS (SELECT DISTINCT c.list_name, c.interconnect_family FROM cnt c JOIN cohort k ON k.list_name = c.list_name AND k.seq = k.n_files AND k.has_interconnect AND (CASE WHEN k.m_interconnect THEN 'Unknown' WHEN trim(regexp_replace(lower(k.t_interconnect), '[^a-z0-9]+', ' ', 'g')) IN ('ethernet', 'gigabit ethernet') THEN 'Ethernet' ELSE k.t_interconnect END) = c.interconnect_family)
SELECT e.file_id, e.list_name, e.file_name, e.edition, s.interconnect_family, CAST(coalesce(c.server_count, 0) AS BIGINT) AS server_count
FROM editions e JOIN series s USING (list_name)
LEFT JOIN cnt c ON c.file_id = e.file_id AND c.interconnect_family = s.interconnect_family
