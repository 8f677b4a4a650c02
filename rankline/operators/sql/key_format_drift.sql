, ids AS (
    SELECT list_name, file_id, t_system_id AS raw, regexp_replace(t_system_id, '\.0$', '') AS server_key
    FROM recs WHERE has_system_id AND NOT m_system_id
)
SELECT list_name, server_key, list_sort(list(DISTINCT raw)) AS forms, CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM ids GROUP BY list_name, server_key
HAVING count(DISTINCT raw) > 1
