, ids AS (
    SELECT DISTINCT edition, list_name, file_id, regexp_replace(t_system_id, '\.0$', '') AS sid
    FROM recs WHERE has_system_id AND NOT m_system_id
), sizes AS (SELECT file_id, count(*) AS n FROM ids GROUP BY file_id),
shared AS (
    SELECT a.edition, a.list_name AS list_a, b.list_name AS list_b, a.file_id AS file_a, b.file_id AS file_b, count(*) AS shared
    FROM ids a JOIN ids b ON a.edition = b.edition AND a.sid = b.sid AND a.list_name < b.list_name
    GROUP BY ALL
)
SELECT CAST(s.edition AS INTEGER) AS edition, list_a, list_b, file_a, file_b, CAST(shared AS BIGINT) AS shared,
       CAST(sa.n - shared AS BIGINT) AS a_only, CAST(sb.n - shared AS BIGINT) AS b_only
FROM shared s JOIN sizes sa ON sa.file_id = s.file_a JOIN sizes sb ON sb.file_id = s.file_b
