, sizes AS (
    SELECT c.file_id, c.list_name, c.file_name, c.edition, c.seq,
           (SELECT count(*) FROM cohort k WHERE k.file_id = c.file_id) AS n
    FROM cat c
), paired AS (
    SELECT *, lag(n) OVER (PARTITION BY list_name ORDER BY seq) AS prev FROM sizes
)
SELECT file_id, list_name, file_name, edition, CAST(n AS BIGINT) AS amd_server_count,
       CAST(prev AS BIGINT) AS previous_count,
       CASE WHEN prev IS NULL THEN NULL
            WHEN prev = 0 AND n = 0 THEN NULL
            WHEN prev = 0 THEN 'new'
            WHEN (n - prev) / prev * 100.0 > 0 THEN '+' || CAST(CAST(round_even(abs((n - prev) / prev * 100.0), 0) AS BIGINT) AS VARCHAR) || '%'
            WHEN (n - prev) / prev * 100.0 < 0 THEN '-' || CAST(CAST(round_even(abs((n - prev) / prev * 100.0), 0) AS BIGINT) AS VARCHAR) || '%'
            ELSE '0%' END AS growth,
       CASE WHEN prev IS NOT NULL AND prev <> 0 THEN (n - prev) / prev * 100.0 END AS growth_pct
FROM paired
