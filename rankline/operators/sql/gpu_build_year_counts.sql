, kept AS (
    SELECT r.* FROM recs r JOIN window_years w USING (list_name, build_year)
    WHERE r.gpu_mention
    QUALIFY row_number() OVER (PARTITION BY file_id, server_key ORDER BY record_no) = 1
)
SELECT file_id, list_name, file_name, edition, build_year, CAST(count(*) AS BIGINT) AS server_count
FROM kept GROUP BY ALL
