, labelled AS (
    SELECT k.file_id, k.list_name, k.file_name, k.edition, k.seq, k.n_files,
           CASE WHEN k.m_country THEN 'Unknown' ELSE k.country END AS country
    FROM cohort k JOIN window_years w USING (list_name, build_year)
), top AS (
    SELECT list_name, country FROM (
        SELECT list_name, country, count(*) AS n FROM labelled WHERE seq = n_files GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY list_name ORDER BY n DESC, country) <= 10
)
SELECT file_id, list_name, file_name, edition, country, CAST(count(*) AS BIGINT) AS server_count
FROM labelled JOIN top USING (list_name, country) GROUP BY ALL
