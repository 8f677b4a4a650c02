, counted AS (
    SELECT file_id, list_name, file_name, edition, build_year, count(*) AS n
    FROM cohort k JOIN window_years w USING (list_name, build_year) GROUP BY ALL
), editions AS (SELECT DISTINCT file_id, list_name, file_name, edition FROM counted),
series AS (SELECT DISTINCT list_name, build_year FROM counted)
SELECT e.file_id, e.list_name, e.file_name, e.edition, CAST(s.build_year AS INTEGER) AS build_year,
       CAST(coalesce(c.n, 0) AS BIGINT) AS server_count
FROM editions e JOIN series s USING (list_name)
LEFT JOIN counted c ON c.file_id = e.file_id AND c.build_year = s.build_year
