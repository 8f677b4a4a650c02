SELECT file_id, list_name, file_name, edition, build_year, CAST(count(*) AS BIGINT) AS server_count
FROM cohort k JOIN window_years w USING (list_name, build_year)
GROUP BY ALL
