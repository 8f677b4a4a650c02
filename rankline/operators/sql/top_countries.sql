, latest AS (
    SELECT k.list_name, CASE WHEN k.m_country THEN 'Unknown' ELSE k.country END AS country
    FROM cohort k JOIN window_years w USING (list_name, build_year) WHERE k.seq = k.n_files
), counted AS (SELECT list_name, country, count(*) AS n FROM latest GROUP BY ALL)
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY n DESC, country) AS INTEGER) AS position,
       country, CAST(n AS BIGINT) AS server_count
FROM counted QUALIFY position <= 10
