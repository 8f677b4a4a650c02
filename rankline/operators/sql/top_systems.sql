, picked AS (
    SELECT list_name, 'cpu' AS tbl, * EXCLUDE (list_name) FROM recs
    WHERE seq = n_files AND CASE WHEN has_technology
           THEN NOT m_technology AND coalesce(regexp_matches(processor_technology, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b'), false)
           ELSE coalesce(regexp_matches(processor_generation, '(?i)\bAMD\b'), false) END
    UNION ALL
    SELECT list_name, 'accelerator' AS tbl, * EXCLUDE (list_name) FROM recs
    WHERE seq = n_files AND has_accelerator AND acc_vendor = 'AMD'
), ranked AS (
    SELECT *, CASE WHEN has_rank THEN rank_number END AS rv,
           row_number() OVER (PARTITION BY list_name, tbl ORDER BY CASE WHEN has_rank THEN rank_number END ASC NULLS LAST, record_no) AS pos
    FROM picked
)
SELECT list_name, tbl AS "table", CAST(pos AS INTEGER) AS position,
       CASE WHEN rv IS NOT NULL AND rv = floor(rv) THEN CAST(CAST(rv AS BIGINT) AS VARCHAR) ELSE '' END AS rank,
       CASE WHEN has_name AND NOT m_name THEN name ELSE '' END AS name,
       CASE WHEN has_manufacturer AND NOT m_manufacturer THEN manufacturer ELSE '' END AS manufacturer,
       CASE WHEN has_country AND NOT m_country THEN country ELSE '' END AS country,
       coalesce(CAST(build_year AS VARCHAR), '') AS year,
       CASE WHEN has_processor AND NOT m_processor THEN processor ELSE '' END AS processor,
       CASE WHEN has_accelerator AND NOT m_accelerator THEN accelerator ELSE '' END AS accelerator
FROM ranked WHERE pos <= 10
