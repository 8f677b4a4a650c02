, ordered AS (
    SELECT file_id, record_no, list_name, CASE WHEN has_rank THEN rank_number END AS rank_value
    FROM recs
)
SELECT file_id, record_no, list_name,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY rank_value ASC NULLS LAST, record_no) AS INTEGER) AS position,
       rank_value
FROM ordered
QUALIFY position <= 10
