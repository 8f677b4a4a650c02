, held AS (
    SELECT DISTINCT list_name, server_key, seq, edition FROM firsts
), islands AS (
    SELECT *, seq - row_number() OVER (PARTITION BY list_name, server_key ORDER BY seq) AS island FROM held
)
SELECT list_name, server_key, CAST(min(seq) AS INTEGER) AS first_seq, CAST(max(seq) AS INTEGER) AS last_seq,
       CAST(arg_min(edition, seq) AS INTEGER) AS first_edition, CAST(arg_max(edition, seq) AS INTEGER) AS last_edition,
       CAST(count(*) AS INTEGER) AS files
FROM islands GROUP BY list_name, server_key, island
