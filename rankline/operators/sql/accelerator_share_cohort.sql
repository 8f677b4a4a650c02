, counted AS (
    SELECT c.file_id, c.list_name, c.file_name, c.edition, c.seq, v.vendor, v.pos,
           (SELECT count(*) FROM cohort k WHERE k.file_id = c.file_id AND c.has_accelerator AND k.acc_vendor = v.vendor) AS n
    FROM cat c CROSS JOIN (SELECT * FROM (VALUES ('NVIDIA', 1), ('AMD', 2), ('Intel', 3), ('other', 4)) t(vendor, pos)) v
), framed AS (
    SELECT *, sum(n) OVER (PARTITION BY file_id) AS t,
           coalesce(sum(n) OVER (PARTITION BY file_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
           lag(n) OVER (PARTITION BY list_name, vendor ORDER BY seq) AS prev
    FROM counted
)
SELECT file_id, list_name, file_name, edition, vendor, CAST(n AS BIGINT) AS server_count, CAST(t AS BIGINT) AS total,
       CASE WHEN n = 0 OR t = 0 THEN '0%' ELSE CAST(CAST(round_even(n / t * 100.0, 0) AS BIGINT) AS VARCHAR) || '%' END AS share,
       CASE WHEN n = 0 OR t = 0 THEN 0.0 ELSE round_even(n / t * 100.0, 0) END AS share_pct,
       CAST(off AS BIGINT) AS "offset",
       CASE WHEN prev IS NULL THEN NULL
            WHEN prev = 0 AND n = 0 THEN NULL
            WHEN prev = 0 THEN 'new'
            WHEN (n - prev) / prev * 100.0 > 0 THEN '+' || CAST(CAST(round_even(abs((n - prev) / prev * 100.0), 0) AS BIGINT) AS VARCHAR) || '%'
            WHEN (n - prev) / prev * 100.0 < 0 THEN '-' || CAST(CAST(round_even(abs((n - prev) / prev * 100.0), 0) AS BIGINT) AS VARCHAR) || '%'
            ELSE '0%' END AS growth,
       CASE WHEN prev IS NOT NULL AND prev <> 0 THEN (n - prev) / prev * 100.0 END AS growth_pct
FROM framed
