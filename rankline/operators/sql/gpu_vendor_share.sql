, counted AS (
    SELECT c.file_id, c.list_name, c.file_name, c.edition, v.vendor AS gpu_vendor,
           (SELECT count(*) FROM firsts k WHERE k.file_id = c.file_id AND k.has_accelerator
              AND (CASE k.acc_vendor WHEN 'other' THEN 'Other' ELSE k.acc_vendor END) = v.vendor) AS n
    FROM cat c CROSS JOIN (SELECT unnest(['AMD', 'Intel', 'NVIDIA', 'Other']) AS vendor) v
), totals AS (SELECT *, sum(n) OVER (PARTITION BY file_id) AS t FROM counted)
SELECT file_id, list_name, file_name, edition, gpu_vendor, CAST(n AS BIGINT) AS server_count, CAST(t AS BIGINT) AS total,
       CASE WHEN n = 0 OR t = 0 THEN '0%' ELSE CAST(CAST(round_even(n / t * 100.0, 0) AS BIGINT) AS VARCHAR) || '%' END AS share,
       CASE WHEN n = 0 OR t = 0 THEN 0.0 ELSE round_even(n / t * 100.0, 0) END AS share_pct
FROM totals
