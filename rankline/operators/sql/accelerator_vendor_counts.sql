, grid AS (
    SELECT c.file_id, c.list_name, c.file_name, c.edition, c.has_accelerator, v.vendor
    FROM cat c CROSS JOIN (SELECT unnest(['NVIDIA', 'AMD', 'Intel', 'none', 'other']) AS vendor) v
)
SELECT g.file_id, g.list_name, g.file_name, g.edition, g.vendor AS accelerator_vendor,
       CAST((SELECT count(*) FROM cohort k WHERE k.file_id = g.file_id AND g.has_accelerator AND k.acc_vendor = g.vendor) AS BIGINT) AS server_count
FROM grid g
