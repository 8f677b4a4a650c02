SELECT c.file_id, c.list_name, c.file_name, c.edition, v.vendor AS gpu_vendor,
       CAST((SELECT count(*) FROM firsts k WHERE k.file_id = c.file_id AND k.has_accelerator
              AND (CASE k.acc_vendor WHEN 'other' THEN 'Other' ELSE k.acc_vendor END) = v.vendor) AS BIGINT) AS server_count
FROM cat c CROSS JOIN (SELECT unnest(['AMD', 'Intel', 'NVIDIA', 'Other']) AS vendor) v
