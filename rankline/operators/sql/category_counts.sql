SELECT c.file_id, c.list_name, c.file_name, c.edition, v.category,
       CAST((SELECT count(*) FROM firsts k WHERE k.file_id = c.file_id AND k.has_segment AND NOT k.m_segment
              AND k.t_segment = v.category) AS BIGINT) AS server_count
FROM cat c CROSS JOIN (SELECT unnest(['Research', 'Academic', 'Industry', 'Government', 'Vendor', 'Others']) AS category) v
