SELECT c.file_id, c.list_name, c.file_name, c.edition,
       CAST((SELECT count(DISTINCT server_key) FROM recs r WHERE r.file_id = c.file_id AND r.gpu_mention) AS BIGINT) AS amd_gpu_count
FROM cat c
