SELECT file_id, list_name, file_name, edition, seq AS edition_seq, prev_file_name, seq = n_files AS is_latest
FROM cat
