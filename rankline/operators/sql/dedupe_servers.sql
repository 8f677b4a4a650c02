SELECT file_id, list_name, edition, server_key, record_no FROM firsts
