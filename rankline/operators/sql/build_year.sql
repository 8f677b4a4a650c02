SELECT file_id, record_no, build_year, build_year IS NOT NULL AS valid FROM recs
