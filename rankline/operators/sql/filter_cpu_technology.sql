SELECT file_id, record_no, processor_technology, processor_generation
FROM recs
WHERE CASE WHEN has_technology
           THEN NOT m_technology AND coalesce(regexp_matches(processor_technology, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b'), false)
           ELSE coalesce(regexp_matches(processor_generation, '(?i)\bAMD\b'), false) END
