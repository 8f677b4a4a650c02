, hits AS (
    SELECT file_id, record_no,
           list_filter([
               CASE WHEN has_processor AND NOT m_processor AND regexp_matches(processor, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'processor' END,
               CASE WHEN has_technology AND NOT m_technology AND regexp_matches(processor_technology, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'processor_technology' END,
               CASE WHEN has_generation AND NOT m_generation AND regexp_matches(processor_generation, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'processor_generation' END,
               CASE WHEN has_computer AND NOT m_computer AND regexp_matches(computer, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'computer' END,
               CASE WHEN has_name AND NOT m_name AND regexp_matches(name, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'name' END,
               CASE WHEN has_system_id AND NOT m_system_id AND regexp_matches(system_id, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'system_id' END,
               CASE WHEN has_accelerator AND NOT m_accelerator AND regexp_matches(accelerator, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'accelerator' END,
               CASE WHEN has_manufacturer AND NOT m_manufacturer AND regexp_matches(manufacturer, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'manufacturer' END
           ], lambda x: x IS NOT NULL) AS matched
    FROM recs
)
SELECT file_id, record_no, matched FROM hits WHERE len(matched) > 0
