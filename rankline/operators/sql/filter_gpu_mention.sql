SELECT file_id, record_no,
       list_filter([
           CASE WHEN has_processor AND NOT m_processor AND regexp_matches(processor, '(?i)\b(Instinct|MI\d{2,4}\w*)\b') THEN 'processor' END,
           CASE WHEN has_generation AND NOT m_generation AND regexp_matches(processor_generation, '(?i)\b(Instinct|MI\d{2,4}\w*)\b') THEN 'processor_generation' END,
           CASE WHEN has_computer AND NOT m_computer AND regexp_matches(computer, '(?i)\b(Instinct|MI\d{2,4}\w*)\b') THEN 'computer' END,
           CASE WHEN has_name AND NOT m_name AND regexp_matches(name, '(?i)\b(Instinct|MI\d{2,4}\w*)\b') THEN 'name' END,
           CASE WHEN has_system_id AND NOT m_system_id AND regexp_matches(system_id, '(?i)\b(Instinct|MI\d{2,4}\w*)\b') THEN 'system_id' END,
           CASE WHEN has_accelerator AND NOT m_accelerator AND regexp_matches(accelerator, '(?i)\b(Instinct|MI\d{2,4}\w*)\b') THEN 'accelerator' END
       ], lambda x: x IS NOT NULL) AS matched
FROM recs WHERE gpu_mention
