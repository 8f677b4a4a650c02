, texts AS (
    SELECT file_id, record_no,
           CASE WHEN has_technology THEN (CASE WHEN m_technology THEN NULL ELSE processor_technology END)
                WHEN has_generation THEN (CASE WHEN m_generation THEN NULL ELSE processor_generation END)
                WHEN has_processor THEN (CASE WHEN m_processor THEN NULL ELSE processor END) END AS cpu_text
    FROM recs
)
SELECT file_id, record_no,
       CASE WHEN regexp_matches(cpu_text, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'AMD'
            WHEN regexp_matches(cpu_text, '(?i)\b(NVIDIA|Grace)\b') THEN 'NVIDIA'
            WHEN regexp_matches(cpu_text, '(?i)\b(Intel|Xeon|Pentium|Itanium|Phi|Sapphire Rapids|Cascade Lake|Skylake|Ice Lake|Cooper Lake)\b') THEN 'Intel'
            WHEN regexp_matches(cpu_text, '(?i)\b(ARM|Neoverse|A64FX|Ampere|ThunderX|Graviton|ARMv\d)\b') THEN 'ARM'
            ELSE 'Other' END AS cpu_vendor
FROM texts
