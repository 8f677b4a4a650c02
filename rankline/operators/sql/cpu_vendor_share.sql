, texts AS (
    SELECT file_id,
           CASE WHEN has_technology THEN (CASE WHEN m_technology THEN NULL ELSE processor_technology END)
                WHEN has_generation THEN (CASE WHEN m_generation THEN NULL ELSE processor_generation END)
                WHEN has_processor THEN (CASE WHEN m_processor THEN NULL ELSE processor END) END AS cpu_text
    FROM firsts
), labelled AS (
    SELECT file_id,
           CASE WHEN regexp_matches(cpu_text, '(?i)\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b') THEN 'AMD'
                WHEN regexp_matches(cpu_text, '(?i)\b(NVIDIA|Grace)\b') THEN 'NVIDIA'
                WHEN regexp_matches(cpu_text, '(?i)\b(Intel|Xeon|Pentium|Itanium|Phi|Sapphire Rapids|Cascade Lake|Skylake|Ice Lake|Cooper Lake)\b') THEN 'Intel'
                WHEN regexp_matches(cpu_text, '(?i)\b(ARM|Neoverse|A64FX|Ampere|ThunderX|Graviton|ARMv\d)\b') THEN 'ARM'
                ELSE 'Other' END AS cpu_vendor
    FROM texts
), counted AS (
    SELECT c.file_id, c.list_name, c.file_name, c.edition, v.vendor AS cpu_vendor,
           (SELECT count(*) FROM labelled l WHERE l.file_id = c.file_id AND l.cpu_vendor = v.vendor) AS n
    FROM cat c CROSS JOIN (SELECT unnest(['AMD', 'Intel', 'NVIDIA', 'ARM', 'Other']) AS vendor) v
), totals AS (SELECT *, sum(n) OVER (PARTITION BY file_id) AS t FROM counted)
SELECT file_id, list_name, file_name, edition, cpu_vendor, CAST(n AS BIGINT) AS server_count, CAST(t AS BIGINT) AS total,
       CASE WHEN n = 0 OR t = 0 THEN '0%' ELSE CAST(CAST(round_even(n / t * 100.0, 0) AS BIGINT) AS VARCHAR) || '%' END AS share,
       CASE WHEN n = 0 OR t = 0 THEN 0.0 ELSE round_even(n / t * 100.0, 0) END AS share_pct
FROM totals
