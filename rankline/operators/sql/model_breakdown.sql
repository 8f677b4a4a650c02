, latest AS (
    SELECT list_name, file_name, acc_vendor AS vendor, accelerator,
           CASE WHEN acc_vendor = 'other' THEN t_accelerator
                WHEN acc_vendor = 'none' THEN NULL
                ELSE CASE acc_vendor
               WHEN 'NVIDIA' THEN CASE WHEN regexp_matches(accelerator, '(?i)\bG?B200\b') THEN 'B200'
                                       WHEN regexp_matches(accelerator, '(?i)\bG?H200\b') THEN 'H200'
                                       WHEN regexp_matches(accelerator, '(?i)\bH100\b') THEN 'H100'
                                       ELSE 'Ampere and older' END
               WHEN 'AMD' THEN CASE WHEN regexp_matches(accelerator, '(?i)\bMI355') THEN 'MI355X'
                                    WHEN regexp_matches(accelerator, '(?i)\bMI300X\b') THEN 'MI300X'
                                    WHEN regexp_matches(accelerator, '(?i)\bMI300A\b') THEN 'MI300A'
                                    WHEN regexp_matches(accelerator, '(?i)\bMI2\d{2}') THEN 'MI200 series'
                                    ELSE 'Other AMD' END
               ELSE CASE WHEN regexp_matches(accelerator, '(?i)MAX ?1550') THEN 'Data Center GPU Max 1550'
                         WHEN regexp_matches(accelerator, '(?i)MAX') THEN 'Data Center GPU Max'
                         ELSE 'Other Intel' END
           END  END AS family
    FROM firsts WHERE seq = n_files AND has_accelerator
), labelled AS (
    SELECT *, CASE WHEN family = 'Ampere and older' THEN
           CASE WHEN regexp_matches(accelerator, '(?i)A100') THEN 'A100 variants'
                WHEN regexp_matches(accelerator, '(?i)VOLTA|GV100') THEN 'Volta GV100'
                WHEN regexp_matches(accelerator, '(?i)V100') THEN 'Tesla V100'
                WHEN regexp_matches(accelerator, '(?i)GP100') THEN 'Tesla GP100'
                WHEN regexp_matches(accelerator, '(?i)P100') THEN 'Tesla P100'
                WHEN regexp_matches(accelerator, '(?i)\bA40\b') THEN 'A40'
                ELSE 'Other Ampere and older' END END  AS detail FROM latest
), total AS (
    SELECT list_name, file_name, 0 AS level, NULL AS vendor, NULL AS family, NULL AS detail, count(*) AS n,
           0 AS v_ord, 0 AS f_ord, 0 AS f_cnt, '' AS f_txt, 0 AS d_ord
    FROM labelled GROUP BY ALL
), vendors AS (
    SELECT list_name, file_name, 1 AS level, vendor, NULL AS family, NULL AS detail, count(*) AS n,
           list_position(['NVIDIA', 'AMD', 'Intel', 'other', 'none'], vendor) AS v_ord, 0 AS f_ord, 0 AS f_cnt,
           '' AS f_txt, 0 AS d_ord
    FROM labelled GROUP BY ALL
), families AS (
    SELECT list_name, file_name, 2 AS level, vendor, family, NULL AS detail, count(*) AS n,
           list_position(['NVIDIA', 'AMD', 'Intel', 'other', 'none'], vendor) AS v_ord,
           CASE vendor WHEN 'NVIDIA' THEN list_position(['B200', 'H200', 'H100', 'Ampere and older'], family)
                       WHEN 'AMD' THEN list_position(['MI355X', 'MI300X', 'MI300A', 'MI200 series'], family)
                       WHEN 'Intel' THEN list_position(['Data Center GPU Max', 'Data Center GPU Max 1550'], family)
                       ELSE 1 END AS f_ord,
           CASE WHEN vendor = 'other' THEN -count(*) ELSE 0 END AS f_cnt,
           CASE WHEN vendor = 'other' THEN family ELSE '' END AS f_txt, 0 AS d_ord
    FROM labelled WHERE vendor <> 'none' AND family NOT IN ('Other AMD', 'Other Intel')
    GROUP BY list_name, file_name, vendor, family
), details AS (
    SELECT list_name, file_name, 3 AS level, vendor, family, detail, count(*) AS n, 1 AS v_ord,
           4 AS f_ord, 0 AS f_cnt, '' AS f_txt,
           list_position(['A100 variants', 'Tesla V100', 'Volta GV100', 'Tesla P100', 'Tesla GP100', 'A40'], detail) AS d_ord
    FROM labelled WHERE family = 'Ampere and older' AND detail <> 'Other Ampere and older' GROUP BY ALL
), all_rows AS (
    SELECT * FROM total UNION ALL SELECT * FROM vendors UNION ALL SELECT * FROM families UNION ALL SELECT * FROM details
)
SELECT list_name, file_name,
       CAST(row_number() OVER (PARTITION BY list_name ORDER BY v_ord, f_ord, f_cnt, f_txt, d_ord) AS INTEGER) AS ord,
       CAST(level AS INTEGER) AS level, vendor, family, detail, CAST(n AS BIGINT) AS server_count
FROM all_rows WHERE n > 0
