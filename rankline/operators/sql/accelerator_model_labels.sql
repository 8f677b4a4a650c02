, fam AS (
    SELECT file_id, record_no, acc_vendor AS vendor, accelerator,
           CASE acc_vendor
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
           END AS family
    FROM recs WHERE has_accelerator AND acc_vendor IN ('NVIDIA', 'AMD', 'Intel')
)
SELECT file_id, record_no, vendor, family,
       CASE WHEN family = 'Ampere and older' THEN
           CASE WHEN regexp_matches(accelerator, '(?i)A100') THEN 'A100 variants'
                WHEN regexp_matches(accelerator, '(?i)VOLTA|GV100') THEN 'Volta GV100'
                WHEN regexp_matches(accelerator, '(?i)V100') THEN 'Tesla V100'
                WHEN regexp_matches(accelerator, '(?i)GP100') THEN 'Tesla GP100'
                WHEN regexp_matches(accelerator, '(?i)P100') THEN 'Tesla P100'
                WHEN regexp_matches(accelerator, '(?i)\bA40\b') THEN 'A40'
                ELSE 'Other Ampere and older' END END AS detail
FROM fam
