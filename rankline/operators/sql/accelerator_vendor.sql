SELECT file_id, record_no, acc_vendor AS accelerator_vendor,
       CASE acc_vendor WHEN 'none' THEN NULL WHEN 'other' THEN 'Other' ELSE acc_vendor END AS gpu_vendor
FROM recs WHERE has_accelerator
