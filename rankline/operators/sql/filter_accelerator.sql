SELECT file_id, record_no, accelerator FROM recs WHERE has_accelerator AND acc_vendor = 'AMD'
