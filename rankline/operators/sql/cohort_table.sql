SELECT file_id, list_name, file_name, edition, record_no, server_key, rank, previous_rank, name, computer, site, site_id,
       system_id, manufacturer, country, year, segment, total_cores, accelerator_cores, rmax, rpeak, power, processor,
       processor_technology, processor_generation, accelerator, interconnect_family, interconnect
FROM cohort
