SELECT k.file_id, k.list_name, k.file_name, k.edition, k.record_no, k.server_key, k.build_year, k.rank, k.previous_rank,
       k.name, k.computer, k.site, k.site_id, k.system_id, k.manufacturer, k.country, k.year, k.segment, k.total_cores,
       k.accelerator_cores, k.rmax, k.rpeak, k.power, k.processor, k.processor_technology, k.processor_generation,
       k.accelerator, k.interconnect_family, k.interconnect
FROM cohort k JOIN window_years w USING (list_name, build_year)
WHERE k.seq = k.n_files
