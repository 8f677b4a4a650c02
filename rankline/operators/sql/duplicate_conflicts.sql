SELECT file_id, list_name, server_key, CAST(count(*) AS BIGINT) AS n_records,
       min(record_no) AS first_record_no,
       list_filter([CASE WHEN count(DISTINCT coalesce(rank, chr(0) || 'null')) > 1 THEN 'rank' END,
               CASE WHEN count(DISTINCT coalesce(previous_rank, chr(0) || 'null')) > 1 THEN 'previous_rank' END,
               CASE WHEN count(DISTINCT coalesce(name, chr(0) || 'null')) > 1 THEN 'name' END,
               CASE WHEN count(DISTINCT coalesce(computer, chr(0) || 'null')) > 1 THEN 'computer' END,
               CASE WHEN count(DISTINCT coalesce(site, chr(0) || 'null')) > 1 THEN 'site' END,
               CASE WHEN count(DISTINCT coalesce(site_id, chr(0) || 'null')) > 1 THEN 'site_id' END,
               CASE WHEN count(DISTINCT coalesce(system_id, chr(0) || 'null')) > 1 THEN 'system_id' END,
               CASE WHEN count(DISTINCT coalesce(manufacturer, chr(0) || 'null')) > 1 THEN 'manufacturer' END,
               CASE WHEN count(DISTINCT coalesce(country, chr(0) || 'null')) > 1 THEN 'country' END,
               CASE WHEN count(DISTINCT coalesce(year, chr(0) || 'null')) > 1 THEN 'year' END,
               CASE WHEN count(DISTINCT coalesce(segment, chr(0) || 'null')) > 1 THEN 'segment' END,
               CASE WHEN count(DISTINCT coalesce(total_cores, chr(0) || 'null')) > 1 THEN 'total_cores' END,
               CASE WHEN count(DISTINCT coalesce(accelerator_cores, chr(0) || 'null')) > 1 THEN 'accelerator_cores' END,
               CASE WHEN count(DISTINCT coalesce(rmax, chr(0) || 'null')) > 1 THEN 'rmax' END,
               CASE WHEN count(DISTINCT coalesce(rpeak, chr(0) || 'null')) > 1 THEN 'rpeak' END,
               CASE WHEN count(DISTINCT coalesce(power, chr(0) || 'null')) > 1 THEN 'power' END,
               CASE WHEN count(DISTINCT coalesce(processor, chr(0) || 'null')) > 1 THEN 'processor' END,
               CASE WHEN count(DISTINCT coalesce(processor_technology, chr(0) || 'null')) > 1 THEN 'processor_technology' END,
               CASE WHEN count(DISTINCT coalesce(processor_generation, chr(0) || 'null')) > 1 THEN 'processor_generation' END,
               CASE WHEN count(DISTINCT coalesce(accelerator, chr(0) || 'null')) > 1 THEN 'accelerator' END,
               CASE WHEN count(DISTINCT coalesce(interconnect_family, chr(0) || 'null')) > 1 THEN 'interconnect_family' END,
               CASE WHEN count(DISTINCT coalesce(interconnect, chr(0) || 'null')) > 1 THEN 'interconnect' END], lambda x: x IS NOT NULL) AS differing
FROM recs
GROUP BY file_id, list_name, server_key
HAVING count(*) >= 2
