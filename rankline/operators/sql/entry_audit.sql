, numbers AS (
    SELECT file_id, record_no,
           CASE WHEN regexp_full_match(regexp_replace(rmax, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(regexp_replace(rmax, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS DOUBLE) END AS n_rmax,
           CASE WHEN regexp_full_match(regexp_replace(rpeak, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(regexp_replace(rpeak, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS DOUBLE) END AS n_rpeak,
           CASE WHEN regexp_full_match(regexp_replace(accelerator_cores, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(regexp_replace(accelerator_cores, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS DOUBLE) END AS n_accelerator_cores,
           CASE WHEN regexp_full_match(regexp_replace(total_cores, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(regexp_replace(total_cores, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS DOUBLE) END AS n_total_cores,
           CASE WHEN regexp_full_match(regexp_replace(rank, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(regexp_replace(rank, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS DOUBLE) END AS n_rank,
           CASE WHEN regexp_full_match(regexp_replace(previous_rank, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(regexp_replace(previous_rank, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS DOUBLE) END AS n_previous_rank
    FROM raw
), own AS (
    SELECT r.*, n.* EXCLUDE (file_id, record_no) FROM recs r JOIN numbers n USING (file_id, record_no)
), pairs AS (
    SELECT b.*, a.build_year AS old_year, a.n_rank AS old_rank, a.edition AS old_edition
    FROM (SELECT o.* FROM own o JOIN firsts USING (file_id, record_no)) b
    JOIN (SELECT o.* FROM own o JOIN firsts USING (file_id, record_no)) a
      ON a.list_name = b.list_name AND a.seq = b.seq - 1 AND a.server_key = b.server_key
    WHERE a.has_system_id AND b.has_system_id AND b.server_key <> 'nan'
)
SELECT file_id, record_no, list_name, edition, 'rmax_above_rpeak' AS problem, rmax AS value FROM own WHERE n_rmax > n_rpeak
UNION ALL
SELECT file_id, record_no, list_name, edition, 'accelerator_cores_above_total', accelerator_cores FROM own
WHERE n_accelerator_cores > n_total_cores
UNION ALL
SELECT file_id, record_no, list_name, edition, 'cores_without_accelerator', accelerator_cores FROM own
WHERE has_accelerator AND n_accelerator_cores > 0 AND acc_vendor = 'none'
UNION ALL
SELECT file_id, record_no, list_name, edition, 'built_after_edition', year FROM own WHERE edition <> 0 AND build_year > edition // 100
UNION ALL
SELECT file_id, record_no, list_name, edition, 'build_year_changed', year FROM pairs WHERE build_year <> old_year
UNION ALL
SELECT file_id, record_no, list_name, edition, 'previous_rank_wrong', previous_rank FROM pairs
WHERE n_previous_rank <> old_rank
  AND ((edition % 100 = 11 AND old_edition = edition - 5) OR (edition % 100 = 6 AND old_edition = edition - 95))
