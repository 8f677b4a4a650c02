-- Shared prelude of the DuckDB reference queries: the editions dimension and the
-- cleaned, keyed records.  Views edition_files and list_rows must exist.
WITH header_cells AS (
    SELECT file_id, trim(regexp_replace(lower(h), '[^a-z0-9]+', ' ', 'g')) AS n
    FROM (SELECT file_id, unnest(header) AS h FROM edition_files)
),
header_roles AS (
    SELECT DISTINCT file_id, role FROM (
        SELECT file_id,
               CASE n
                   WHEN 'prev rank' THEN 'previous_rank'
                   WHEN 'system name' THEN 'name'
                   WHEN 'siteid' THEN 'site_id'
                   WHEN 'systemid' THEN 'system_id'
                   WHEN 'installation year' THEN 'year'
                   WHEN 'rmax tflop s' THEN 'rmax'
                   WHEN 'rpeak tflop s' THEN 'rpeak'
                   WHEN 'power kw' THEN 'power'
                   WHEN 'accelerator co processor' THEN 'accelerator'
                   WHEN 'accelerator co processor cores' THEN 'accelerator_cores'
                   ELSE replace(n, ' ', '_')
               END AS role
        FROM header_cells)
    WHERE role IN ('rank', 'previous_rank', 'name', 'computer', 'site', 'site_id', 'system_id',
                   'manufacturer', 'country', 'year', 'segment', 'total_cores', 'accelerator_cores',
                   'rmax', 'rpeak', 'power', 'processor', 'processor_technology',
                   'processor_generation', 'accelerator', 'interconnect_family', 'interconnect')
),
file_roles AS (
    SELECT file_id,
           bool_or(role = 'system_id') AS has_system_id, bool_or(role = 'site_id') AS has_site_id,
           bool_or(role = 'name') AS has_name, bool_or(role = 'computer') AS has_computer,
           bool_or(role = 'processor') AS has_processor,
           bool_or(role = 'processor_technology') AS has_technology,
           bool_or(role = 'processor_generation') AS has_generation,
           bool_or(role = 'accelerator') AS has_accelerator,
           bool_or(role = 'interconnect_family') AS has_interconnect,
           bool_or(role = 'manufacturer') AS has_manufacturer, bool_or(role = 'segment') AS has_segment,
           bool_or(role = 'rank') AS has_rank, bool_or(role = 'year') AS has_year,
           bool_or(role = 'country') AS has_country
    FROM header_roles GROUP BY file_id
),
files AS (
    SELECT f.file_id, f.list_name, f.file_name,
           coalesce(try_cast(nullif(regexp_extract(f.file_name, '20[0-9]{4}'), '') AS INTEGER),
                    try_cast(nullif(regexp_extract(f.file_name, '20[0-9]{2}'), '') AS INTEGER) * 100,
                    0) AS edition,
           coalesce(r.has_system_id, false) AS has_system_id, coalesce(r.has_site_id, false) AS has_site_id,
           coalesce(r.has_name, false) AS has_name, coalesce(r.has_computer, false) AS has_computer,
           coalesce(r.has_processor, false) AS has_processor,
           coalesce(r.has_technology, false) AS has_technology,
           coalesce(r.has_generation, false) AS has_generation,
           coalesce(r.has_accelerator, false) AS has_accelerator,
           coalesce(r.has_interconnect, false) AS has_interconnect,
           coalesce(r.has_manufacturer, false) AS has_manufacturer,
           coalesce(r.has_segment, false) AS has_segment, coalesce(r.has_rank, false) AS has_rank,
           coalesce(r.has_year, false) AS has_year, coalesce(r.has_country, false) AS has_country
    FROM edition_files f LEFT JOIN file_roles r USING (file_id)
),
cat AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY list_name ORDER BY edition, file_name, file_id) AS INTEGER) AS seq,
           lag(file_id) OVER (PARTITION BY list_name ORDER BY edition, file_name, file_id) AS prev_file_id,
           lag(file_name) OVER (PARTITION BY list_name ORDER BY edition, file_name, file_id) AS prev_file_name,
           count(*) OVER (PARTITION BY list_name) AS n_files
    FROM files
),
raw AS (SELECT DISTINCT * FROM list_rows),
trimmed AS (
    SELECT r.*,
           regexp_replace(system_id, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_system_id,
           regexp_replace(name, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_name,
           regexp_replace(site_id, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_site_id,
           regexp_replace(year, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_year,
           regexp_replace(accelerator, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_accelerator,
           regexp_replace(replace(accelerator, ',', ''), '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_acc_digits,
           regexp_replace(manufacturer, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_manufacturer,
           regexp_replace(country, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_country,
           regexp_replace(interconnect_family, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_interconnect,
           regexp_replace(segment, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_segment,
           regexp_replace(rank, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_rank,
           regexp_replace(rmax, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_rmax,
           regexp_replace(processor_technology, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_technology,
           regexp_replace(processor_generation, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_generation,
           regexp_replace(processor, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_processor,
           regexp_replace(computer, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS t_computer
    FROM raw r
),
flagged AS (
    SELECT t.*,
           coalesce(t_system_id IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_system_id,
           coalesce(t_name IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_name,
           coalesce(t_site_id IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_site_id,
           coalesce(t_accelerator IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_accelerator,
           coalesce(t_manufacturer IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_manufacturer,
           coalesce(t_country IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_country,
           coalesce(t_interconnect IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_interconnect,
           coalesce(t_segment IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_segment,
           coalesce(t_technology IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_technology,
           coalesce(t_generation IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_generation,
           coalesce(t_processor IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_processor,
           coalesce(t_computer IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'), true) AS m_computer,
           CASE WHEN regexp_full_match(t_year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(t_year AS DOUBLE) END AS year_value,
           CASE WHEN regexp_full_match(t_rank, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(t_rank AS DOUBLE) END AS rank_number,
           CASE WHEN regexp_full_match(t_rmax, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(t_rmax AS DOUBLE) END AS rmax_value
    FROM trimmed t
),
recs AS (
    SELECT x.*, c.list_name, c.file_name, c.edition, c.seq, c.n_files,
           c.has_system_id, c.has_site_id, c.has_name, c.has_computer, c.has_processor, c.has_technology,
           c.has_generation, c.has_accelerator, c.has_interconnect, c.has_manufacturer, c.has_segment,
           c.has_rank, c.has_year, c.has_country,
           CASE WHEN c.has_system_id THEN (CASE WHEN x.m_system_id THEN 'nan' ELSE regexp_replace(x.t_system_id, '\.0$', '') END)
                WHEN c.has_site_id THEN (CASE WHEN x.m_name THEN 'nan' ELSE x.name END) || '::' ||
                                        (CASE WHEN x.m_site_id THEN 'nan' ELSE x.site_id END)
                WHEN c.has_name THEN (CASE WHEN x.m_name THEN 'nan' ELSE x.name END)
                ELSE CAST(x.record_no AS VARCHAR) END AS server_key,
           CASE WHEN x.year_value = floor(x.year_value) AND abs(x.year_value) < 2147483648
                THEN CAST(x.year_value AS INTEGER) END AS build_year,
           coalesce(regexp_matches(x.processor_generation, '(?i)\bAMD\b'), false) AS in_cohort_rule,
           CASE WHEN x.m_accelerator
                  OR regexp_full_match(x.t_acc_digits, '[+-]?(([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?|(?i:inf|infinity|nan))')
                THEN 'none'
                WHEN regexp_matches(x.accelerator, '(?i)\bnvidia\b') THEN 'NVIDIA'
                WHEN regexp_matches(x.accelerator, '(?i)\bintel\s+(data\s+center\s+gpu|xeon\s+max|ponte\s+vecchio|max\s+\d|gpu\s+max)\b') THEN 'Intel'
                WHEN regexp_matches(x.accelerator, '(?i)\b(Instinct|MI\d{2,4}\w*)\b') THEN 'AMD'
                ELSE 'other' END AS acc_vendor,
           (c.has_processor AND NOT x.m_processor AND regexp_matches(x.processor, '(?i)\b(Instinct|MI\d{2,4}\w*)\b'))
           OR (c.has_generation AND NOT x.m_generation AND regexp_matches(x.processor_generation, '(?i)\b(Instinct|MI\d{2,4}\w*)\b'))
           OR (c.has_computer AND NOT x.m_computer AND regexp_matches(x.computer, '(?i)\b(Instinct|MI\d{2,4}\w*)\b'))
           OR (c.has_name AND NOT x.m_name AND regexp_matches(x.name, '(?i)\b(Instinct|MI\d{2,4}\w*)\b'))
           OR (c.has_system_id AND NOT x.m_system_id AND regexp_matches(x.system_id, '(?i)\b(Instinct|MI\d{2,4}\w*)\b'))
           OR (c.has_accelerator AND NOT x.m_accelerator AND regexp_matches(x.accelerator, '(?i)\b(Instinct|MI\d{2,4}\w*)\b'))
           AS gpu_mention
    FROM flagged x JOIN cat c USING (file_id)
),
firsts AS (
    SELECT * FROM recs
    QUALIFY row_number() OVER (PARTITION BY file_id, server_key ORDER BY record_no) = 1
),
cohort AS (
    SELECT * FROM recs WHERE in_cohort_rule
    QUALIFY row_number() OVER (PARTITION BY file_id, server_key ORDER BY record_no) = 1
),
candidate_years AS (
    SELECT l.list_name, y.build_year
    FROM (SELECT DISTINCT list_name FROM cat) l CROSS JOIN (SELECT unnest(range(2021, 2027)) AS build_year) y
),
found_years AS (
    SELECT DISTINCT list_name, build_year FROM cohort WHERE build_year BETWEEN 2021 AND 2026
),
window_years AS (
    SELECT c.list_name, c.build_year, f.build_year IS NOT NULL AS found
    FROM candidate_years c LEFT JOIN found_years f USING (list_name, build_year)
    WHERE f.build_year IS NOT NULL
       OR NOT EXISTS (SELECT 1 FROM found_years g WHERE g.list_name = c.list_name)
)
