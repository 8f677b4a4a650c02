, grouped AS (
    SELECT file_id, seq, n_files, list_name, CASE WHEN m_manufacturer THEN 'Unknown'
                WHEN regexp_matches(manufacturer, '(?i)asustek|\basus\b') THEN 'ASUSTeK'
                WHEN regexp_matches(manufacturer, '(?i)\bnvidia\b') THEN 'NVIDIA'
                WHEN regexp_matches(manufacturer, '(?i)\bhpe\b|hewlett\s*packard|hp\s*enterprise|\bcray\b') THEN 'HPE'
                WHEN regexp_matches(manufacturer, '(?i)\bdell\b') THEN 'Dell'
                WHEN regexp_matches(manufacturer, '(?i)\blenovo\b') THEN 'Lenovo'
                WHEN regexp_matches(manufacturer, '(?i)\bibm\b') THEN 'IBM'
                WHEN regexp_matches(manufacturer, '(?i)\bfujitsu\b') THEN 'Fujitsu'
                WHEN regexp_matches(manufacturer, '(?i)\bsugon\b|dawning') THEN 'Sugon'
                WHEN regexp_matches(manufacturer, '(?i)\binspur\b') THEN 'Inspur'
                WHEN regexp_matches(manufacturer, '(?i)\batos\b|\bbull\b') THEN 'Atos'
                WHEN regexp_matches(manufacturer, '(?i)\bintel\b') THEN 'Intel'
                WHEN regexp_matches(manufacturer, '(?i)\bamd\b') THEN 'AMD'
                ELSE t_manufacturer END AS manufacturer_group
    FROM firsts
), top AS (
    SELECT list_name, manufacturer_group FROM (
        SELECT list_name, manufacturer_group, count(*) AS n FROM grouped WHERE seq = n_files GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY list_name ORDER BY n DESC, manufacturer_group) <= 10
), counted AS (
    SELECT c.file_id, c.list_name, c.file_name, c.edition, c.seq, t.manufacturer_group,
           (SELECT count(*) FROM grouped g WHERE g.file_id = c.file_id AND g.manufacturer_group = t.manufacturer_group) AS n
    FROM cat c JOIN top t USING (list_name)
)
SELECT file_id, list_name, file_name, edition, manufacturer_group, CAST(n AS BIGINT) AS server_count FROM counted
