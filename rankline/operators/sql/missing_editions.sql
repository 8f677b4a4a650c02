, expected AS (
    SELECT y * 100 + m AS edition FROM (SELECT unnest(range(2023, 2027)) AS y) CROSS JOIN (SELECT unnest([6, 11]) AS m)
)
SELECT l.list_name, CAST(e.edition AS INTEGER) AS edition,
       printf('%04d-%02d', e.edition // 100, e.edition % 100) AS label
FROM (SELECT DISTINCT list_name FROM cat) l CROSS JOIN expected e
WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.list_name = l.list_name AND c.edition = e.edition)
