SELECT list_name, CAST(build_year AS INTEGER) AS build_year,
       CAST(row_number() OVER (PARTITION BY list_name ORDER BY build_year DESC) AS INTEGER) AS seq, found
FROM window_years
