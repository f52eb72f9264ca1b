-- Country score sheet rows after the header.
SELECT line_no, regexp_extract(line, '^([^,]*),', 1) AS country,
       TRY_CAST(replace(trim(regexp_extract(line, '^[^,]*,"?([^"]*)"?$', 1)), ',', '.') AS DECIMAL(5,2)) AS freedom
FROM press_lines WHERE line_no > (SELECT min(line_no) FROM press_lines)
