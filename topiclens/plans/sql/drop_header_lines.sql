-- Metadata lines not equal to one of the first three lines of the input.
WITH head AS (SELECT line FROM source_lines ORDER BY shard, line_no LIMIT 3),
body AS (SELECT shard, line_no, line FROM source_lines WHERE line NOT IN (SELECT line FROM head))
SELECT shard, line_no, line FROM body
