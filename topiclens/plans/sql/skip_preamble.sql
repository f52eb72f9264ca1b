-- Metadata lines after the first three of each file.
SELECT shard, line_no, line FROM source_lines WHERE line_no > 3
