-- Well-formed article lines.
SELECT CAST(regexp_extract(line, '^@@([0-9]{1,12})( .*)$', 1) AS BIGINT) AS text_id,
       regexp_extract(line, '^@@([0-9]{1,12})( .*)$', 2) AS text, shard
FROM text_lines WHERE regexp_full_match(line, '@@([0-9]{1,12})( .*)')
