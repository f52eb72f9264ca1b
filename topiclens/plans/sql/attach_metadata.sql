-- Stand-in mixtures with metadata.
WITH valid AS (
    SELECT text_id, seq, word, lemma, pos FROM wlp_tokens
    WHERE word IS NOT NULL AND lemma IS NOT NULL AND pos IS NOT NULL),
filtered AS (
    SELECT * FROM valid
    WHERE pos NOT IN ('.', ',', '''', '"', 'null')
      AND NOT starts_with(pos, 'm') AND NOT starts_with(pos, 'f') AND NOT starts_with(pos, 'np')
      AND lemma NOT IN (SELECT lemma FROM stop_lemmas)),
freq AS (SELECT lemma, count(*) AS count FROM filtered GROUP BY lemma),
cut AS (
    SELECT CAST(quantile_disc(count, 0.8) AS BIGINT) AS lo,
           CAST(quantile_disc(count, 0.99) AS BIGINT) AS hi,
           count(*) AS lemmas
    FROM freq),
band AS (SELECT lemma, count FROM freq, cut WHERE count > lo AND count < hi),
kept AS (SELECT text_id, lemma FROM filtered WHERE lemma IN (SELECT lemma FROM band)),
bags AS (SELECT text_id, list_sort(list(lemma)) AS lemmas FROM kept GROUP BY text_id),
mix AS (SELECT text_id,
           count(*) FILTER (WHERE t = 0) / count(*) AS topic0,
           count(*) FILTER (WHERE t = 1) / count(*) AS topic1,
           count(*) FILTER (WHERE t = 2) / count(*) AS topic2,
           count(*) FILTER (WHERE t = 3) / count(*) AS topic3,
           count(*) FILTER (WHERE t = 4) / count(*) AS topic4,
           count(*) FILTER (WHERE t = 5) / count(*) AS topic5,
           count(*) FILTER (WHERE t = 6) / count(*) AS topic6,
           count(*) FILTER (WHERE t = 7) / count(*) AS topic7,
           count(*) FILTER (WHERE t = 8) / count(*) AS topic8,
           count(*) FILTER (WHERE t = 9) / count(*) AS topic9
        FROM (SELECT text_id, CAST('0x' || substr(md5(lemma), 1, 4) AS INTEGER) % 10 AS t FROM (SELECT text_id, unnest(lemmas) AS lemma FROM bags))
        GROUP BY text_id),
head AS (SELECT line FROM source_lines ORDER BY shard, line_no LIMIT 3),
body AS (SELECT shard, line_no, line FROM source_lines WHERE line NOT IN (SELECT line FROM head)),
checked AS (
    SELECT shard, line_no, line, f,
           CASE WHEN regexp_full_match(f[3], '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime('20' || f[3], '%Y-%m-%d') AS DATE) END AS pub_date
    FROM (SELECT shard, line_no, line, string_split(line, chr(9)) AS f FROM body)),
reasons AS (
    SELECT *, CASE WHEN len(f) < 7 THEN 'short_line'
                   WHEN NOT regexp_full_match(f[1], '[0-9]{1,12}')
                        OR NOT regexp_full_match(f[2], '[0-9]{1,12}') THEN 'bad_number'
                   WHEN pub_date IS NULL THEN 'bad_date' END AS reason
    FROM checked),
parsed AS (
    SELECT shard, line_no, CAST(f[1] AS BIGINT) AS text_id, CAST(f[2] AS BIGINT) AS n_words, pub_date,
           f[4] AS country, f[5] AS website, f[6] AS url, f[7] AS title
    FROM reasons WHERE reason IS NULL),
meta AS (
    SELECT text_id, n_words, pub_date, country, website, url, title FROM parsed
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY shard DESC, line_no DESC) = 1),
attached AS (SELECT m.text_id, meta.n_words, meta.pub_date, meta.country, meta.title, meta.website, m.topic0, m.topic1, m.topic2, m.topic3, m.topic4, m.topic5, m.topic6, m.topic7, m.topic8, m.topic9
             FROM mix m JOIN meta USING (text_id)),
profile AS (SELECT country, avg(topic0) AS topic0, avg(topic1) AS topic1, avg(topic2) AS topic2, avg(topic3) AS topic3, avg(topic4) AS topic4, avg(topic5) AS topic5, avg(topic6) AS topic6, avg(topic7) AS topic7, avg(topic8) AS topic8, avg(topic9) AS topic9 FROM attached GROUP BY country),
monthly AS (SELECT CAST(year(pub_date) AS INTEGER) AS year, CAST(month(pub_date) AS INTEGER) AS month,
                   avg(topic0) AS topic0, avg(topic1) AS topic1, avg(topic2) AS topic2, avg(topic3) AS topic3, avg(topic4) AS topic4, avg(topic5) AS topic5, avg(topic6) AS topic6, avg(topic7) AS topic7, avg(topic8) AS topic8, avg(topic9) AS topic9
            FROM attached GROUP BY 1, 2)
SELECT text_id, n_words, pub_date, country, title, [topic0, topic1, topic2, topic3, topic4, topic5, topic6, topic7, topic8, topic9] AS topic FROM attached
