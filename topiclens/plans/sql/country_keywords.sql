-- The 20 lemmas of each country with the highest log-likelihood ratio against all other countries.
WITH valid AS (
    SELECT text_id, seq, word, lemma, pos FROM wlp_tokens
    WHERE word IS NOT NULL AND lemma IS NOT NULL AND pos IS NOT NULL),
filtered AS (
    SELECT * FROM valid
    WHERE pos NOT IN ('.', ',', '''', '"', 'null')
      AND NOT starts_with(pos, 'm') AND NOT starts_with(pos, 'f') AND NOT starts_with(pos, 'np')
      AND lemma NOT IN (SELECT lemma FROM stop_lemmas)),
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
counts AS (SELECT country, lemma, count(*) AS a FROM filtered JOIN meta USING (text_id) GROUP BY ALL),
sums AS (
    SELECT country, lemma, a, sum(a) OVER (PARTITION BY lemma) - a AS b, sum(a) OVER (PARTITION BY country) AS c,
           sum(a) OVER () - sum(a) OVER (PARTITION BY country) AS d
    FROM counts),
scored AS (
    SELECT country, lemma, a, b, 2 * (a * ln(a / (c * (a + b) / (c + d)))
           + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * (a + b) / (c + d))) END) AS score
    FROM sums WHERE a * d > b * c)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY score DESC, lemma) AS INTEGER) AS rank, lemma,
       a AS count, CAST(b AS BIGINT) AS others, score
FROM scored QUALIFY rank <= 20
