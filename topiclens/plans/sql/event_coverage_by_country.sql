-- The three lemmas that mark each month's news, and the articles of each country that mention them.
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
dated AS (
    SELECT text_id, country, CAST(date_trunc('month', pub_date) AS DATE) AS month_start, lemmas
    FROM bags JOIN meta USING (text_id)),
published AS (SELECT month_start, country, count(*) AS articles FROM dated GROUP BY ALL),
mentions AS (
    SELECT month_start, country, lemma, count(*) AS mentions
    FROM (SELECT month_start, country, unnest(list_distinct(lemmas)) AS lemma FROM dated) GROUP BY ALL),
counts AS (
    SELECT month_start, lemma, x, sum(x) OVER (PARTITION BY lemma) AS t, m, (SELECT count(*) FROM dated) AS n
    FROM (SELECT month_start, lemma, sum(mentions) AS x FROM mentions GROUP BY ALL)
    JOIN (SELECT month_start, sum(articles) AS m FROM published GROUP BY ALL) USING (month_start)),
events AS (
    SELECT month_start, lemma,
           2 * (x * ln(x / (t * m / n)) + CASE WHEN x = t THEN 0 ELSE (t - x) * ln((t - x) / (t - t * m / n)) END) AS score
    FROM counts WHERE x * n > t * m
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY round(score, 9) DESC, lemma) <= 3)
SELECT month_start,
       CAST(dense_rank() OVER (PARTITION BY month_start ORDER BY round(score, 9) DESC, lemma) AS INTEGER) AS rank,
       lemma, score, country, articles, coalesce(mentions, 0) AS mentions
FROM events JOIN published USING (month_start) LEFT JOIN mentions USING (month_start, country, lemma)
