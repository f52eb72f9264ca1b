-- The topic report lines.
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
tl AS (SELECT CAST('0x' || substr(md5(lemma), 1, 4) AS INTEGER) % 10 AS topic, lemma AS term, count FROM band),
tw AS (SELECT topic, term, count / sum(count) OVER (PARTITION BY topic) AS weight FROM tl),
tr AS (SELECT topic, term, weight, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS rank FROM tw),
top AS (SELECT * FROM tr WHERE rank <= 10),
per AS (SELECT topic, string_agg(printf('%.4f', floor(weight * 10000 + 0.5) / 10000) || '*' || term, ' + ' ORDER BY rank) AS terms,
               dense_rank() OVER (ORDER BY topic) AS n
        FROM top GROUP BY topic)
SELECT CAST(2 * n - 1 AS INTEGER) AS line_no, 'Topic ' || topic || ':' AS line FROM per
UNION ALL
SELECT CAST(2 * n AS INTEGER), terms FROM per
