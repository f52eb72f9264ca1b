-- Pearson correlation of smoothed monthly series.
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
            FROM attached GROUP BY 1, 2),
smoothed AS (SELECT year, month, topic0, topic1, topic2, topic3, topic4, topic5, topic6, topic7, topic8, topic9, CASE WHEN count(*) OVER w = 3 THEN avg(topic0) OVER w END AS ma0, CASE WHEN count(*) OVER w = 3 THEN avg(topic1) OVER w END AS ma1, CASE WHEN count(*) OVER w = 3 THEN avg(topic2) OVER w END AS ma2, CASE WHEN count(*) OVER w = 3 THEN avg(topic3) OVER w END AS ma3, CASE WHEN count(*) OVER w = 3 THEN avg(topic4) OVER w END AS ma4, CASE WHEN count(*) OVER w = 3 THEN avg(topic5) OVER w END AS ma5, CASE WHEN count(*) OVER w = 3 THEN avg(topic6) OVER w END AS ma6, CASE WHEN count(*) OVER w = 3 THEN avg(topic7) OVER w END AS ma7, CASE WHEN count(*) OVER w = 3 THEN avg(topic8) OVER w END AS ma8, CASE WHEN count(*) OVER w = 3 THEN avg(topic9) OVER w END AS ma9
             FROM monthly WINDOW w AS (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT CAST(0 AS INTEGER) AS a, CAST(1 AS INTEGER) AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma1 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma1 IS NOT NULL THEN ma1 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma1 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma1 IS NOT NULL THEN ma1 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma1 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma1 IS NOT NULL THEN ma1 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma1 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma1 IS NOT NULL THEN ma1 END)))) END AS r FROM smoothed
UNION ALL SELECT 0 AS a, 2 AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma2 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma2 IS NOT NULL THEN ma2 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma2 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma2 IS NOT NULL THEN ma2 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma2 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma2 IS NOT NULL THEN ma2 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma2 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma2 IS NOT NULL THEN ma2 END)))) END AS r FROM smoothed
UNION ALL SELECT 0 AS a, 3 AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma3 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma3 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma3 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma3 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)))) END AS r FROM smoothed
UNION ALL SELECT 0 AS a, 4 AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma4 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma4 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma4 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma4 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)))) END AS r FROM smoothed
UNION ALL SELECT 0 AS a, 5 AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma5 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma5 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma5 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma5 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)))) END AS r FROM smoothed
UNION ALL SELECT 0 AS a, 6 AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma6 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma6 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma6 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma6 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)))) END AS r FROM smoothed
UNION ALL SELECT 0 AS a, 7 AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma7 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma7 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma7 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma7 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)))) END AS r FROM smoothed
UNION ALL SELECT 0 AS a, 8 AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma8 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma8 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma8 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma8 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)))) END AS r FROM smoothed
UNION ALL SELECT 0 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma9 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma9 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma0 IS NOT NULL AND ma9 IS NOT NULL THEN ma0 END, CASE WHEN ma0 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma9 IS NOT NULL THEN ma0 END) * stddev_samp(CASE WHEN ma0 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
UNION ALL SELECT 1 AS a, 2 AS b, CASE WHEN (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma2 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma2 IS NOT NULL THEN ma2 END)) = 0 OR (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma2 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma2 IS NOT NULL THEN ma2 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma1 IS NOT NULL AND ma2 IS NOT NULL THEN ma1 END, CASE WHEN ma1 IS NOT NULL AND ma2 IS NOT NULL THEN ma2 END) / (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma2 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma2 IS NOT NULL THEN ma2 END)))) END AS r FROM smoothed
UNION ALL SELECT 1 AS a, 3 AS b, CASE WHEN (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma3 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)) = 0 OR (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma3 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma1 IS NOT NULL AND ma3 IS NOT NULL THEN ma1 END, CASE WHEN ma1 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END) / (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma3 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)))) END AS r FROM smoothed
UNION ALL SELECT 1 AS a, 4 AS b, CASE WHEN (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma4 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)) = 0 OR (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma4 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma1 IS NOT NULL AND ma4 IS NOT NULL THEN ma1 END, CASE WHEN ma1 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END) / (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma4 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)))) END AS r FROM smoothed
UNION ALL SELECT 1 AS a, 5 AS b, CASE WHEN (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma5 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) = 0 OR (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma5 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma1 IS NOT NULL AND ma5 IS NOT NULL THEN ma1 END, CASE WHEN ma1 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END) / (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma5 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)))) END AS r FROM smoothed
UNION ALL SELECT 1 AS a, 6 AS b, CASE WHEN (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma6 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) = 0 OR (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma6 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma1 IS NOT NULL AND ma6 IS NOT NULL THEN ma1 END, CASE WHEN ma1 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END) / (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma6 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)))) END AS r FROM smoothed
UNION ALL SELECT 1 AS a, 7 AS b, CASE WHEN (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma7 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) = 0 OR (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma7 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma1 IS NOT NULL AND ma7 IS NOT NULL THEN ma1 END, CASE WHEN ma1 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END) / (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma7 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)))) END AS r FROM smoothed
UNION ALL SELECT 1 AS a, 8 AS b, CASE WHEN (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma8 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) = 0 OR (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma8 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma1 IS NOT NULL AND ma8 IS NOT NULL THEN ma1 END, CASE WHEN ma1 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END) / (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma8 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)))) END AS r FROM smoothed
UNION ALL SELECT 1 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma9 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma9 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma1 IS NOT NULL AND ma9 IS NOT NULL THEN ma1 END, CASE WHEN ma1 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma9 IS NOT NULL THEN ma1 END) * stddev_samp(CASE WHEN ma1 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
UNION ALL SELECT 2 AS a, 3 AS b, CASE WHEN (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma3 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)) = 0 OR (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma3 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma2 IS NOT NULL AND ma3 IS NOT NULL THEN ma2 END, CASE WHEN ma2 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END) / (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma3 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma3 IS NOT NULL THEN ma3 END)))) END AS r FROM smoothed
UNION ALL SELECT 2 AS a, 4 AS b, CASE WHEN (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma4 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)) = 0 OR (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma4 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma2 IS NOT NULL AND ma4 IS NOT NULL THEN ma2 END, CASE WHEN ma2 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END) / (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma4 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)))) END AS r FROM smoothed
UNION ALL SELECT 2 AS a, 5 AS b, CASE WHEN (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma5 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) = 0 OR (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma5 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma2 IS NOT NULL AND ma5 IS NOT NULL THEN ma2 END, CASE WHEN ma2 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END) / (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma5 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)))) END AS r FROM smoothed
UNION ALL SELECT 2 AS a, 6 AS b, CASE WHEN (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma6 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) = 0 OR (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma6 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma2 IS NOT NULL AND ma6 IS NOT NULL THEN ma2 END, CASE WHEN ma2 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END) / (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma6 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)))) END AS r FROM smoothed
UNION ALL SELECT 2 AS a, 7 AS b, CASE WHEN (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma7 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) = 0 OR (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma7 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma2 IS NOT NULL AND ma7 IS NOT NULL THEN ma2 END, CASE WHEN ma2 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END) / (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma7 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)))) END AS r FROM smoothed
UNION ALL SELECT 2 AS a, 8 AS b, CASE WHEN (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma8 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) = 0 OR (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma8 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma2 IS NOT NULL AND ma8 IS NOT NULL THEN ma2 END, CASE WHEN ma2 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END) / (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma8 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)))) END AS r FROM smoothed
UNION ALL SELECT 2 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma9 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma9 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma2 IS NOT NULL AND ma9 IS NOT NULL THEN ma2 END, CASE WHEN ma2 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma9 IS NOT NULL THEN ma2 END) * stddev_samp(CASE WHEN ma2 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
UNION ALL SELECT 3 AS a, 4 AS b, CASE WHEN (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma4 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)) = 0 OR (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma4 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma3 IS NOT NULL AND ma4 IS NOT NULL THEN ma3 END, CASE WHEN ma3 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END) / (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma4 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma4 IS NOT NULL THEN ma4 END)))) END AS r FROM smoothed
UNION ALL SELECT 3 AS a, 5 AS b, CASE WHEN (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma5 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) = 0 OR (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma5 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma3 IS NOT NULL AND ma5 IS NOT NULL THEN ma3 END, CASE WHEN ma3 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END) / (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma5 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)))) END AS r FROM smoothed
UNION ALL SELECT 3 AS a, 6 AS b, CASE WHEN (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma6 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) = 0 OR (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma6 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma3 IS NOT NULL AND ma6 IS NOT NULL THEN ma3 END, CASE WHEN ma3 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END) / (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma6 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)))) END AS r FROM smoothed
UNION ALL SELECT 3 AS a, 7 AS b, CASE WHEN (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma7 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) = 0 OR (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma7 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma3 IS NOT NULL AND ma7 IS NOT NULL THEN ma3 END, CASE WHEN ma3 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END) / (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma7 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)))) END AS r FROM smoothed
UNION ALL SELECT 3 AS a, 8 AS b, CASE WHEN (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma8 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) = 0 OR (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma8 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma3 IS NOT NULL AND ma8 IS NOT NULL THEN ma3 END, CASE WHEN ma3 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END) / (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma8 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)))) END AS r FROM smoothed
UNION ALL SELECT 3 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma9 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma9 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma3 IS NOT NULL AND ma9 IS NOT NULL THEN ma3 END, CASE WHEN ma3 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma9 IS NOT NULL THEN ma3 END) * stddev_samp(CASE WHEN ma3 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
UNION ALL SELECT 4 AS a, 5 AS b, CASE WHEN (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma5 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) = 0 OR (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma5 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma4 IS NOT NULL AND ma5 IS NOT NULL THEN ma4 END, CASE WHEN ma4 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END) / (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma5 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma5 IS NOT NULL THEN ma5 END)))) END AS r FROM smoothed
UNION ALL SELECT 4 AS a, 6 AS b, CASE WHEN (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma6 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) = 0 OR (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma6 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma4 IS NOT NULL AND ma6 IS NOT NULL THEN ma4 END, CASE WHEN ma4 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END) / (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma6 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)))) END AS r FROM smoothed
UNION ALL SELECT 4 AS a, 7 AS b, CASE WHEN (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma7 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) = 0 OR (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma7 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma4 IS NOT NULL AND ma7 IS NOT NULL THEN ma4 END, CASE WHEN ma4 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END) / (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma7 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)))) END AS r FROM smoothed
UNION ALL SELECT 4 AS a, 8 AS b, CASE WHEN (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma8 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) = 0 OR (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma8 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma4 IS NOT NULL AND ma8 IS NOT NULL THEN ma4 END, CASE WHEN ma4 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END) / (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma8 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)))) END AS r FROM smoothed
UNION ALL SELECT 4 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma9 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma9 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma4 IS NOT NULL AND ma9 IS NOT NULL THEN ma4 END, CASE WHEN ma4 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma9 IS NOT NULL THEN ma4 END) * stddev_samp(CASE WHEN ma4 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
UNION ALL SELECT 5 AS a, 6 AS b, CASE WHEN (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma6 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) = 0 OR (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma6 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma5 IS NOT NULL AND ma6 IS NOT NULL THEN ma5 END, CASE WHEN ma5 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END) / (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma6 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma6 IS NOT NULL THEN ma6 END)))) END AS r FROM smoothed
UNION ALL SELECT 5 AS a, 7 AS b, CASE WHEN (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma7 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) = 0 OR (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma7 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma5 IS NOT NULL AND ma7 IS NOT NULL THEN ma5 END, CASE WHEN ma5 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END) / (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma7 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)))) END AS r FROM smoothed
UNION ALL SELECT 5 AS a, 8 AS b, CASE WHEN (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma8 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) = 0 OR (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma8 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma5 IS NOT NULL AND ma8 IS NOT NULL THEN ma5 END, CASE WHEN ma5 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END) / (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma8 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)))) END AS r FROM smoothed
UNION ALL SELECT 5 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma9 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma9 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma5 IS NOT NULL AND ma9 IS NOT NULL THEN ma5 END, CASE WHEN ma5 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma9 IS NOT NULL THEN ma5 END) * stddev_samp(CASE WHEN ma5 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
UNION ALL SELECT 6 AS a, 7 AS b, CASE WHEN (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma7 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) = 0 OR (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma7 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma6 IS NOT NULL AND ma7 IS NOT NULL THEN ma6 END, CASE WHEN ma6 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END) / (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma7 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma7 IS NOT NULL THEN ma7 END)))) END AS r FROM smoothed
UNION ALL SELECT 6 AS a, 8 AS b, CASE WHEN (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma8 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) = 0 OR (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma8 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma6 IS NOT NULL AND ma8 IS NOT NULL THEN ma6 END, CASE WHEN ma6 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END) / (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma8 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)))) END AS r FROM smoothed
UNION ALL SELECT 6 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma9 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma9 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma6 IS NOT NULL AND ma9 IS NOT NULL THEN ma6 END, CASE WHEN ma6 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma9 IS NOT NULL THEN ma6 END) * stddev_samp(CASE WHEN ma6 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
UNION ALL SELECT 7 AS a, 8 AS b, CASE WHEN (stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma8 IS NOT NULL THEN ma7 END) * stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) = 0 OR (stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma8 IS NOT NULL THEN ma7 END) * stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma7 IS NOT NULL AND ma8 IS NOT NULL THEN ma7 END, CASE WHEN ma7 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END) / (stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma8 IS NOT NULL THEN ma7 END) * stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma8 IS NOT NULL THEN ma8 END)))) END AS r FROM smoothed
UNION ALL SELECT 7 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma9 IS NOT NULL THEN ma7 END) * stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma9 IS NOT NULL THEN ma7 END) * stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma7 IS NOT NULL AND ma9 IS NOT NULL THEN ma7 END, CASE WHEN ma7 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma9 IS NOT NULL THEN ma7 END) * stddev_samp(CASE WHEN ma7 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
UNION ALL SELECT 8 AS a, 9 AS b, CASE WHEN (stddev_samp(CASE WHEN ma8 IS NOT NULL AND ma9 IS NOT NULL THEN ma8 END) * stddev_samp(CASE WHEN ma8 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) = 0 OR (stddev_samp(CASE WHEN ma8 IS NOT NULL AND ma9 IS NOT NULL THEN ma8 END) * stddev_samp(CASE WHEN ma8 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)) IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, covar_samp(CASE WHEN ma8 IS NOT NULL AND ma9 IS NOT NULL THEN ma8 END, CASE WHEN ma8 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END) / (stddev_samp(CASE WHEN ma8 IS NOT NULL AND ma9 IS NOT NULL THEN ma8 END) * stddev_samp(CASE WHEN ma8 IS NOT NULL AND ma9 IS NOT NULL THEN ma9 END)))) END AS r FROM smoothed
