-- The feature job: unit-length TF-IDF in long form over the min_df 5 vocabulary.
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
pairs AS (SELECT text_id, term, count(*) AS tf
          FROM (SELECT text_id, unnest(lemmas) AS term FROM bags) GROUP BY text_id, term),
stats AS (SELECT term, count(*) AS df, sum(tf) AS count FROM pairs GROUP BY term),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, term) - 1 AS INTEGER) AS term_id, term, count, df
          FROM stats WHERE df >= 5 ORDER BY count DESC, term LIMIT 262144),
tf AS (SELECT p.text_id, v.term_id, v.term, p.tf FROM pairs p JOIN vocab v USING (term)),
idf AS (SELECT term_id, term, df, ln(((SELECT count(*) FROM bags) + 1.0) / (df + 1.0)) AS idf FROM vocab),
tfidf AS (SELECT tf.text_id, tf.term_id, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term_id)),
normed AS (SELECT text_id, term_id, term, weight / norm AS weight
           FROM (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY text_id)) AS norm FROM tfidf)
           WHERE norm > 0 AND weight <> 0)
SELECT text_id, term_id, term, weight FROM normed
