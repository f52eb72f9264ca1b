-- Valid token rows: word, lemma and pos all present.
SELECT text_id, seq, word, lemma, pos FROM wlp_tokens
WHERE word IS NOT NULL AND lemma IS NOT NULL AND pos IS NOT NULL
