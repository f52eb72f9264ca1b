-- Token lines of the 'us' shards.
SELECT text_id, seq, word, lemma, pos, shard FROM wlp_tokens
WHERE regexp_extract(shard, '^[^/]+/([0-9]{2})-([0-9]{2})-([^/]+)/', 3) = 'us'
