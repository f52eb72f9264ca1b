-- Stop-list entries unchanged.
SELECT lemma FROM stop_lemmas
