-- Stop-list entries as read, and distinct entries.
SELECT count(*) AS entries, count(DISTINCT lemma) AS distinct_entries FROM stop_lemmas
