SELECT DISTINCT sha1(cie10_code || '||' || sentence_norm) AS phrase_hash, doc_id, sent_id FROM clean_mentions
