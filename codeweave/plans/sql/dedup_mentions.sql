SELECT doc_id, sent_id, sentence_raw, sentence_norm, cie10_code, priority FROM clean_mentions
