SELECT doc_id, sent_id, sentence, keyword, priority, cie10 FROM raw_tags
