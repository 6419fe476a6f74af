SELECT doc_id, sent_id, sentence FROM sentences
