SELECT phrase_hash, cie10_code, sentence_raw, sentence_norm, n_ocurrencias FROM phrases
