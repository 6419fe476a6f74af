SELECT cie10_code, sentence_norm, n_ocurrencias FROM phrases
