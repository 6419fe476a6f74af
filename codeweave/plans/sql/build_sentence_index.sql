SELECT term, df, idf FROM sentence_vocab
