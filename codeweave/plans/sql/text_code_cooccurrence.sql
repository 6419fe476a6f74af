SELECT x.cie10_code AS code_a, y.cie10_code AS code_b, count(*) AS n_sentences
FROM clean_mentions x JOIN clean_mentions y USING (doc_id, sent_id)
WHERE x.cie10_code < y.cie10_code GROUP BY ALL
