-- Shared steps: sentence terms after stop words with bigrams, the sentence vocabulary and postings.
index_stop AS (SELECT coalesce(list(DISTINCT palabra), []) AS stop FROM palabras_vacias WHERE lista = 'indice'),
sentence_terms AS (
  SELECT doc_id, sent_id, sentence,
         list_filter(regexp_extract_all(lower(sentence), '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains(stop, t)) AS tk
  FROM sentences, index_stop
),
sentence_tf AS (
  SELECT doc_id, sent_id, term, count(*) AS tf
  FROM (SELECT doc_id, sent_id,
               unnest(list_concat(tk, list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1]))) AS term
        FROM sentence_terms)
  GROUP BY ALL
),
sentence_vocab AS (
  SELECT term, count(*) AS df, ln((1.0 + n) / (1.0 + count(*))) + 1 AS idf
  FROM sentence_tf, (SELECT count(*) AS n FROM sentences) c
  GROUP BY term, n HAVING count(*) >= 2 AND count(*) <= 0.8 * n
),
sentence_postings AS (
  SELECT doc_id, sent_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id, sent_id)) AS weight
  FROM (SELECT doc_id, sent_id, term, tf * idf AS w FROM sentence_tf JOIN sentence_vocab USING (term))
)
