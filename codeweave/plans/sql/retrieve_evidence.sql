WITH corpus AS (
  SELECT row_number() OVER () AS rid, doc_text
  FROM (SELECT 'grafo | cie10=' || code || ' | ' || coalesce(descripcion, '') AS doc_text FROM nodes_clean
        UNION ALL SELECT 'texto | cie10=' || cie10_code || ' | ' || sentence_norm FROM clean_mentions
        UNION ALL SELECT 'sql_' || fuente || ' | cie10=' || cie10_code || ' | ' FROM fact_rows)
), tf AS (
  SELECT rid, term, count(*) AS tf
  FROM (SELECT rid, unnest(list_concat(tk, list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1]))) AS term
        FROM (SELECT rid, regexp_extract_all(lower(doc_text), '[\p{L}\p{N}_]{2,}') AS tk FROM corpus))
  GROUP BY ALL
), vocab AS (
  SELECT term, ln((1.0 + n) / (1.0 + count(*))) + 1 AS idf
  FROM tf, (SELECT count(*) AS n FROM corpus) c GROUP BY term, n
), postings AS (
  SELECT rid, term, w / sqrt(sum(w * w) OVER (PARTITION BY rid)) AS weight
  FROM (SELECT rid, term, tf * idf AS w FROM tf JOIN vocab USING (term))
), q_vec AS (
  SELECT question_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY question_id)) AS wq
  FROM (SELECT question_id, term, count(*) * idf AS w
        FROM (SELECT question_id,
                     unnest(list_concat(tk, list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1]))) AS term
              FROM (SELECT question_id, regexp_extract_all(lower(pregunta), '[\p{L}\p{N}_]{2,}') AS tk FROM preguntas))
        JOIN vocab USING (term)
        GROUP BY question_id, term, idf)
), scores AS (
  SELECT question_id, rid, sum(wq * weight) AS score FROM q_vec JOIN postings USING (term) GROUP BY ALL
)
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_text AS evidence, score
FROM (SELECT s.question_id, c.doc_text, s.score,
             row_number() OVER (PARTITION BY s.question_id ORDER BY round(s.score, 9) DESC, c.doc_text) AS rank
      FROM scores s JOIN corpus c USING (rid) WHERE s.score > 0)
WHERE rank <= 6
