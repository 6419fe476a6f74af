WITH tf AS (
  SELECT cie10_code, phrase_hash, term, count(*) AS tf
  FROM (SELECT cie10_code, phrase_hash, unnest(regexp_extract_all(lower(sentence_norm), '[\p{L}\p{N}_]{2,}')) AS term
        FROM phrases)
  GROUP BY ALL
), stats AS (
  SELECT cie10_code, term, count(*) AS df, sum(tf) AS cnt,
         row_number() OVER (PARTITION BY cie10_code ORDER BY sum(tf) DESC, term) AS r
  FROM tf GROUP BY cie10_code, term
), kept AS (
  SELECT s.cie10_code, s.term, ln((1.0 + n.n) / (1.0 + s.df)) + 1 AS idf
  FROM stats s JOIN (SELECT cie10_code, count(*) AS n FROM phrases GROUP BY cie10_code) n USING (cie10_code)
  WHERE s.r <= 50
), w AS (
  SELECT cie10_code, phrase_hash, term, tf * idf AS w FROM tf JOIN kept USING (cie10_code, term)
), scores AS (
  SELECT cie10_code, term, sum(w / sqrt(norm2)) AS score
  FROM (SELECT *, sum(w * w) OVER (PARTITION BY cie10_code, phrase_hash) AS norm2 FROM w)
  GROUP BY cie10_code, term
)
SELECT cie10_code, term, score,
       CAST(row_number() OVER (PARTITION BY cie10_code ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank
FROM scores
