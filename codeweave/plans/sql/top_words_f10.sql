WITH words AS (
  SELECT unnest(string_split_regex(lower(sentence_norm), '[^\p{L}\p{N}_]+')) AS word,
         CASE WHEN coalesce(n_ocurrencias, 0) = 0 THEN 1 ELSE n_ocurrencias END AS w
  FROM phrases WHERE cie10_code = 'F10'
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, CAST(sum(w) AS BIGINT) AS n FROM words
      WHERE word <> '' AND word NOT IN (SELECT palabra FROM palabras_vacias WHERE lista = 'frecuencias')
      GROUP BY word)
ORDER BY n DESC, word LIMIT 15
