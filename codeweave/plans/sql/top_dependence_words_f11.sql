WITH words AS (
  SELECT unnest(string_split_regex(lower(sentence_norm), '[^\p{L}\p{N}_]+')) AS word
  FROM phrases WHERE starts_with(cie10_code, 'F11') AND contains(sentence_norm, 'dependen')
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words
      WHERE word <> '' AND word NOT IN (SELECT palabra FROM palabras_vacias WHERE lista = 'frecuencias')
      GROUP BY word)
ORDER BY n DESC, word LIMIT 20
