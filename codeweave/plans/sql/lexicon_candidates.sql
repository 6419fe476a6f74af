WITH words AS (SELECT DISTINCT doc_id, sent_id, unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}_]{2,}')) AS word FROM sentences),
     per_word AS (SELECT word, count(*) AS w FROM words GROUP BY word),
     per_code AS (SELECT cie10_code, count(*) AS c FROM clean_mentions GROUP BY 1),
     pairs AS (SELECT cie10_code, word, count(*) AS n_both FROM clean_mentions JOIN words USING (doc_id, sent_id) GROUP BY ALL),
     sized AS (SELECT *, (SELECT CAST(count(*) AS DOUBLE) FROM sentences) AS n FROM pairs JOIN per_word USING (word) JOIN per_code USING (cie10_code)),
     cells AS (SELECT cie10_code, word, n_both, unnest([
                 {'o': n_both, 'e': w * c / n}, {'o': w - n_both, 'e': w * (n - c) / n},
                 {'o': c - n_both, 'e': (n - w) * c / n}, {'o': n - w - c + n_both, 'e': (n - w) * (n - c) / n}]) AS cell
               FROM sized WHERE n_both * n > w * c),
     scored AS (SELECT cie10_code, word, n_both, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score
                FROM cells GROUP BY ALL)
SELECT cie10_code, CAST(row_number() OVER (PARTITION BY cie10_code ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, word, n_both, score
FROM scored s
WHERE word NOT IN (SELECT palabra FROM palabras_vacias WHERE lista = 'indice')
  AND NOT EXISTS (SELECT 1 FROM lexico l WHERE l.keyword <> ''
                  AND (contains(s.word, l.keyword) OR list_contains(regexp_extract_all(lower(l.keyword), '[\p{L}\p{N}_]{2,}'), s.word)))
QUALIFY rank <= 20
