WITH occurrences AS (
  SELECT doc_id, sent_id, cie10, keyword, string_split(lower(sentence), keyword) AS pieces
  FROM (SELECT DISTINCT t.doc_id, t.sent_id, t.cie10, t.sentence, l.keyword
        FROM raw_tags t JOIN lexico l ON l.code = t.cie10 AND contains(lower(t.sentence), l.keyword))
), before AS (
  SELECT doc_id, sent_id, cie10, list_reduce(pieces[1:i], lambda a, b: a || keyword || b) AS prefix
  FROM (SELECT *, unnest(range(1, len(pieces))) AS i FROM occurrences)
)
SELECT doc_id, sent_id, cie10, CASE WHEN bool_and(regexp_matches(prefix,
  '(^|[^\p{L}\p{N}_])(no|ni|niega|nunca|sin|descarta)([^\p{L}\p{N}_,.;:?!]+[\p{L}\p{N}_]+){0,5}[^\p{L}\p{N}_,.;:?!]+[\p{L}\p{N}_]*$'))
  THEN 'negada' ELSE 'afirmada' END AS estado
FROM before GROUP BY doc_id, sent_id, cie10
