SELECT cie10, sentence, count(*) AS n FROM raw_tags GROUP BY cie10, sentence HAVING count(*) > 1
ORDER BY n DESC, cie10, sentence LIMIT 200
